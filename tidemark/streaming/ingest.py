"""Landing the change feeds in bronze change folders, validated and deduplicated.

Each feed is read as a file stream with its declared schema and appended to its own folder,
partitioned by commit date.  An unknown action fails the batch.  A change row is identified by
a digest of all its columns; rows already landed (in the same commit dates) are not landed
again, which makes identical re-sends and replayed batches harmless, while rows delivered after
newer ones still land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.operators.changes import validate_actions
from tidemark.sources import schemas
from tidemark.streaming.refresh import FEEDS, feed_stream

ROW_ID = "_row_id"


def row_digest(columns: list[str]) -> F.Column:
    """MD5 of all columns as JSON, NULLs included: equal rows and only equal rows share it."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}))


class Lander:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, feed: str) -> str:
        return f"{self.root}/{feed}"

    def landed(self, feed: str) -> DataFrame | None:
        ddl = schemas.FEED_SCHEMAS[feed] + f", {ROW_ID} STRING, commit_date DATE"
        try:
            return self.spark.read.schema(ddl).parquet(self.folder(feed))
        except AnalysisException:
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            present = {r["_feed"] for r in batch.groupBy("_feed").count().collect()}
            for feed in FEEDS:
                if feed not in present:
                    continue
                cols = schemas.column_names(schemas.FEED_SCHEMAS[feed])
                rows = validate_actions(batch.filter(F.col("_feed") == feed).select(*cols))
                rows = rows.select(*cols, row_digest(cols).alias(ROW_ID), F.to_date("_commit_ts").alias("commit_date"))
                rows = rows.dropDuplicates([ROW_ID])
                landed = self.landed(feed)
                if landed is not None:
                    dates = rows.select("commit_date").distinct()
                    seen = landed.join(dates, "commit_date", "left_semi").select("commit_date", ROW_ID)
                    rows = rows.join(seen, ["commit_date", ROW_ID], "left_anti")
                rows = rows.checkpoint()
                rows.write.mode("append").partitionBy("commit_date").parquet(self.folder(feed))
        finally:
            batch.unpersist()


def land_change_feeds(
    spark: SparkSession,
    root: str,
    feed_paths: dict[str, str],
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> None:
    """Land every available change of the given feeds under `root`, then stop.

    The stream's offsets live in `checkpoint` (default: <root>/_checkpoint).
    """
    query = (
        feed_stream(spark, feed_paths, max_files_per_trigger)
        .writeStream.foreachBatch(Lander(spark, root))
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed change rows per (table_name, commit_date, _action)."""
    lander = Lander(spark, root)
    parts = []
    for feed in FEEDS:
        landed = lander.landed(feed)
        if landed is None:
            continue
        parts.append(
            landed.groupBy("commit_date", "_action")
            .agg(F.count_distinct(ROW_ID).alias("row_count"))
            .select(F.lit(feed).alias("table_name"), "commit_date", "_action", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
