"""Reading and writing tables: scans with declared schemas, materialisation, appends, streams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas


def source_path(source_dir: str, name: str) -> str:
    """Where a source table lives: one Parquet file or folder per table, named <name>.parquet."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a whole Parquet table, with its declared schema when one is given."""
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str, ddl: str | None = None) -> DataFrame:
    return table_scan(spark, source_path(source_dir, name), ddl)


def conform_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Fit rows to a declared table: cast, order the columns, fill omitted columns with NULL."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(name) if name in present else F.lit(None)).cast(typ).alias(name)
            for name, typ in schemas.columns(ddl)
        ]
    )


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty DataFrame typed with a declared column list."""
    return spark.createDataFrame([], schemas.struct_type(ddl))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace a table at `path` from a query and return a scan of what was written.

    Reading the written files back cuts the lineage, so later steps never recompute the query.
    The path must not be one the query itself reads.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str, ddl: str) -> None:
    """INSERT ... SELECT with a column list: conform to the table's schema and append."""
    conform_schema(df, ddl).write.mode("append").parquet(path)


def stream_glob(path: str) -> str:
    """A glob that matches exactly `path`.

    The streaming file source wants a folder or a glob; a glob whose last character is a
    one-letter class matches the single file (or folder) the path names and nothing else.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_changes(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change feed read as a stream with a declared schema; each change is delivered once.

    The feed's files may lie in subfolders, whose names mean nothing.
    Offsets live in the checkpoint of the query that consumes the stream, so changes that were
    already processed are not read again after a restart.
    """
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """List files in a few tasks for each core, where Spark would start one for each of up to 10,000 files."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's `spark.checkpoint.dir`.  Only a local session may name none: it uses its
    warehouse folder, and sets the checkpoint folder so that `DataFrame.checkpoint()` works.  On a
    cluster that folder may be the driver's own, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
