"""Continuous refresh of silver and gold from the four change feeds (Structured Streaming).

The feeds are read as file streams and unioned into one, so one checkpoint holds the offsets of all
four.  Each micro-batch is first landed as it came.  Landed changes are then applied by complete
minutes (ticks), in time order across all feeds, so the tables don't depend on which files came
together.  A run that drains the feeds applies everything at its end.  A continuous run holds back
the newest minutes, and the next drain applies what is still held.

A change may come after its minute was applied.  If no newer change of its key (by `_seq`) has come, it
takes effect in the newest minute; otherwise it would undo the newer one, so it is kept in
`late_changes` and not applied.

A change that can't be applied stops the refresh.  With `quarantine`, it is set aside with the reason,
and the rest is applied.

New table states are written to folders named by the commit and published by a commit record (see
`TableVersions`), which also says how far the landed changes are applied.  A replayed batch that a
commit covers is skipped, and work that failed half-way is redone from the last commit.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import ACTIONS, change_rank, reject_reasons, with_tick
from tidemark.operators.published import publish_moves
from tidemark.plans.incremental import (
    DEALT,
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_STORE,
    FACT,
    SILVER_CUSTOMER,
    SILVER_ITEM,
    SILVER_SALES,
    SILVER_STORE,
    WRITE_ORDER,
    apply_changes,
)
from tidemark.plans.rules import FEED_KEYS
from tidemark.plans.warehouse import DDL, PART_KEYS
from tidemark.sources import schemas
from tidemark.sources.tables import empty_table, many_small_files, materialize, read_changes
from tidemark.streaming.state import Progress, TableVersions

log = logging.getLogger(__name__)

FEEDS = ("customer_changes", "store_changes", "item_changes", "store_sales_changes")

# The task that the run log names for each table, and the one that stands for the whole tick.
ROOT_TASK = "ROOT_PROCESS_DATA"
TASKS = {
    SILVER_CUSTOMER: "TASK_PROCESS_STAGE_CUSTOMER",
    SILVER_STORE: "TASK_PROCESS_STAGE_STORE",
    SILVER_ITEM: "TASK_PROCESS_STAGE_ITEM",
    SILVER_SALES: "TASK_PROCESS_STAGE_STORE_SALES",
    DIM_CUSTOMER: "TASK_PROCESS_DIM_CUSTOMER",
    DIM_STORE: "TASK_PROCESS_DIM_STORE",
    DIM_ITEM: "TASK_PROCESS_DIM_ITEM",
    FACT: "TASK_PROCESS_FACT_STORE_SALES",
}
FEED_OF_TABLE = {
    SILVER_CUSTOMER: "customer_changes",
    SILVER_STORE: "store_changes",
    SILVER_ITEM: "item_changes",
    SILVER_SALES: "store_sales_changes",
    DIM_CUSTOMER: "customer_changes",
    DIM_STORE: "store_changes",
    DIM_ITEM: "item_changes",
    FACT: "store_sales_changes",
}
RUN_LOG = (
    "name STRING, state STRING, error_message STRING, scheduled_time TIMESTAMP_NTZ, "
    "query_start_time TIMESTAMP_NTZ, completed_time TIMESTAMP_NTZ"
)

ORPHANS = (
    "tick_start TIMESTAMP_NTZ, ticket_number BIGINT, item_id BIGINT, customer_id BIGINT, store_id BIGINT, "
    "missing_customer BOOLEAN, missing_item BOOLEAN, missing_store BOOLEAN, batch_id BIGINT"
)

# Landed changes have the columns of all feeds.
_COLUMNS = dict(pair for ddl in schemas.FEED_SCHEMAS.values() for pair in schemas.columns(ddl))
LANDED = ", ".join(f"{n} {t}" for n, t in _COLUMNS.items()) + ", _feed STRING, _tick TIMESTAMP_NTZ, batch_id BIGINT"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def feed_stream(spark: SparkSession, feed_paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The given feeds as one stream: every feed's columns, NULL where a feed lacks them, and `_feed`."""
    parts = [
        read_changes(spark, path, schemas.FEED_SCHEMAS[name], max_files_per_trigger).withColumn("_feed", F.lit(name))
        for name, path in feed_paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


class Refresher:
    """Lands each micro-batch and applies the landed changes by complete minutes.

    `hold` is how many minutes before the newest change, over all feeds, are still waited for;
    without it, micro-batches are only landed, and `apply_landed` applies them.  `quarantine` sets changes
    aside that can't be applied.  `publish` also writes the rows that each minute took out of each table and
    put in.  `before_task` is called with a task's name before it writes its table; what it raises fails
    that task, as a drill for alerts and restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        hold: int | None = None,
        quarantine: bool = False,
        before_task: Callable[[str], None] | None = None,
        publish: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hold = hold
        self.quarantine = quarantine
        self.before_task = before_task
        self.publish = publish
        self.versions = TableVersions(spark, self.root)

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def orphan_log(self) -> str:
        return f"{self.root}/tick_orphans"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def late_changes(self) -> str:
        return f"{self.root}/late_changes"

    @property
    def rejected_changes(self) -> str:
        return f"{self.root}/rejected_changes"

    def _written(self, path: str, ddl: str) -> DataFrame:
        """Rows that the commits wrote beside the tables, without those of commits that a restore undid."""
        try:
            rows = self.spark.read.schema(ddl).parquet(path)
        except AnalysisException:  # none so far
            return empty_table(self.spark, ddl)
        for back_to, own in self.versions.undone():
            rows = rows.filter((F.col("batch_id") <= back_to) | (F.col("batch_id") >= own))
        return rows

    def rejected(self) -> DataFrame:
        """The changes set aside, with all their columns, `_feed`, `_tick` and `_reason`."""
        return self._written(self.rejected_changes, LANDED.replace("batch_id BIGINT", "_reason STRING, batch_id BIGINT"))

    def orphans(self) -> DataFrame:
        """The live sales lines that the fact refused, by minute, and which of their keys were missing."""
        return self._written(self.orphan_log, ORPHANS).drop("batch_id")

    def published(self, key: tuple[str, str]) -> DataFrame:
        """What the commits so far changed in one table: its columns, `_action` (INSERT or DELETE) and `tick_start`.

        Applied by `batch_id` and then by minute, the rows lead from the table's first state to its latest.
        """
        rows = self._written(self._published_folder(key), f"{DDL[key]}, _action STRING, tick_start TIMESTAMP_NTZ, batch_id BIGINT")
        return rows.filter(F.col("batch_id") <= self.versions.latest()[0])

    def _published_folder(self, key: tuple[str, str]) -> str:
        return f"{self.root}/published/{key[0]}/{key[1]}"

    def _publish(self, moves: dict[tuple[str, str], Callable[[], DataFrame]], batch_id: int) -> None:
        """Write what a batch changes in each table; tables that it leaves alone get no rows, whatever a failed attempt wrote."""
        for key in WRITE_ORDER:
            none = empty_table(self.spark, f"{DDL[key]}, _action STRING, tick_start TIMESTAMP_NTZ")
            rows = publish_moves(moves[key]()) if key in moves else none
            rows.select(*none.columns).write.mode("overwrite").option("compression", "zstd").parquet(f"{self._published_folder(key)}/batch_id={batch_id}")

    def runs(self) -> DataFrame:
        """The run log: the tasks that ran for each tick, and those that failed, with the error."""
        return self.spark.read.schema(f"{RUN_LOG}, batch_id BIGINT").parquet(self.run_log)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.versions.progress().landed:
            log.info("batch %s already committed; skipped", batch_id)
            return
        with_tick(batch).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.changes}/batch_id={batch_id}")
        if self.hold is not None:
            self.apply_landed(self.hold)

    def apply_landed(self, hold: int | None = None, until: dt.datetime | None = None) -> None:
        """Apply the landed changes of all minutes, of those more than `hold` before the newest, or of those up to `until`."""
        last, paths = self.versions.latest()
        done = self.versions.progress()
        try:
            landed = self.spark.read.schema(LANDED).parquet(self.changes)
        except AnalysisException:  # nothing has landed yet
            return
        waiting = landed.filter(F.col("batch_id") >= done.first_open)
        if done.tick is not None:
            waiting = waiting.filter((F.col("batch_id") > done.landed) | (F.col("_tick") > ts_literal(done.tick)))
        newest, seen = waiting.agg(F.max("_tick"), F.max("batch_id")).first()
        if newest is None:
            return
        upto = newest if hold is None else newest - dt.timedelta(minutes=hold + 1)
        upto = upto if until is None else min(upto, until)
        upto = max(upto, done.tick or upto)
        ready = waiting.filter(F.col("_tick") <= ts_literal(upto))
        oldest = dict(ready.groupBy("_feed").agg(F.min("_tick")).collect())
        if not oldest:
            return

        feeds, late, rejected = {}, [], []
        for name in FEEDS:
            if name not in oldest:
                continue
            columns = schemas.column_names(schemas.FEED_SCHEMAS[name])
            rows = ready.filter(F.col("_feed") == name).select(*columns, "_tick")
            if self.quarantine:
                checked = materialize(reject_reasons(rows, FEED_KEYS[name]), f"{self.root}/work/batch={last + 1}/{name}_checked")
                rejected.append(checked.filter(F.col("_reason").isNotNull()).distinct().withColumn("_feed", F.lit(name)))
                rows = checked.filter(F.col("_reason").isNull()).drop("_reason")
            if done.tick is not None and oldest[name] <= done.tick:
                history = landed.filter((F.col("batch_id") <= done.landed) & F.col("_tick").between(ts_literal(oldest[name]), ts_literal(done.tick)))
                rows, superseded = self._place_late(name, rows, history, done.tick, upto)
                late.append(superseded.withColumn("_feed", F.lit(name)))
            feeds[name] = rows
        for parts, folder in ((late, self.late_changes), (rejected, self.rejected_changes)):
            if parts:
                rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
                rows.write.mode("overwrite").parquet(f"{folder}/batch_id={last + 1}")
        whole = hold is None and until is None
        held = None if whole else waiting.filter(F.col("_tick") > ts_literal(upto)).agg(F.min("batch_id")).first()[0]
        progress = Progress(upto, max(seen, done.landed), seen + 1 if held is None else held)
        self.apply(feeds, last + 1, paths, progress=progress, reopened=done.tick if upto == done.tick else None)

    def restore(self, at: dt.datetime) -> None:
        """Put all tables back to how they stood when every minute before `at`, and none since, was applied.

        Goes back to the newest commit from before `at` and applies the landed changes from there up to
        `at`.  `run_refresh` goes on from the restored state.  Rows that other jobs added to the tables
        since that commit are gone.
        """
        self.versions.restore(at)
        self.apply_landed(until=(at - dt.timedelta(microseconds=1)).replace(second=0, microsecond=0))

    def _place_late(
        self, name: str, rows: DataFrame, history: DataFrame, applied: dt.datetime, upto: dt.datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Changes of one feed with late ones moved to the minute `upto`, and the late ones that newer changes supersede.

        `history` holds the landed changes since the oldest late one.  Copies of applied changes count
        as superseded.
        """
        keys = list(FEED_KEYS[name])
        before = history.filter((F.col("_feed") == name) & F.col("_action").isin(*ACTIONS))
        refused = self.rejected().filter((F.col("_feed") == name) & (F.col("_reason") == "conflict")).select(*keys, "_tick")
        before = before.join(refused, [*keys, "_tick"], "left_anti")
        before = before.groupBy(*keys).agg(F.max(change_rank()).alias("__before"))
        together = rows.groupBy(*keys).agg(F.max(change_rank()).alias("__together"))
        ranked = rows.join(before, keys, "left").join(together, keys, "left")
        is_late = F.col("_tick") <= ts_literal(applied)
        old = is_late & F.coalesce((change_rank() <= F.col("__before")) | (change_rank() < F.col("__together")), F.lit(False))
        placed = F.when(is_late, ts_literal(upto)).otherwise(F.col("_tick")).alias("_tick")
        columns = [c for c in rows.columns if c != "_tick"]
        return ranked.filter(~old).select(*columns, placed), ranked.filter(old).select(*rows.columns)

    def apply(
        self,
        feeds: dict[str, DataFrame],
        batch_id: int,
        paths: dict,
        as_of: dt.datetime | None = None,
        progress: Progress = Progress(),
        reopened: dt.datetime | None = None,
    ) -> None:
        """Apply changes to the last commit's tables and commit the result as `batch_id`."""
        begun = started = utc_now()
        task, runs = ROOT_TASK, []
        try:
            touched = {
                key: self.versions.touched_parts(key, feeds[feed], FEED_KEYS[feed])
                for key, feed in FEED_OF_TABLE.items()
                if key in PART_KEYS and feed in feeds
            }
            parts = {key: self.versions.read(key, names) for key, names in touched.items()}
            work = f"{self.root}/work/batch={batch_id}"
            result = apply_changes(self.versions.state(), feeds, work, as_of, reopened, parts)
            new_paths = dict(paths)
            for key in WRITE_ORDER:
                if key not in result.tables:
                    continue
                task, started = TASKS[key], utc_now()
                if self.before_task is not None:
                    self.before_task(task)
                if key in touched:
                    new_paths[key] = self.versions.lay_over(
                        key, touched[key], *result.changed[key], batch_id, dealt=key in DEALT
                    ) or self.versions.rewrite_parts(key, touched[key], result.tables[key], batch_id, dealt=key in DEALT)
                else:
                    new_paths[key] = self.versions.write(key, result.tables[key], batch_id)
                runs.append((FEED_OF_TABLE[key], task, started, utc_now()))
            task, started = ROOT_TASK, begun
            if result.tick_orphans is not None:
                result.tick_orphans.write.mode("overwrite").parquet(f"{self.orphan_log}/batch_id={batch_id}")
            if self.publish:
                self._publish(result.moves, batch_id)
            self.versions.commit(batch_id, new_paths, progress)
        except Exception as error:
            self._log_failure(task, started, str(error)[:2000], feeds, batch_id, as_of)
            raise
        if result.ticks is not None:
            runs += [(feed, ROOT_TASK, begun, utc_now()) for feed in feeds]
            tasks = self.spark.createDataFrame(runs, "_feed STRING, name STRING, query_start_time TIMESTAMP_NTZ, completed_time TIMESTAMP_NTZ")
            ran = result.ticks.join(tasks, "_feed").groupBy("name", F.col("_tick").alias("scheduled_time"))
            ran = ran.agg(F.min("query_start_time").alias("query_start_time"), F.max("completed_time").alias("completed_time"))
            ran = ran.withColumns({"state": F.lit("SUCCEEDED"), "error_message": F.lit(None).cast("string")})
            ran.select(*schemas.column_names(RUN_LOG)).write.mode("append").parquet(f"{self.run_log}/batch_id={batch_id}")

    def _log_failure(self, task: str, started: dt.datetime, error: str, feeds: dict, batch_id: int, as_of: dt.datetime | None) -> None:
        """Log a failed run of `task` for each tick of the batch in which it had changes."""
        own = {FEED_OF_TABLE[key] for key, name in TASKS.items() if name == task} or set(feeds)
        ticks = []
        for name in own & set(feeds):
            rows = feeds[name].dropna(subset=list(FEED_KEYS[name]))
            rows = rows if as_of is None else rows.withColumn("_tick", ts_literal(as_of))
            ticks.append((rows if "_tick" in rows.columns else with_tick(rows)).select("_tick"))
        failed = reduce(DataFrame.unionByName, ticks).distinct().select(
            F.lit(task).alias("name"),
            F.lit("FAILED").alias("state"),
            F.lit(error).alias("error_message"),
            F.col("_tick").alias("scheduled_time"),
            ts_literal(started).alias("query_start_time"),
            ts_literal(utc_now()).alias("completed_time"),
        )
        failed.write.mode("append").parquet(f"{self.run_log}/batch_id={batch_id}")


def _start(refresher: Refresher, feed_paths: dict[str, str], start, start_paths, max_files_per_trigger, **trigger) -> StreamingQuery:
    if start is not None or start_paths is not None:
        try:
            refresher.versions.latest()
        except (AnalysisException, FileNotFoundError):
            if start_paths is not None:
                refresher.versions.commit(-1, start_paths)
            else:
                refresher.versions.initialize(start)
    return (
        feed_stream(refresher.spark, feed_paths, max_files_per_trigger)
        .writeStream.foreachBatch(refresher)
        .option("checkpointLocation", f"{refresher.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_refresh(
    spark: SparkSession,
    root: str,
    feed_paths: dict[str, str],
    start: dict[tuple[str, str], DataFrame] | None = None,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    start_paths: dict[tuple[str, str], str] | None = None,
    hold: int = 5,
    publish: bool = False,
) -> StreamingQuery:
    """Start (or resume) the continuous refresh of the warehouse kept under `root`.

    On the first start, `start` gives the eight silver and gold tables to begin from (copied into
    the warehouse), or `start_paths` the folders where they are already written.  The query runs
    until stopped.  A minute is applied once a change more than `hold` minutes younger has come in
    any feed; `run_refresh` applies the rest.  `publish` writes what each minute changed in each table, too.
    """
    refresher = Refresher(spark, root, hold, publish=publish)
    return _start(refresher, feed_paths, start, start_paths, max_files_per_trigger, processingTime=processing_time)


def run_refresh(
    spark: SparkSession,
    root: str,
    feed_paths: dict[str, str],
    start: dict[tuple[str, str], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
    start_paths: dict[tuple[str, str], str] | None = None,
    hold: int | None = None,
    until: dt.datetime | None = None,
    quarantine: bool = False,
    backups: Sequence[dt.datetime] = (),
    publish: bool = False,
) -> TableVersions:
    """Process every available change and return the committed tables.

    If runs follow each other while feeds are still being written, `hold` leaves that many of the
    newest minutes, and the newest itself, to the next run.  `until` leaves all minutes after it.
    `quarantine` sets changes aside that can't be applied, instead of failing.  Each run's tables can be
    restored later; `backups` names minutes after which this run keeps a state on its way, too.  `publish`
    also writes what each minute changed in each table (see `Refresher.published`).
    """
    refresher = Refresher(spark, root, quarantine=quarantine, publish=publish)
    with many_small_files(spark):
        _start(refresher, feed_paths, start, start_paths, max_files_per_trigger, availableNow=True).awaitTermination()
    for minute in sorted(backups):
        refresher.apply_landed(until=minute if until is None else min(minute, until))
    refresher.apply_landed(hold, until)
    return refresher.versions
