"""Jobs for when something went wrong: changes that can't be applied, that came late or were refused; failed
runs; and a rebuild from scratch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_literal
from tidemark.operators.changes import (
    apply_net_changes,
    key_marks,
    late_deliveries,
    net_changes,
    split_by_marks,
    surplus_rows,
    validate_actions,
    with_tick,
)
from tidemark.operators.relational import star_join
from tidemark.plans import bootstrap, rules
from tidemark.plans.incremental import (
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_STORE,
    FACT,
    SILVER_CUSTOMER,
    SILVER_ITEM,
    SILVER_SALES,
    SILVER_STORE,
)
from tidemark.plans.refresh_jobs import MID_JANUARY_2025, refreshed
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.sources import schemas
from tidemark.sources.tables import materialize, new_run_folder, read_source
from tidemark.streaming.refresh import FEEDS, TASKS, Refresher, run_refresh
from tidemark.streaming.state import TableVersions


def refresh_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from all feeds, setting aside the changes that can't be applied; return those, with the reason."""
    versions = refreshed(spark, source_dir, quarantine=True)
    return Refresher(spark, versions.root).rejected().select(
        F.col("_feed").alias("table_name"),
        F.col("_reason").alias("reason"),
        F.col("_tick").alias("tick_start"),
        F.coalesce("c_customer_sk", "i_item_sk", "s_store_sk", "ss_ticket_number").alias("key_id"),
        F.col("ss_item_sk").alias("item_id"),
        "_action",
        "_is_update",
        "_seq",
    )


DELIVERY_KEYS = ("customer_sk", "item_sk", "store_sk", "ticket_number")


def late_change_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered changes that came after their minute was applied, and what each one still changes.

    Reads the delivery log, where a row has the key columns of its own feed; rows that lack one are left out.
    """
    log = read_source(spark, source_dir, "change_deliveries").drop("delivery_id")
    feed = F.col("table_name")
    keyed = (
        F.when(feed == "customer_changes", F.col("customer_sk").isNotNull())
        .when(feed == "item_changes", F.col("item_sk").isNotNull())
        .when(feed == "store_changes", F.col("store_sk").isNotNull())
        .when(feed == "store_sales_changes", F.col("ticket_number").isNotNull() & F.col("item_sk").isNotNull())
    )
    late = late_deliveries(log.filter(keyed), DELIVERY_KEYS)
    return late.select("file_no", "table_name", *DELIVERY_KEYS, "_action", "_is_update", "_seq", "_commit_ts", "superseded", "placed_tick")


def refresh_runs_after_failure(spark: SparkSession, source_dir: str, fail_at: dt.datetime = MID_JANUARY_2025) -> DataFrame:
    """Fail the fact's first attempt in the first tick with sales changes at or after `fail_at`, restart the
    refresh, and return the fact task's runs from the log."""
    task = TASKS[FACT]
    sales = Sources(spark, source_dir).feed("store_sales_changes").dropna(subset=list(rules.FEED_KEYS["store_sales_changes"]))
    tick = with_tick(sales).filter(F.col("_tick") >= ts_literal(fail_at)).agg(F.min("_tick")).first()[0]
    if tick is None:
        versions = refreshed(spark, source_dir)
    else:
        versions = refreshed(spark, source_dir, until=tick - dt.timedelta(minutes=1))

        def drill(name: str) -> None:
            if name == task:
                raise RuntimeError(f"drill: {task} stopped before it wrote its table")

        try:
            Refresher(spark, versions.root, before_task=drill).apply_landed(until=tick)
        except RuntimeError as error:
            if "drill" not in str(error):
                raise
        src = Sources(spark, source_dir)
        run_refresh(spark, versions.root, {f: src.feed_path(f) for f in FEEDS})
    runs = Refresher(spark, versions.root).runs().filter(F.col("name") == task)
    return runs.select("name", "state", "error_message", "scheduled_time", "query_start_time", "completed_time")


def recover_sales(versions: TableVersions) -> DataFrame:
    """Add the live silver sales that the fact lacks, though their customer, item and store are known by now.

    The added rows become part of the fact with a commit of their own and are returned.  Running it
    again adds nothing.  Of both tables, only the keys are shuffled to find which sales are lacking.
    """
    last = versions.latest()[0]
    work = f"{versions.root}/work/batch={last + 1}"
    fact, keys = versions.read(FACT), list(rules.SALE_KEY)
    sales = versions.read(SILVER_SALES).filter(~F.col("is_deleted"))
    lacking = sales.select(*keys).join(fact.select(*keys), keys, "left_anti")
    marks = materialize(key_marks(lacking, keys), f"{work}/recovered_marks")
    refused = split_by_marks(sales, marks, keys)[0].join(split_by_marks(fact, marks, keys)[0], keys, "left_anti")
    dims = [("customer_id", DIM_CUSTOMER), ("item_id", DIM_ITEM), ("store_id", DIM_STORE)]
    known = star_join(refused, [(key, versions.read(dim), key) for key, dim in dims])
    columns = rules.fact_columns_from_silver()
    rows = known.select(*[columns[n].alias(n) for n in fact.columns])
    rows = materialize(rows, f"{work}/recovered")
    versions.add_rows(FACT, rows, last + 1)
    return rows


def recover_refused_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from all feeds, then add the sales that came before their customer, item or store; return those."""
    return recover_sales(refreshed(spark, source_dir))


def rebuild_from_changes(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    """Bring the four raw tables up to date from the change feeds, then build silver and gold anew from them.

    A deleted key's rows go for good; any other last change replaces or adds the key's row.  Only rows whose
    keys may have changed are shuffled to meet the changes.
    """
    src, warehouse = Sources(spark, source_dir), Warehouse(spark, root)
    dates = src.date_dim()
    raw = {
        "customer": ("customer_changes", bootstrap.with_created_date(src.customer(), dates)),
        "store_sales": ("store_sales_changes", bootstrap.with_sold_date_time(src.store_sales(), dates, src.time_dim())),
        "item": ("item_changes", src.item()),
        "store": ("store_changes", bootstrap.with_closed_date(src.store(), dates)),
    }
    ddls = {name: ddl for layer, name, ddl in schemas.WAREHOUSE_TABLES if layer == "bronze"}
    current = {}
    for name, (feed, rows) in raw.items():
        keys = rules.FEED_KEYS[feed]
        last = materialize(net_changes(validate_actions(src.feed(feed)), keys), f"{root}/work/{feed}")
        columns = schemas.column_names(ddls[name])
        near, rest = split_by_marks(rows, materialize(key_marks(last, keys), f"{root}/work/{feed}_marks"), keys)
        changed = apply_net_changes(near, last, keys, columns)
        current[name] = warehouse.write("bronze", name, changed.unionByName(rest.select(*columns)))
    silver = {
        "customer": bootstrap.silver_customer,
        "store_sales": bootstrap.silver_store_sales,
        "item": bootstrap.silver_item,
        "store": bootstrap.silver_store,
    }
    built = [warehouse.write("silver", name, build(current[name])) for name, build in silver.items()]
    bootstrap.put_gold(warehouse, {}, *built)
    return warehouse


def rebuild_warehouse_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of a warehouse rebuilt from the sources and all their changes."""
    return rebuild_from_changes(spark, source_dir, new_run_folder(spark, "rebuild")).read(*FACT)


def fact_drift(refreshed_tables: TableVersions, rebuilt: DataFrame) -> DataFrame:
    """Rows that the refreshed fact and a rebuilt one don't share, and whether their customer, item or store is deleted.

    A refresh keeps the sales of what is deleted later, and refuses those that come before their
    customer, item or store; a rebuild does neither.
    """
    drift = surplus_rows(refreshed_tables.read(FACT), rebuilt, ("refreshed", "rebuilt"))
    columns = drift.columns
    for silver, key, flag in (
        (SILVER_CUSTOMER, "customer_id", "customer_deleted"),
        (SILVER_ITEM, "item_id", "item_deleted"),
        (SILVER_STORE, "store_id", "store_deleted"),
    ):
        deleted = refreshed_tables.read(silver).filter("is_deleted").select(key, F.lit(True).alias(flag)).distinct()
        drift = drift.join(deleted, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
        columns = [*columns, flag]
    return drift.select(*columns)


def fact_drift_from_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse from all feeds, rebuild another from the same changes, and compare their facts."""
    return fact_drift(refreshed(spark, source_dir), rebuild_warehouse_from_changes(spark, source_dir))


def restore_warehouse_to_moment(spark: SparkSession, source_dir: str, at: dt.datetime = MID_JANUARY_2025) -> DataFrame:
    """Refresh with backups a week before and after `at`, go back to `at`, and return the fact as it stood then.

    The refresh then goes on to the end; the returned rows are those from before it did.
    """
    week = dt.timedelta(days=7)
    refresher = Refresher(spark, refreshed(spark, source_dir, backups=[at - week, at + week]).root)
    refresher.restore(at)
    fact = refresher.versions.read(FACT)
    src = Sources(spark, source_dir)
    run_refresh(spark, refresher.root, {f: src.feed_path(f) for f in FEEDS})
    return fact


# Reference SQL (DuckDB, the delivery log as a view under its name).

LATE_CHANGE_ROWS_SQL = """
WITH log AS (
  SELECT * EXCLUDE (delivery_id, file_no), min(file_no) AS file_no, date_trunc('minute', _commit_ts) AS tick
  FROM change_deliveries
  WHERE CASE table_name WHEN 'customer_changes' THEN customer_sk IS NOT NULL WHEN 'item_changes' THEN item_sk IS NOT NULL
        WHEN 'store_changes' THEN store_sk IS NOT NULL ELSE ticket_number IS NOT NULL AND item_sk IS NOT NULL END
  GROUP BY ALL),
late AS (
  SELECT a.*, EXISTS (
    SELECT 1 FROM log b WHERE b.file_no <= a.file_no AND b.table_name = a.table_name
      AND (b.customer_sk, b.item_sk, b.store_sk, b.ticket_number) IS NOT DISTINCT FROM (a.customer_sk, a.item_sk, a.store_sk, a.ticket_number)
      AND (b._seq > a._seq OR (b._seq = a._seq AND a._action = 'DELETE' AND b._action <> 'DELETE'))) AS superseded
  FROM log a WHERE EXISTS (SELECT 1 FROM log b WHERE b.file_no < a.file_no AND b.tick >= a.tick))
SELECT file_no, table_name, customer_sk, item_sk, store_sk, ticket_number, _action, _is_update, _seq, _commit_ts, superseded,
       CASE WHEN NOT superseded THEN (SELECT max(tick) FROM log b WHERE b.file_no <= late.file_no) END AS placed_tick
FROM late
"""
