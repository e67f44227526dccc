"""Incremental jobs: keep silver and gold current from the change feeds and read the results.

Every job starts from the state built over the whole source (or from empty tables), runs the
streaming refresh over the feeds it needs until they are drained, and reads the committed tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_parts
from tidemark.operators.changes import apply_net_changes, net_changes, snapshot_diff, validate_actions, with_tick
from tidemark.operators.history import as_of, current_rows, integrity_violations, version_at
from tidemark.plans import bootstrap, incremental, load_jobs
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
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.sources import schemas
from tidemark.sources.tables import new_run_folder
from tidemark.streaming.refresh import FEEDS, Refresher, run_refresh
from tidemark.streaming.state import TableVersions

CUSTOMER_FEEDS = ("customer_changes",)
STORE_FEEDS = ("store_changes",)
ITEM_FEEDS = ("item_changes",)
SALES_FEEDS = ("store_sales_changes",)

# A moment inside the feeds' month, used by the point-in-time reads.
MID_JANUARY_2025 = dt.datetime(2025, 1, 15)


def refreshed(
    spark: SparkSession, source_dir: str, feeds: Sequence[str] = FEEDS, clean_slate: bool = False, **options
) -> TableVersions:
    """Build the start state (or empty tables), then drain the given feeds through the refresh.

    `options` go to `run_refresh`.
    """
    src = Sources(spark, source_dir)
    root = new_run_folder(spark, "refresh")
    feed_paths = {f: src.feed_path(f) for f in feeds}
    wh = Warehouse(spark, f"{root}/start")
    if clean_slate:
        wh.create_empty()
        start = incremental.WRITE_ORDER
    else:
        start = bootstrap.build_start_state(src, wh, tables_fed_by(feeds))
    return run_refresh(spark, f"{root}/live", feed_paths, start_paths={k: wh.path(*k) for k in start}, **options)


# The silver and gold tables each feed changes: a feed touches its silver table and dimension;
# the sales feed touches silver sales and the fact, whose key checks read the three dimensions.
TABLES_OF_FEED = {
    "customer_changes": {SILVER_CUSTOMER, DIM_CUSTOMER},
    "store_changes": {SILVER_STORE, DIM_STORE},
    "item_changes": {SILVER_ITEM, DIM_ITEM},
    "store_sales_changes": {SILVER_SALES, FACT, DIM_CUSTOMER, DIM_ITEM, DIM_STORE},
}


def tables_fed_by(feeds: Sequence[str]) -> set[tuple[str, str]]:
    """The tables a refresh over these feeds reads or writes; the fact also needs all dimensions."""
    out: set[tuple[str, str]] = set()
    for f in feeds:
        out |= TABLES_OF_FEED[f]
    if FACT in out:
        out |= {SILVER_CUSTOMER, SILVER_STORE, SILVER_ITEM}
    return out


def sync_silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, CUSTOMER_FEEDS).read(SILVER_CUSTOMER)


def sync_silver_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, STORE_FEEDS).read(SILVER_STORE)


def sync_silver_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, ITEM_FEEDS).read(SILVER_ITEM)


def sync_silver_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, SALES_FEEDS).read(SILVER_SALES)


def sync_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, CUSTOMER_FEEDS).read(DIM_CUSTOMER)


def sync_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, STORE_FEEDS).read(DIM_STORE)


def sync_dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir, ITEM_FEEDS).read(DIM_ITEM)


def sync_fact_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir).read(FACT)


def refresh_warehouse_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four feeds through the refresh; the final fact."""
    return refreshed(spark, source_dir).read(FACT)


def publish_warehouse_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from all feeds, publish the rows that each tick took out of each table and put in, and count them."""
    refresher = Refresher(spark, refreshed(spark, source_dir, publish=True).root)
    counts = [
        refresher.published(key).select("tick_start", F.lit(key[0]).alias("layer"), F.lit(key[1]).alias("table_name"), "_action")
        for key in incremental.WRITE_ORDER
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("tick_start", "layer", "table_name", "_action").agg(F.count("*").alias("row_count"))


def refresh_from_clean_slate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four feeds applied to empty tables; the final fact."""
    return refreshed(spark, source_dir, clean_slate=True).read(FACT)


def tick_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tick, the live sales lines the fact refused for a missing customer, item or store."""
    return Refresher(spark, refreshed(spark, source_dir).root).orphans()


def customer_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = MID_JANUARY_2025) -> DataFrame:
    return as_of(refreshed(spark, source_dir, CUSTOMER_FEEDS).read(DIM_CUSTOMER), at)


def store_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = MID_JANUARY_2025) -> DataFrame:
    return as_of(refreshed(spark, source_dir, STORE_FEEDS).read(DIM_STORE), at)


def current_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_rows(refreshed(spark, source_dir, CUSTOMER_FEEDS).read(DIM_CUSTOMER))


def _with_version(fact: DataFrame, versions: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The fact with columns of the version valid at each sale.

    The calendar parts follow from the sale time, so they are worked out after the join instead of being shuffled.
    """
    calendar = date_parts("sold_at")
    joined = version_at(fact.drop(*calendar), versions, key, key, "sold_at", columns)
    return joined.select(*[calendar[c].alias(c) if c in calendar else c for c in fact.columns], *columns)


def sales_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact sale with the customer version valid at its sale time."""
    v = refreshed(spark, source_dir)
    return _with_version(
        v.read(FACT),
        v.read(DIM_CUSTOMER),
        "customer_id",
        {"customer_from_dt": "from_dt", "first_name": "first_name", "last_name": "last_name", "preferred_cust_flag": "preferred_cust_flag"},
    )


def sales_with_store_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact sale with the store version valid at its sale time."""
    v = refreshed(spark, source_dir)
    return _with_version(
        v.read(FACT),
        v.read(DIM_STORE),
        "store_id",
        {"store_from_dt": "from_dt", "store_name": "store_name", "store_city": "store_city", "store_state": "store_state", "store_zip": "store_zip"},
    )


def scd2_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version-rule violations of both history dimensions after the refresh (none when correct)."""
    v = refreshed(spark, source_dir, ("customer_changes", "store_changes"))
    return integrity_violations(v.read(DIM_CUSTOMER), "customer_id", "dim_customer").unionByName(
        integrity_violations(v.read(DIM_STORE), "store_id", "dim_store")
    )


def _catch_up_customers(spark: SparkSession, source_dir: str, at: dt.datetime) -> TableVersions:
    """Apply the whole customer feed as one batch at `at` to the start state."""
    src = Sources(spark, source_dir)
    root = new_run_folder(spark, "catch-up")
    date_dim = src.date_dim()
    wh = Warehouse(spark, f"{root}/start")
    silver = wh.write("silver", "customer", bootstrap.silver_customer(bootstrap.with_created_date(src.customer(), date_dim)))
    wh.write("gold", "dim_customer", bootstrap.dim_customer(silver))
    refresher = Refresher(spark, f"{root}/live")
    refresher.versions.commit(-1, {SILVER_CUSTOMER: wh.path("silver", "customer"), DIM_CUSTOMER: wh.path("gold", "dim_customer")})
    refresher.apply({"customer_changes": src.feed("customer_changes")}, 0, refresher.versions.latest()[1], as_of=at)
    return refresher.versions


CATCH_UP_TIME = dt.datetime(2025, 2, 1)


def catch_up_silver_customer(spark: SparkSession, source_dir: str, at: dt.datetime = CATCH_UP_TIME) -> DataFrame:
    return _catch_up_customers(spark, source_dir, at).read(SILVER_CUSTOMER)


def catch_up_dim_customer(spark: SparkSession, source_dir: str, at: dt.datetime = CATCH_UP_TIME) -> DataFrame:
    return _catch_up_customers(spark, source_dir, at).read(DIM_CUSTOMER)


def net_changes_per_tick(spark: SparkSession, source_dir: str) -> DataFrame:
    """One net change per ticket line and one-minute tick of the sales feed."""
    feed = Sources(spark, source_dir).feed("store_sales_changes")
    nets = net_changes(with_tick(feed, name="tick_start"), ["ss_ticket_number", "ss_item_sk"], by=["tick_start"])
    return nets.select(*feed.columns, "tick_start")


def snapshot_diff_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The changelog from the customer source to the source changed by the customer feed's net changes."""
    src = Sources(spark, source_dir)
    old = src.customer()
    cols = old.columns
    nets = net_changes(validate_actions(src.feed("customer_changes")), ["c_customer_sk"])
    touched_old = old.join(nets.select("c_customer_sk"), "c_customer_sk", "left_semi")
    touched_new = apply_net_changes(touched_old, nets, ["c_customer_sk"], cols)
    return snapshot_diff(touched_old, touched_new, ["c_customer_sk"], cols)


# The change feed that fills each raw table on a clean-slate start.
FEED_OF_RAW_TABLE = {
    "customer": "customer_changes",
    "store_sales": "store_sales_changes",
    "item": "item_changes",
    "store": "store_changes",
}


def create_empty_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the twelve tables empty with their declared columns, for a clean-slate start.

    Each row lists a table, its column count and folder.  For the raw tables it also checks that
    the change feed which will fill them delivers every declared column with the declared type
    (`feed_matches`), reading the feeds' own schemas.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, new_run_folder(spark, "empty-warehouse"))
    wh.create_empty()
    rows = []
    for layer, name, ddl in schemas.WAREHOUSE_TABLES:
        table = wh.read(layer, name)
        matches = None
        if layer == "bronze":
            feed = spark.read.parquet(src.feed_path(FEED_OF_RAW_TABLE[name]))
            delivered = {f.name: f.dataType for f in feed.schema.fields}
            declared = schemas.struct_type(ddl).fields
            matches = all(f.name in delivered and delivered[f.name] == f.dataType for f in declared)
        rows.append((layer, name, len(table.columns), wh.path(layer, name), matches))
    return spark.createDataFrame(
        rows, "layer STRING, table_name STRING, column_count INT, path STRING, feed_matches BOOLEAN"
    )


def ingest_change_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four feeds as streams in bronze change folders; count landed rows per date and action."""
    from tidemark.streaming.ingest import land_change_feeds, landed_counts

    src = Sources(spark, source_dir)
    root = new_run_folder(spark, "landing")
    land_change_feeds(spark, root, {f: src.feed_path(f) for f in FEEDS})
    return landed_counts(spark, root)


# Reference SQL (DuckDB, source tables and feeds as views under their names).

_NET = """
SELECT * EXCLUDE (rn) FROM (
  SELECT d.*, row_number() OVER (PARTITION BY {by} ORDER BY _seq DESC, CASE WHEN _action = 'DELETE' THEN 0 ELSE 1 END DESC) AS rn
  FROM (SELECT DISTINCT * FROM {feed} WHERE {not_null}) d
) WHERE rn = 1
"""

NET_CHANGES_PER_TICK_SQL = (
    "SELECT *, date_trunc('minute', _commit_ts) AS tick_start FROM ("
    + _NET.format(
        by="date_trunc('minute', _commit_ts), ss_ticket_number, ss_item_sk",
        feed="store_sales_changes",
        not_null="ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL",
    )
    + ")"
)

_CUSTOMER_NET = _NET.format(by="c_customer_sk", feed="customer_changes", not_null="c_customer_sk IS NOT NULL")

_CUSTOMER_COLUMNS = (
    "c_customer_sk, c_customer_id, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_first_shipto_date_sk, "
    "c_first_sales_date_sk, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag, c_birth_day, c_birth_month, "
    "c_birth_year, c_birth_country, c_login, c_email_address, c_last_review_date"
)
_CUSTOMER_DIFFERS = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _CUSTOMER_COLUMNS.split(", ")[1:])

SNAPSHOT_DIFF_CUSTOMER_SQL = f"""
WITH net AS ({_CUSTOMER_NET}),
old AS (SELECT {_CUSTOMER_COLUMNS} FROM customer_src),
new AS (SELECT * FROM old WHERE c_customer_sk NOT IN (SELECT c_customer_sk FROM net)
        UNION ALL SELECT {_CUSTOMER_COLUMNS} FROM net WHERE _action <> 'DELETE')
SELECT n.*, 'INSERT' AS _action, false AS _is_update FROM new n WHERE n.c_customer_sk NOT IN (SELECT c_customer_sk FROM old)
UNION ALL SELECT o.*, 'DELETE', false FROM old o WHERE o.c_customer_sk NOT IN (SELECT c_customer_sk FROM new)
UNION ALL SELECT o.*, 'DELETE', true FROM old o JOIN new n USING (c_customer_sk) WHERE {_CUSTOMER_DIFFERS}
UNION ALL SELECT n.*, 'INSERT', true FROM old o JOIN new n USING (c_customer_sk) WHERE {_CUSTOMER_DIFFERS}
"""

_SILVER_OF_IMAGES = """
SELECT c_customer_sk AS customer_id, c_customer_id AS customer_ext_id, c_first_name AS first_name,
       md5(c_email_address) AS email_address_hash, c_last_name AS last_name, c_preferred_cust_flag AS preferred_cust_flag,
       c_birth_day AS birth_day, c_birth_month AS birth_month, c_birth_year AS birth_year, c_created_date AS created_date,
       false AS is_deleted,
       md5(coalesce(c_first_name, '') || coalesce(c_last_name, '') || coalesce(c_email_address, '')
           || coalesce(c_preferred_cust_flag, '') || coalesce(CAST(c_birth_day AS VARCHAR), '')
           || coalesce(CAST(c_birth_month AS VARCHAR), '') || coalesce(CAST(c_birth_year AS VARCHAR), '')
           || coalesce(CAST(c_created_date AS VARCHAR), '')) AS attribute_hash
FROM net WHERE _action <> 'DELETE'
"""

_START_SILVER = load_jobs.SILVER_CUSTOMER_SQL

CATCH_UP_SILVER_CUSTOMER_SQL = f"""
WITH net AS ({_CUSTOMER_NET}), start AS ({_START_SILVER})
SELECT * FROM start WHERE customer_id NOT IN (SELECT c_customer_sk FROM net)
UNION ALL {_SILVER_OF_IMAGES}
UNION ALL SELECT s.* REPLACE (true AS is_deleted) FROM start s JOIN net n ON s.customer_id = n.c_customer_sk
          WHERE n._action = 'DELETE'
"""

_DIM_COMPARE = (
    "customer_ext_id", "first_name", "last_name", "email_address_hash", "preferred_cust_flag",
    "birth_day", "birth_month", "birth_year", "created_date",
)

CATCH_UP_DIM_CUSTOMER_SQL = f"""
WITH net AS ({_CUSTOMER_NET}), start AS ({_START_SILVER}), up AS ({_SILVER_OF_IMAGES}),
changed AS (
  SELECT u.* FROM up u LEFT JOIN start s ON u.customer_id = s.customer_id
  WHERE s.customer_id IS NULL OR {" OR ".join(f"s.{c} IS DISTINCT FROM u.{c}" for c in _DIM_COMPARE)}),
closing AS (
  SELECT customer_id FROM start WHERE customer_id IN (SELECT c_customer_sk FROM net WHERE _action = 'DELETE')
  UNION SELECT customer_id FROM changed WHERE customer_id IN (SELECT customer_id FROM start))
SELECT s.customer_id, s.customer_ext_id, s.first_name, s.last_name, s.email_address_hash, s.preferred_cust_flag,
       s.birth_day, s.birth_month, s.birth_year, s.created_date, CAST(s.created_date AS TIMESTAMP) AS from_dt,
       CASE WHEN c.customer_id IS NULL THEN CAST(NULL AS TIMESTAMP) ELSE TIMESTAMP '2025-02-01 00:00:00' END AS to_dt,
       c.customer_id IS NULL AS current_flag, s.attribute_hash
FROM start s LEFT JOIN closing c ON s.customer_id = c.customer_id
UNION ALL
SELECT customer_id, customer_ext_id, first_name, last_name, email_address_hash, preferred_cust_flag, birth_day,
       birth_month, birth_year, created_date, TIMESTAMP '2025-02-01 00:00:00', CAST(NULL AS TIMESTAMP), true,
       attribute_hash
FROM changed
"""


def refreshed_layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the eight silver and gold tables after the refresh, to compare layers."""
    from tidemark.operators.relational import layer_counts
    from tidemark.plans.incremental import WRITE_ORDER

    versions = refreshed(spark, source_dir)
    return layer_counts([(layer, name, versions.read((layer, name))) for layer, name in WRITE_ORDER])


def refresh_task_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh's own run log (one row for each task that ran for a tick), dimension and fact tasks newest first."""
    from tidemark.operators.audit import run_history
    from tidemark.plans.monitoring import GOLD_TASKS

    versions = refreshed(spark, source_dir)
    return run_history(Refresher(spark, versions.root).runs(), GOLD_TASKS, state="SUCCEEDED")
