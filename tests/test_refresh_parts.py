"""A batch reads and rewrites only the parts that hold its keys; the others keep their folders."""

import tempfile

import duckdb
from pyspark.sql import functions as F

from test_refresh_restart import start_paths
from tidemark.operators.changes import key_marks
from tidemark.plans.incremental import DIM_CUSTOMER, FACT, SILVER_CUSTOMER
from tidemark.plans.warehouse import PART_KEYS
from tidemark.sources import schemas
from tidemark.sources.tables import conform_schema
from tidemark.streaming.refresh import Refresher, run_refresh
from tidemark.streaming.state import FOLDERS_OF_PART, TableVersions


def one_update(src: str, folder: str) -> None:
    """A made-up feed of one UPDATE: an existing valid sale line of customer 1 gets quantity 3."""
    duckdb.connect().execute(
        f"""
        copy (
          select s.* replace (cast(3 as bigint) as ss_quantity),
                 d.d_date as ss_sold_date,
                 cast(t.t_hour as varchar) || ':' || cast(t.t_minute as varchar) || ':' || cast(t.t_second as varchar) as ss_sold_time,
                 'UPDATE' as _action, false as _is_update, cast(1 as bigint) as _seq,
                 timestamp '2025-01-03 04:05:06' as _commit_ts
          from '{src}/store_sales_src.parquet' s
          join '{src}/date_dim.parquet' d on s.ss_sold_date_sk = d.d_date_sk
          join '{src}/time_dim.parquet' t on s.ss_sold_time_sk = t.t_time_sk
          where s.ss_customer_sk = 1 and s.ss_quantity > 0 and s.ss_sales_price is not null and s.ss_item_sk is not null
          order by s.ss_ticket_number, s.ss_item_sk
          limit 1
        ) to '{folder}/part-0.parquet' (format parquet)
        """
    )


def one_name(src: str, folder: str) -> None:
    """A made-up feed of one UPDATE: customer 2 gets another first name."""
    duckdb.connect().execute(
        f"""
        copy (
          select * replace ('Changed' as c_first_name), cast(null as date) as c_created_date,
                 'UPDATE' as _action, false as _is_update, cast(1 as bigint) as _seq, timestamp '2025-01-03 04:05:06' as _commit_ts
          from '{src}/customer_src.parquet' where c_customer_sk = 2
        ) to '{folder}/part-0.parquet' (format parquet)
        """
    )


def test_one_change_rewrites_one_part(spark, data_dir, monkeypatch):
    src = f"{data_dir}/sf0.001"
    feeds = {f: tempfile.mkdtemp(prefix="run-", dir="/tmp") for f in ("store_sales_changes", "customer_changes")}
    one_update(src, feeds["store_sales_changes"])
    one_name(src, feeds["customer_changes"])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    starts = start_paths(spark, src)
    read = {}
    plain = TableVersions.read
    monkeypatch.setattr(TableVersions, "read", lambda self, key, parts=None: read.setdefault(key, []).append(parts) or plain(self, key, parts))
    versions = run_refresh(spark, root, feeds, start_paths=starts)
    _, folders = versions.latest()
    for key in PART_KEYS:
        rewritten = {p for p, f in folders[key].items() if "/batch=0/" in f}
        assert len(rewritten) == 1, (key, rewritten)
        assert len(folders[key]) == 16 and rewritten in read[key]
    assert versions.read(FACT).filter("quantity = 3 and customer_id = 1").count() >= 1
    assert [r.first_name for r in versions.read(DIM_CUSTOMER).filter("customer_id = 2 and current_flag").collect()] == ["Changed"]


def made_up_customers(spark, rows: int):
    ids = spark.range(rows).withColumnsRenamed({"id": "customer_id"}).withColumns({"is_deleted": F.lit(False), "current_flag": F.lit(True)})
    return {SILVER_CUSTOMER: conform_schema(ids, schemas.SILVER_CUSTOMER), DIM_CUSTOMER: conform_schema(ids, schemas.DIM_CUSTOMER)}


def test_a_batch_writes_only_rows_that_may_have_changed(spark, tmp_path):
    """Made-up customers in 16 parts; each batch renames one and every batch but the first deletes the one before."""
    versions = Refresher(spark, str(tmp_path)).versions
    versions.initialize(made_up_customers(spark, 3200))
    for i in range(FOLDERS_OF_PART + 2):
        refresher = Refresher(spark, str(tmp_path))
        changes = spark.sql(
            f"""SELECT {i}L c_customer_sk, 'New' c_first_name, 'UPDATE' _action, {i}L _seq, timestamp_ntz'2025-01-03 04:05:06' _commit_ts
                UNION ALL SELECT {i - 1}L, 'New', 'DELETE', {i}L, timestamp_ntz'2025-01-03 04:05:06' WHERE {i} > 0"""
        )
        feeds = {"customer_changes": conform_schema(changes, schemas.CUSTOMER_CHANGES)}
        refresher.apply(feeds, i, refresher.versions.latest()[1])
        written = spark.read.parquet(refresher.versions.table_folder(SILVER_CUSTOMER, i))
        assert written.count() < 10 or i >= FOLDERS_OF_PART - 1
        fresh = TableVersions(spark, str(tmp_path))
        silver, dim = fresh.read(SILVER_CUSTOMER), fresh.read(DIM_CUSTOMER)
        assert silver.count() == silver.select("customer_id").distinct().count() == 3200
        assert sorted(map(tuple, silver.filter("first_name = 'New'").select("customer_id", "is_deleted").collect())) == [(n, n < i) for n in range(i + 1)]
        assert dim.count() == 3200 + i + 1
        assert [r.customer_id for r in dim.filter("current_flag and first_name = 'New'").collect()] == [i]


def test_a_part_takes_few_folders(spark, tmp_path):
    """All rows of made-up customers are laid over again until their parts are full."""
    versions = TableVersions(spark, f"{tmp_path}/live")
    start = made_up_customers(spark, 640)[SILVER_CUSTOMER]
    versions.initialize({SILVER_CUSTOMER: start})
    key_marks(start, ["customer_id"]).write.parquet(f"{tmp_path}/marks")
    parts = set(versions.latest()[1][SILVER_CUSTOMER])
    for i in range(1, FOLDERS_OF_PART):
        rows = start.withColumn("first_name", F.lit(str(i)))
        versions.commit(i, {SILVER_CUSTOMER: versions.lay_over(SILVER_CUSTOMER, parts, rows, f"{tmp_path}/marks", i)})
        assert [tuple(r) for r in TableVersions(spark, versions.root).read(SILVER_CUSTOMER).groupBy("first_name").count().collect()] == [(str(i), 640)]
    assert versions.lay_over(SILVER_CUSTOMER, parts, start, f"{tmp_path}/marks", 9) is None
    # A part that would get no row has to be written anew, too.
    other = TableVersions(spark, f"{tmp_path}/other")
    other.initialize({SILVER_CUSTOMER: start})
    assert other.lay_over(SILVER_CUSTOMER, parts, start.limit(0), f"{tmp_path}/marks", 1) is None
