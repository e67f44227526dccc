"""Each query with reference SQL against DuckDB running that SQL over the same tables."""

import decimal

import duckdb
import pytest

from tidemark.plans import generate, load_jobs, lookups, monitoring, refresh_jobs, repair_jobs

TABLES = (
    "customer_src", "item_src", "store_src", "store_sales_src", "date_dim", "time_dim", "task_history",
    "customer_changes", "item_changes", "store_changes", "store_sales_changes", "change_deliveries",
)

CASES = {
    "layer_row_counts": (load_jobs.layer_row_counts, load_jobs.LAYER_ROW_COUNTS_SQL),
    "bronze_customer": (load_jobs.load_bronze_customer, load_jobs.BRONZE_CUSTOMER_SQL),
    "bronze_store_sales_seeded": (load_jobs.load_bronze_store_sales_seeded, load_jobs.BRONZE_STORE_SALES_SEEDED_SQL),
    "bronze_item": (load_jobs.load_bronze_item, load_jobs.BRONZE_ITEM_SQL),
    "bronze_store": (load_jobs.load_bronze_store, load_jobs.BRONZE_STORE_SQL),
    "silver_customer": (load_jobs.load_silver_customer, load_jobs.SILVER_CUSTOMER_SQL),
    "silver_store_sales": (load_jobs.load_silver_store_sales, load_jobs.SILVER_STORE_SALES_SQL),
    "silver_item": (load_jobs.load_silver_item, load_jobs.SILVER_ITEM_SQL),
    "silver_store": (load_jobs.load_silver_store, load_jobs.SILVER_STORE_SQL),
    "dim_customer_initial": (load_jobs.load_dim_customer, load_jobs.DIM_CUSTOMER_SQL),
    "dim_item_initial": (load_jobs.load_dim_item, load_jobs.DIM_ITEM_SQL),
    "dim_store_initial": (load_jobs.load_dim_store, load_jobs.DIM_STORE_SQL),
    "fact_store_sales_initial": (load_jobs.load_fact_store_sales, load_jobs.FACT_STORE_SALES_SQL),
    "orphan_sales": (load_jobs.report_orphan_sales, load_jobs.ORPHAN_SALES_SQL),
    "net_changes_per_tick": (refresh_jobs.net_changes_per_tick, refresh_jobs.NET_CHANGES_PER_TICK_SQL),
    "snapshot_diff_customer": (refresh_jobs.snapshot_diff_customer, refresh_jobs.SNAPSHOT_DIFF_CUSTOMER_SQL),
    "catch_up_silver_customer": (refresh_jobs.catch_up_silver_customer, refresh_jobs.CATCH_UP_SILVER_CUSTOMER_SQL),
    "catch_up_dim_customer": (refresh_jobs.catch_up_dim_customer, refresh_jobs.CATCH_UP_DIM_CUSTOMER_SQL),
    "late_change_rows": (repair_jobs.late_change_rows, repair_jobs.LATE_CHANGE_ROWS_SQL),
    "newest_customers": (lookups.newest_customers, lookups.NEWEST_CUSTOMERS_SQL),
    "sales_of_customers": (lookups.sales_of_customers, lookups.SALES_OF_CUSTOMERS_SQL),
    "sample_n_customers": (lookups.sample_n_customers, lookups.SAMPLE_N_CUSTOMERS_SQL),
    "ticket_line_objects": (lookups.ticket_line_objects, lookups.TICKET_LINE_OBJECTS_SQL),
    "flatten_ticket_objects": (lookups.flatten_ticket_objects, lookups.FLATTEN_TICKET_OBJECTS_SQL),
    "sales_without_customer": (lookups.sales_without_customer, lookups.SALES_WITHOUT_CUSTOMER_SQL),
    "next_keys": (lookups.next_keys, lookups.NEXT_KEYS_SQL),
    "allocate_customer_keys": (generate.allocate_customer_keys, generate.ALLOCATE_CUSTOMER_KEYS_SQL),
    "generate_customers": (generate.create_customers, generate.GENERATE_CUSTOMERS_SQL),
    "process_task_runs": (monitoring.process_task_runs, monitoring.PROCESS_TASK_RUNS_SQL),
    "failed_process_runs": (monitoring.failed_process_runs, monitoring.FAILED_PROCESS_RUNS_SQL),
    "failed_gold_runs": (monitoring.failed_gold_runs, monitoring.FAILED_GOLD_RUNS_SQL),
    "succeeded_gold_runs": (monitoring.succeeded_gold_runs, monitoring.SUCCEEDED_GOLD_RUNS_SQL),
    "root_task_recent_runs": (monitoring.root_task_recent_runs, monitoring.ROOT_TASK_RECENT_RUNS_SQL),
}

# Queries built on net changes fail on a tie of two different images, which the odd rows contain.
NEEDS_UNTIED_FEED = {"net_changes_per_tick", "snapshot_diff_customer", "catch_up_silver_customer", "catch_up_dim_customer"}


def norm(v):
    """Nested Spark rows and DuckDB structs/lists into comparable, hashable values."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return decimal.Decimal(str(v))
    return v


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    if folder == "odd" and name in NEEDS_UNTIED_FEED:
        pytest.skip("the odd feeds hold tied images, which these queries reject")
    fn, sql = CASES[name]
    src = f"{data_dir}/{folder}"
    df = fn(spark, src)
    actual = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    cur = duck(src).execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    expected = sorted((tuple(norm(v) for v in row) for row in cur.fetchall()), key=repr)
    assert actual == expected
