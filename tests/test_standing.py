"""A standing warehouse grows by what is appended, and by nothing else."""

import datetime as dt

import duckdb

from conftest import as_dicts
from tidemark.plans.generate import RawTables, append_generated_sales_to
from tidemark.plans.standing_jobs import new_customer_sales_to_gold, standing_warehouse_growth
from tidemark.plans.warehouse import Sources

AS_OF = dt.datetime(2025, 2, 1, 10, 30)


def test_each_round_adds_its_own_rows(spark, sf0001):
    counts = {(r["step"], r["table_name"], r["layer"]): r["row_count"] for r in as_dicts(standing_warehouse_growth(spark, sf0001, seed=4))}
    assert len(counts) == 16
    assert counts[0, "store_sales", "bronze"] == duckdb.connect().execute(f"select count(*) from '{sf0001}/store_sales_src.parquet'").fetchone()[0]
    for table, layer, grown in (
        ("store_sales", "bronze", [1, 2, 2]),
        ("store_sales", "silver", [1, 2, 2]),
        ("fact_store_sales", "gold", [1, 2, 2]),
        ("dim_customer", "gold", [0, 2, 0]),
    ):
        steps = [counts[i, table, layer] for i in range(4)]
        assert [b - a for a, b in zip(steps, steps[1:])] == grown, table


def test_new_customers_reach_gold_with_their_sales(spark, sf0001):
    rows = sorted(as_dicts(new_customer_sales_to_gold(spark, sf0001, n=20, as_of=AS_OF, seed=5)), key=lambda r: r["ticket_number"])
    ticket, customer = duckdb.connect().execute(
        f"""select (select max(ss_ticket_number) from '{sf0001}/store_sales_src.parquet'),
                   (select max(c_customer_sk) from '{sf0001}/customer_src.parquet')"""
    ).fetchone()
    assert len(rows) == 20
    for i, r in enumerate(rows, 1):
        k = customer + i
        assert (r["ticket_number"], r["customer_id"], r["sold_at"]) == (ticket + i, k, AS_OF)
        assert (r["customer_ext_id"], r["first_name"], r["last_name"]) == (f"NC_{k}", f"FName_{k}", f"LName_{k}")
        assert r["created_date"] == AS_OF.date() and r["from_dt"] == AS_OF + dt.timedelta(minutes=1) and r["current_flag"]


def test_appending_copies_nothing(spark, sf0001, tmp_path):
    """The raw tables' own folder holds the appended rows alone."""
    raw = RawTables(spark, str(tmp_path), Sources(spark, sf0001))
    append_generated_sales_to(raw, 3, as_of=AS_OF, seed=1)
    assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path)).count() == 3
    assert raw.sales().count() == Sources(spark, sf0001).store_sales().count() + 3
