"""Generated customers and sales: keys, ranges, parents, appends and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import generate
from tidemark.plans.generate import SALE_RANGES, RawTables, allocate_keys, append_generated_sales_to
from tidemark.plans.standing_jobs import generated_sales_to_fact
from tidemark.plans.warehouse import Sources

AS_OF = dt.datetime(2025, 2, 1, 10, 30, 15)


@pytest.fixture()
def raw(spark, data_dir):
    import tempfile

    src = Sources(spark, f"{data_dir}/sf0.001")
    tables = RawTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), src)
    return src, tables


def test_keys_start_at_one_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "k BIGINT")
    assert [r[0] for r in allocate_keys(empty, "k", 3).collect()] == [1, 2, 3]


def test_random_sales_draw_existing_parents_and_ranges(spark, raw):
    src, tables = raw
    before = tables.sales().count()
    last_ticket = tables.sales().agg(F.max("ss_ticket_number")).first()[0]
    sales, _ = append_generated_sales_to(tables, 200, as_of=AS_OF, seed=7)
    rows = sales.collect()
    assert sorted(r["ss_ticket_number"] for r in rows) == list(range(last_ticket + 1, last_ticket + 201))
    customers = {r[0] for r in src.customer().select("c_customer_sk").collect()}
    items = {r[0] for r in src.item().select("i_item_sk").collect()}
    stores = {r[0] for r in src.store().select("s_store_sk").collect()}
    for r in rows:
        assert r["ss_customer_sk"] in customers and r["ss_item_sk"] in items and r["ss_store_sk"] in stores
        for col, (lo, hi) in SALE_RANGES.items():
            assert lo <= r[col] <= hi, col
        assert r["ss_sold_date"] == AS_OF.date() and r["ss_sold_time"] == "10:30:15"
    assert tables.sales().count() == before + 200
    assert len({r["ss_customer_sk"] for r in rows}) > 1


def test_new_customer_per_sale_ignores_a_given_customer(spark, raw):
    src, tables = raw
    last_customer = tables.customers().agg(F.max("c_customer_sk")).first()[0]
    sales, customers = append_generated_sales_to(tables, 5, new_customer=True, customer_id=1, as_of=AS_OF, seed=3)
    got = sorted((r["ss_ticket_number"], r["ss_customer_sk"]) for r in sales.collect())
    assert [c for _, c in got] == list(range(last_customer + 1, last_customer + 6))
    names = sorted((r["c_customer_sk"], r["c_customer_id"], r["c_first_name"], r["c_first_sales_date_sk"]) for r in customers.collect())
    assert names[0] == (last_customer + 1, f"NC_{last_customer + 1}", f"FName_{last_customer + 1}", 20250201)
    assert tables.customers().filter(F.col("c_customer_sk") > last_customer).count() == 5


def test_unknown_customer_fails_and_writes_nothing(spark, raw):
    src, tables = raw
    before = tables.sales().count()
    with pytest.raises(ValueError):
        append_generated_sales_to(tables, 10, customer_id=-1, as_of=AS_OF)
    assert tables.sales().count() == before


def test_given_customer(spark, raw):
    src, tables = raw
    sales, _ = append_generated_sales_to(tables, 10, customer_id=1, as_of=AS_OF, seed=1)
    assert {r[0] for r in sales.select("ss_customer_sk").collect()} == {1}


def test_generated_sales_reach_the_fact(spark, data_dir):
    fact = generated_sales_to_fact(spark, f"{data_dir}/sf0.001", n=50, as_of=AS_OF, seed=11)
    rows = fact.collect()
    assert len(rows) == 50 and len({r["ticket_number"] for r in rows}) == 50
    assert all(r["sold_at"] == AS_OF and (r["sale_year"], r["sale_month"], r["sale_hour"]) == (2025, 2, 10) for r in rows)


def test_result_rows_match_appended_rows(spark, data_dir):
    result = generate.append_generated_sales(spark, f"{data_dir}/sf0.001", n=20, seed=5)
    rows = result.collect()
    assert len(rows) == 20 and all(r["create_new_customer"] is False for r in rows)
