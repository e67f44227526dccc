"""The streaming refresh against the tick-by-tick model, on the small and the odd data sets."""

import os
import tempfile

import duckdb
import pytest

from conftest import as_dicts, assert_same_rows
from model import Model, feeds
from tidemark.plans.incremental import DIM_CUSTOMER, DIM_ITEM, DIM_STORE, FACT, SILVER_CUSTOMER, SILVER_ITEM, SILVER_SALES, SILVER_STORE
from tidemark.plans.refresh_jobs import refreshed
from tidemark.streaming.refresh import FEEDS, Refresher

TABLES = {
    "silver_customer": SILVER_CUSTOMER,
    "silver_store": SILVER_STORE,
    "silver_item": SILVER_ITEM,
    "silver_store_sales": SILVER_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "dim_item": DIM_ITEM,
    "fact_store_sales": FACT,
}
KEYS = {
    "customer_changes": "c_customer_sk",
    "store_changes": "s_store_sk",
    "item_changes": "i_item_sk",
    "store_sales_changes": "ss_ticket_number, ss_item_sk",
}
SOURCE_TABLES = ("customer_src", "store_src", "item_src", "store_sales_src", "date_dim", "time_dim")


def without_ties(src: str) -> str:
    """A copy of a data folder whose feeds lack the (tick, key) groups where two different
    INSERT/UPDATE rows share the top _seq; the rest of the feed is kept as it is."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in SOURCE_TABLES:
        os.symlink(f"{src}/{t}.parquet", f"{out}/{t}.parquet")
    con = duckdb.connect()
    for feed, key in KEYS.items():
        con.execute(
            f"""
            copy (
              with d as (select distinct * from '{src}/{feed}.parquet'),
              top as (select {key}, date_trunc('minute', _commit_ts) as tk, max(_seq) as s from d group by all),
              tied as (
                select d.{key.replace(', ', ', d.')}, top.tk from d join top using ({key})
                where date_trunc('minute', d._commit_ts) = top.tk and d._seq = top.s and d._action <> 'DELETE'
                group by all having count(*) > 1)
              select f.* from '{src}/{feed}.parquet' f
              where not exists (select 1 from tied t where {' and '.join(f't.{k} is not distinct from f.{k}' for k in key.split(', '))}
                                and t.tk = date_trunc('minute', f._commit_ts))
            ) to '{out}/{feed}.parquet' (format parquet)
            """
        )
    return out


def check_against_model(spark, src, clean_slate):
    versions = refreshed(spark, src, clean_slate=clean_slate)
    model = Model(src, clean_slate=clean_slate)
    model.refresh(feeds(src))
    expected = model.tables()
    for name, key in TABLES.items():
        df = versions.read(key)
        assert_same_rows(as_dicts(df), expected[name], df.columns)
    orphans = Refresher(spark, versions.root).orphans()
    assert_same_rows(as_dicts(orphans), expected["tick_orphans"], orphans.columns)


@pytest.mark.parametrize("clean_slate", [False, True])
def test_refresh_matches_model(spark, data_dir, clean_slate):
    check_against_model(spark, f"{data_dir}/sf0.001", clean_slate)


@pytest.mark.parametrize("clean_slate", [False, True])
def test_refresh_matches_model_on_odd_rows(spark, data_dir, clean_slate):
    check_against_model(spark, without_ties(f"{data_dir}/odd"), clean_slate)


def test_tied_changes_fail_the_refresh(spark, data_dir):
    src = f"{data_dir}/odd"
    with pytest.raises(ValueError):
        Model(src).refresh(feeds(src))
    with pytest.raises(Exception, match="share the highest _seq"):
        refreshed(spark, src, FEEDS)


@pytest.mark.parametrize(
    "job, table",
    [
        ("sync_silver_customer", "silver_customer"),
        ("sync_dim_store", "dim_store"),
        ("sync_dim_item", "dim_item"),
        ("sync_silver_store_sales", "silver_store_sales"),
    ],
)
def test_single_feed_jobs_match_model(spark, data_dir, job, table):
    """A job that refreshes from one feed builds only the tables that feed needs, with the same result."""
    from tidemark.plans import refresh_jobs

    src = f"{data_dir}/sf0.001"
    model = Model(src)
    model.refresh(feeds(src))
    df = getattr(refresh_jobs, job)(spark, src)
    assert_same_rows(as_dicts(df), model.tables()[table], df.columns)
