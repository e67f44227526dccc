"""Physical plans stay in the JVM, never pair all rows, and push filters to the scans."""

import tempfile

import pytest

from tidemark.plans import bootstrap, lookups, monitoring, refresh_jobs
from tidemark.plans.incremental import FACT, SILVER_SALES, apply_changes
from tidemark.plans.warehouse import Sources, Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    start = bootstrap.build_start_state(src, Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    return src, start


def test_bronze_sales_filters_before_joining(spark, small, capsys):
    src, _ = small
    cohort = bootstrap.bronze_customer(src.customer(), src.date_dim())
    df = bootstrap.bronze_store_sales(src.store_sales(), cohort, src.date_dim(), src.time_dim(), 1, None, 3, 25)
    text = plan_text(df, capsys)
    assert not any(f in text for f in FORBIDDEN)
    assert "PushedFilters: [IsNotNull(ss_customer_sk)]" in text
    assert "ReadSchema: struct<d_date_sk:bigint,d_date:date>" in text


def test_refresh_plans(spark, small, capsys):
    src, start = small
    feeds = {f: src.feed(f) for f in ("customer_changes", "store_changes", "item_changes", "store_sales_changes")}
    result = apply_changes(start, feeds, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for key in (SILVER_SALES, FACT):
        text = plan_text(result.tables[key], capsys)
        assert not any(f in text for f in FORBIDDEN), key
        assert "SortMergeJoin FullOuter" not in text


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: lookups.sales_of_customers(s, d),
        lambda s, d: monitoring.failed_gold_runs(s, d),
        lambda s, d: lookups.newest_customers(s, d),
        lambda s, d: refresh_jobs.net_changes_per_tick(s, d),
        lambda s, d: refresh_jobs.snapshot_diff_customer(s, d),
        lambda s, d: lookups.next_keys(s, d),
    ],
)
def test_query_plans(spark, data_dir, capsys, build):
    text = plan_text(build(spark, f"{data_dir}/sf0.001"), capsys)
    assert not any(f in text for f in FORBIDDEN)


def test_key_lookup_reaches_the_scan(spark, data_dir, capsys):
    text = plan_text(lookups.sales_of_customers(spark, f"{data_dir}/sf0.001"), capsys)
    assert "In(ss_customer_sk, [1,5,77])" in text


def test_failed_runs_push_the_state_filter(spark, data_dir, capsys):
    text = plan_text(monitoring.failed_gold_runs(spark, f"{data_dir}/sf0.001"), capsys)
    assert "EqualTo(state,FAILED)" in text
