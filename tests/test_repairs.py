"""Late, refused and unusable changes, failed runs and the rebuild, against the tick-by-tick model."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from conftest import as_dicts, assert_same_rows
from model import Model, feeds
from test_refresh_model import KEYS, SOURCE_TABLES, TABLES, without_ties
from test_refresh_restart import start_paths
from tidemark.operators.changes import surplus_rows
from tidemark.plans import repair_jobs
from tidemark.plans.incremental import DIM_CUSTOMER, DIM_ITEM, FACT, SILVER_CUSTOMER
from tidemark.plans.refresh_jobs import refreshed
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming.refresh import FEEDS, Refresher, run_refresh
from tidemark.streaming.state import TableVersions


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def expected_tables(src):
    model = Model(src)
    model.refresh(feeds(src))
    return model.tables()


def check_tables(versions, expected):
    for name, key in TABLES.items():
        df = versions.read(key)
        assert_same_rows(as_dicts(df), expected[name], df.columns)


def deliver(src, folder, file, feed, key, columns):
    """A made-up change of one existing row: `columns` replace its values."""
    source, sk = {"item_changes": ("item_src", "i_item_sk"), "customer_changes": ("customer_src", "c_customer_sk")}[feed]
    created = ", cast(null as date) as c_created_date" if feed == "customer_changes" else ""
    replaced = ", ".join(f"{v!r} as {c}" for c, v in columns.items() if not c.startswith("_"))
    at = columns["_at"]
    duckdb.connect().execute(
        f"""copy (select * replace ({replaced}){created}, '{columns.get("_action", "INSERT")}' as _action, false as _is_update,
                  cast({columns["_seq"]} as bigint) as _seq, timestamp '2025-01-03 {at}' as _commit_ts
           from '{src}/{source}.parquet' where {sk} = {key}) to '{folder}/{file}.parquet' (format parquet)"""
    )


def test_the_newest_change_wins_however_late_it_comes(spark, small):
    """Changes of a minute that was applied before: newer ones count, older ones and copies don't."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {f: tempfile.mkdtemp(prefix="run-", dir="/tmp") for f in ("item_changes", "customer_changes")}

    def send(file, seq, at, text):
        deliver(small, paths["item_changes"], file, "item_changes", 1, {"i_color": text, "_seq": seq, "_at": at})
        deliver(small, paths["customer_changes"], file, "customer_changes", 2, {"c_first_name": text, "_seq": seq, "_at": at})

    def current():
        names = versions.read(DIM_CUSTOMER).filter("customer_id = 2").orderBy("from_dt").collect()
        return versions.read(DIM_ITEM).filter("item_id = 1").first().color, [(r.first_name, r.current_flag) for r in names[1:]]

    send("a", 5, "10:00:10", "old")
    versions = run_refresh(spark, root, paths, start_paths=start_paths(spark, small))
    assert current() == ("old", [("old", True)])
    send("b", 6, "10:00:40", "new")
    versions = run_refresh(spark, root, paths)
    assert current() == ("new", [("new", True)])
    assert versions.read(DIM_CUSTOMER).filter("customer_id = 2 and current_flag").first().from_dt == dt.datetime(2025, 1, 3, 10, 1)
    send("c", 4, "10:00:05", "older")
    send("d", 6, "10:00:40", "new")
    versions = run_refresh(spark, root, paths)
    assert current() == ("new", [("new", True)])
    assert spark.read.parquet(Refresher(spark, root).late_changes).count() == 4
    # Later minutes were applied already: the change takes effect in the newest.
    send("e", 9, "11:30:00", "newest")
    versions = run_refresh(spark, root, paths)
    send("f", 8, "10:20:00", "between")
    versions = run_refresh(spark, root, paths)
    assert current() == ("newest", [("new", False), ("newest", True)])


def test_quarantine_applies_the_rest(spark, data_dir):
    odd = f"{data_dir}/odd"
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in (*SOURCE_TABLES, *FEEDS):
        if t != "item_changes":
            os.symlink(f"{odd}/{t}.parquet", f"{src}/{t}.parquet")
    con = duckdb.connect()
    # Two made-up rows whose action nothing knows.
    con.execute(
        f"""copy (select * from '{odd}/item_changes.parquet' union all
                  (select * replace ('upsert' as _action, _seq + 10 as _seq) from '{odd}/item_changes.parquet'
                   where i_item_sk is not null order by all limit 2))
           to '{src}/item_changes.parquet' (format parquet)"""
    )
    got = repair_jobs.refresh_with_quarantine(spark, src)
    rows = as_dicts(got)
    expected = []
    for feed, key in KEYS.items():
        ids = {"customer_changes": "c_customer_sk, null", "item_changes": "i_item_sk, null", "store_changes": "s_store_sk, null"}
        cols = ids.get(feed, "ss_ticket_number, ss_item_sk")
        no_key = " or ".join(f"{k} is null" for k in key.split(", "))
        query = f"""
            with d as (select distinct *, date_trunc('minute', _commit_ts) as tick from '{src}/{feed}.parquet'),
            r as (select *, case when _action not in ('INSERT', 'UPDATE', 'DELETE') then 'unknown_action'
                                 when {no_key} then 'null_key' end as why from d),
            ok as (select *, max(_seq) over (partition by {key}, tick) as top from r where why is null),
            tied as (select *, count(*) filter (_seq = top and _action <> 'DELETE') over (partition by {key}, tick) as n from ok)
            select '{feed}', why, tick, {cols}, _action, _is_update, _seq from r where why is not null
            union all select '{feed}', 'conflict', tick, {cols}, _action, _is_update, _seq from tied where n > 1"""
        expected += [dict(zip(got.columns, r, strict=True)) for r in con.execute(query).fetchall()]
    assert {r["reason"] for r in expected} == {"unknown_action", "null_key", "conflict"}
    assert_same_rows(rows, expected, got.columns)


def test_tables_under_quarantine_lack_only_the_rejected_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    check_tables(refreshed(spark, odd, quarantine=True), expected_tables(without_ties(odd)))


def test_a_failed_run_is_logged_and_made_good(spark, small, monkeypatch):
    roots = []
    plain = repair_jobs.refreshed
    monkeypatch.setattr(repair_jobs, "refreshed", lambda *a, **k: roots.append(plain(*a, **k)) or roots[-1])
    runs = as_dicts(repair_jobs.refresh_runs_after_failure(spark, small))
    ticks = duckdb.connect().execute(
        f"""select distinct date_trunc('minute', _commit_ts) from '{small}/store_sales_changes.parquet'
            where ss_ticket_number is not null and ss_item_sk is not null"""
    )
    ticks = sorted(t for (t,) in ticks.fetchall())
    good = {r["scheduled_time"]: r for r in runs if r["state"] == "SUCCEEDED"}
    assert sorted(good) == ticks and len(runs) == len(ticks) + 1
    (failed,) = [r for r in runs if r["state"] == "FAILED"]
    assert failed["scheduled_time"] == min(t for t in ticks if t >= dt.datetime(2025, 1, 15)) and "drill" in failed["error_message"]
    assert failed["completed_time"] <= good[failed["scheduled_time"]]["query_start_time"]
    assert all(r["error_message"] is None for r in good.values())
    check_tables(TableVersions(spark, roots[0].root), expected_tables(small))


def test_refused_sales_are_recovered_once(spark, small):
    versions = refreshed(spark, small)
    before, columns = as_dicts(versions.read(FACT)), versions.read(FACT).columns
    tables = expected_tables(small)
    known = {k: {r[k] for r in tables[t]} for k, t in (("customer_id", "dim_customer"), ("item_id", "dim_item"), ("store_id", "dim_store"))}
    present = {(r["ticket_number"], r["item_id"]) for r in tables["fact_store_sales"]}
    expected = [
        r
        for r in tables["silver_store_sales"]
        if not r["is_deleted"] and (r["ticket_number"], r["item_id"]) not in present and all(r[k] in v for k, v in known.items())
    ]
    added = as_dicts(repair_jobs.recover_sales(versions))
    assert expected
    assert_same_rows(added, expected, columns[:10])
    fresh = TableVersions(spark, versions.root)
    assert_same_rows(as_dicts(fresh.read(FACT)), before + added, columns)
    assert repair_jobs.recover_sales(fresh).count() == 0


def test_rebuild_equals_the_live_rows(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse: Warehouse = repair_jobs.rebuild_from_changes(spark, small, root)
    tables = expected_tables(small)
    for name, key in TABLES.items():
        if name.startswith("silver"):
            df = warehouse.read(*key)
            assert_same_rows(as_dicts(df), [r for r in tables[name] if not r["is_deleted"]], df.columns)
    live = {k: {r[k] for r in as_dicts(warehouse.read("silver", t))} for k, t in (("customer_id", "customer"), ("item_id", "item"), ("store_id", "store"))}
    sales = as_dicts(warehouse.read("silver", "store_sales"))
    fact = warehouse.read(*FACT)
    assert_same_rows(as_dicts(fact), [r for r in sales if all(r[k] in v for k, v in live.items())], fact.columns[:10])
    assert warehouse.read(*SILVER_CUSTOMER).count() == warehouse.read(*DIM_CUSTOMER).count()


def test_restore_then_go_on(spark, small):
    """Back to a moment between two backups, and before the first one; the refresh then ends as if nothing had happened."""
    at, first = dt.datetime(2025, 1, 15), dt.datetime(2025, 1, 8)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {f: f"{small}/{f}.parquet" for f in FEEDS}
    versions = run_refresh(spark, root, paths, start_paths=start_paths(spark, small), backups=[first, dt.datetime(2025, 1, 22)])
    end = versions.latest()[0]
    check_tables(versions, expected_tables(small))
    orphans = Refresher(spark, root).orphans().count()

    early = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in SOURCE_TABLES:
        os.symlink(f"{small}/{t}.parquet", f"{early}/{t}.parquet")
    for f in FEEDS:
        duckdb.connect().execute(f"copy (from '{small}/{f}.parquet' where _commit_ts < timestamp '{at}') to '{early}/{f}.parquet' (format parquet)")
    refresher = Refresher(spark, root)
    refresher.restore(at)
    assert refresher.versions.latest()[0] == end + 2  # one commit goes back, one applies the week up to the moment
    check_tables(refresher.versions, expected_tables(early))

    refresher.restore(dt.datetime(2025, 1, 1))
    assert refresher.versions.progress().tick is None
    check_tables(run_refresh(spark, root, paths), expected_tables(small))
    assert Refresher(spark, root).orphans().count() == orphans


def test_fact_drift_is_explained_by_deletes(spark, small):
    tables = refreshed(spark, small)
    rebuilt = repair_jobs.rebuild_warehouse_from_changes(spark, small)
    drift = repair_jobs.fact_drift(tables, rebuilt).cache()
    fact = tables.read(FACT)
    left = fact.exceptAll(drift.filter("found_in = 'refreshed'").select(*fact.columns))
    right = rebuilt.exceptAll(drift.filter("found_in = 'rebuilt'").select(*fact.columns))
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
    deleted = "customer_deleted or item_deleted or store_deleted"
    assert drift.filter("found_in = 'refreshed'").count() > 0
    assert drift.filter(f"(found_in = 'refreshed') <> ({deleted})").isEmpty()


def test_surplus_rows_count_repeats(spark):
    ddl = "a INT, b STRING"
    left = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], ddl)
    right = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], ddl)
    got = sorted(map(tuple, surplus_rows(left, right, ("old", "new")).collect()), key=str)
    assert got == [("new", 3, "y"), ("old", 1, None), ("old", 1, None)]
