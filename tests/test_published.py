"""Published changes against a model that compares the tables right before and after every tick."""

import datetime as dt
import os
from collections import Counter, defaultdict

from conftest import as_dicts
from model import Model, feeds
from test_refresh_model import TABLES, without_ties
from test_refresh_restart import start_paths
from test_repairs import deliver
from tidemark.plans.incremental import DIM_CUSTOMER, SILVER_CUSTOMER
from tidemark.plans.refresh_jobs import publish_warehouse_changes, refreshed
from tidemark.plans.rules import FEED_KEYS
from tidemark.plans.warehouse import DDL, read_declared
from tidemark.sources import schemas
from tidemark.sources.tables import new_run_folder
from tidemark.streaming.refresh import FEEDS, Refresher, run_refresh


def rows_of(model: Model, nets: dict[str, set], columns: dict[str, list[str]]) -> dict[str, Counter]:
    """The rows of every table that have one of the keys changed in a tick; no other row changes in it."""
    customers, stores, items, sales = (nets.get(f, set()) for f in FEEDS)
    tables = {
        "silver_customer": [model.silver_c[k] for (k,) in customers if k in model.silver_c],
        "silver_store": [model.silver_s[k] for (k,) in stores if k in model.silver_s],
        "silver_item": [model.silver_i[k] for (k,) in items if k in model.silver_i],
        "silver_store_sales": [r for k in sales for r in model.silver_ss.get(k, [])],
        "dim_customer": [v for v in model.dim_c if (v["customer_id"],) in customers],
        "dim_store": [v for v in model.dim_s if (v["store_id"],) in stores],
        "dim_item": [model.dim_i[k] for (k,) in items if k in model.dim_i],
        "fact_store_sales": [r for k in sales for r in model.fact.get(k, [])],
    }
    return {name: Counter(tuple(r[c] for c in columns[name]) for r in rows) for name, rows in tables.items()}


def expected_changes(src: str, columns: dict[str, list[str]]) -> dict[str, Counter]:
    """For each table, (tick, action, row) and how often it is published."""
    by_tick = defaultdict(lambda: defaultdict(list))
    for name, rows in feeds(src).items():
        for r in rows:
            by_tick[r["_commit_ts"].replace(second=0, microsecond=0)][name].append(r)
    model, out = Model(src), {name: Counter() for name in columns}
    for tick in sorted(by_tick):
        keys = {name: {tuple(r[k] for k in FEED_KEYS[name]) for r in rows} for name, rows in by_tick[tick].items()}
        before = rows_of(model, keys, columns)
        model.refresh(by_tick[tick])
        after = rows_of(model, keys, columns)
        for name in columns:
            for action, rows in (("INSERT", after[name] - before[name]), ("DELETE", before[name] - after[name])):
                for row, n in rows.items():
                    out[name][tick, action, row] += n
    return out


def check_published(refresher: Refresher, src: str) -> None:
    columns = {name: refresher.versions.read(key).columns for name, key in TABLES.items()}
    expected = expected_changes(src, columns)
    for name, key in TABLES.items():
        rows = as_dicts(refresher.published(key))
        got = Counter((r["tick_start"], r["_action"], tuple(r[c] for c in columns[name])) for r in rows)
        assert got == expected[name], (name, list((got - expected[name]).items())[:2], list((expected[name] - got).items())[:2])
        assert got


def test_each_tick_publishes_what_it_changed(spark, data_dir):
    """On rows with nulls, repeated rows and repeated keys, against the tables before and after each tick."""
    src = without_ties(f"{data_dir}/odd")
    check_published(Refresher(spark, refreshed(spark, src, publish=True).root), src)


def test_restarts_lose_and_repeat_nothing(spark, sf0001):
    """Three runs, the second of which first fails after it has published and before it commits."""
    root, paths = new_run_folder(spark, "published"), {f: f"{sf0001}/{f}.parquet" for f in FEEDS}
    run_refresh(spark, root, paths, start_paths=start_paths(spark, sf0001), until=dt.datetime(2025, 1, 10), publish=True)
    failing = Refresher(spark, root, publish=True)
    commit = failing.versions.commit

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    failing.versions.commit = stop
    try:
        failing.apply_landed()
    except RuntimeError as error:
        assert "stopped" in str(error)
    failing.versions.commit = commit
    run_refresh(spark, root, paths, until=dt.datetime(2025, 1, 20), publish=True)
    run_refresh(spark, root, paths, publish=True)
    check_published(Refresher(spark, root), sf0001)


def test_late_changes_are_published_too(spark, sf0001):
    """A made-up change that comes after its minute was applied replaces the version which that minute opened."""
    root, feed, start = new_run_folder(spark, "published"), new_run_folder(spark, "feed"), start_paths(spark, sf0001)
    os.makedirs(feed)
    for file, seq, name in (("a", 5, "old"), ("b", 6, "new")):
        deliver(sf0001, feed, file, "customer_changes", 2, {"c_first_name": name, "_seq": seq, "_at": f"10:00:{seq * 8}"})
        versions = run_refresh(spark, root, {"customer_changes": feed}, start_paths=start, publish=True)
    for key in (SILVER_CUSTOMER, DIM_CUSTOMER):
        final = versions.read(key)
        moves = Refresher(spark, root).published(key)
        rows = Counter(tuple(r) for r in read_declared(spark, start[key], DDL[key]).collect())
        for r in moves.orderBy("batch_id", "tick_start", "_action").select("_action", *final.columns).collect():
            rows[tuple(r)[1:]] += 1 if r["_action"] == "INSERT" else -1
            assert rows[tuple(r)[1:]] >= 0
        assert +rows == Counter(tuple(r) for r in final.collect())
        assert moves.select("batch_id").distinct().count() == 2


def test_published_counts(spark, sf0001):
    expected = Counter()
    columns = {name: schemas.column_names(DDL[key]) for name, key in TABLES.items()}
    for name, rows in expected_changes(sf0001, columns).items():
        for (tick, action, _), n in rows.items():
            expected[tick, *TABLES[name], action] += n
    assert {tuple(r)[:4]: r.row_count for r in publish_warehouse_changes(spark, sf0001).collect()} == expected
