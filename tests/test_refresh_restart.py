"""The refresh over several micro-batches and runs: feeds out of step, late changes, a failure before
a commit, a restart and a replay."""

import os
import shutil
import tempfile

import duckdb
import pytest

from conftest import as_dicts, assert_same_rows
from model import Model, feeds
from test_refresh_model import SOURCE_TABLES, TABLES
from tidemark.plans import bootstrap
from tidemark.plans.warehouse import Sources, Warehouse
from tidemark.streaming import state as state_module
from tidemark.streaming.refresh import FEEDS, Refresher, run_refresh, start_refresh
from tidemark.streaming.state import TableVersions

# Commit-time ranges the feeds are split into; each becomes one file per feed, delivered in order.
RANGES = (("2025-01-01", "2025-01-11"), ("2025-01-11", "2025-01-21"), ("2025-01-21", "2025-02-01"))


def split_feeds(src: str, ranges=RANGES, newest_first=()) -> dict[str, str]:
    """Feed folders holding one file per commit-time range, written oldest first but for the feeds named."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    paths = {}
    for feed in FEEDS:
        folder = f"{out}/{feed}"
        os.makedirs(folder)
        for i, (lo, hi) in enumerate(ranges):
            con.execute(
                f"copy (select * from '{src}/{feed}.parquet' where _commit_ts >= TIMESTAMP '{lo}' "
                f"and _commit_ts < TIMESTAMP '{hi}') to '{folder}/part-{i}.parquet' (format parquet)"
            )
            written = 1_700_000_000 + (len(ranges) - i if feed in newest_first else i)
            os.utime(f"{folder}/part-{i}.parquet", (written, written))
        paths[feed] = folder
    return paths


def start_paths(spark, src: str) -> dict:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/start")
    tables = bootstrap.build_start_state(Sources(spark, src), wh)
    return {k: wh.path(*k) for k in tables}


def check(spark, versions, src):
    model = Model(src)
    model.refresh(feeds(src))
    expected = model.tables()
    for name, key in TABLES.items():
        df = versions.read(key)
        assert_same_rows(as_dicts(df), expected[name], df.columns)


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_feeds_out_of_step_match_one_pass(spark, small):
    """One file of each feed at a time, where sales come before their customers and new changes before old."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_paths = split_feeds(small, newest_first=("customer_changes", "item_changes"))
    versions = run_refresh(spark, root, feed_paths, start_paths=start_paths(spark, small), max_files_per_trigger=1)
    check(spark, versions, small)


def test_failure_before_commit_then_restart_and_replay(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_paths = split_feeds(small)
    starts = start_paths(spark, small)
    real_commit = state_module.TableVersions.commit

    def failing_commit(self, batch_id, *args):
        if batch_id == 0:
            raise RuntimeError("stopped before the commit of batch 0")
        real_commit(self, batch_id, *args)

    monkeypatch.setattr(state_module.TableVersions, "commit", failing_commit)
    with pytest.raises(RuntimeError):
        run_refresh(spark, root, feed_paths, start_paths=starts, max_files_per_trigger=1)
    monkeypatch.setattr(state_module.TableVersions, "commit", real_commit)
    failed = Refresher(spark, root).runs().collect()
    assert failed and all(r.state == "FAILED" and "before the commit of batch 0" in r.error_message for r in failed)
    assert len({r.scheduled_time for r in failed}) == len(failed)
    versions = run_refresh(spark, root, feed_paths, start_paths=starts, max_files_per_trigger=1)
    check(spark, versions, small)

    # Forget that the stream finished its last batch, as if it stopped right after the tables
    # were committed: the restart runs that batch again, which must change nothing.
    last = len(RANGES) - 1
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{root}/_checkpoint/commits/{name}"):
            os.remove(f"{root}/_checkpoint/commits/{name}")
    again = run_refresh(spark, root, feed_paths, start_paths=starts, max_files_per_trigger=1)
    assert again.latest() == versions.latest()


def test_continuous_run_then_drain(spark, small):
    """A long-running query holds back the newest minutes; the next drain applies them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_paths = split_feeds(small)
    query = start_refresh(
        spark, root, feed_paths, start_paths=start_paths(spark, small), processing_time="1 second", max_files_per_trigger=1
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert TableVersions(spark, root).latest()[0] == len(RANGES) - 1
    versions = run_refresh(spark, root, feed_paths)
    assert versions.latest()[0] == len(RANGES)
    check(spark, versions, small)


def test_late_change_does_not_undo_a_newer_one(spark, small):
    """Changes that come after their minute was applied count only for keys without newer changes."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    older, newer = ("2025-01-01", "2025-01-16"), ("2025-01-16", "2025-02-01")
    feed = split_feeds(small, (newer,))["item_changes"]
    run_refresh(spark, root, {"item_changes": feed}, start_paths=start_paths(spark, small))
    late = split_feeds(small, (older,))["item_changes"]
    shutil.copy(f"{late}/part-0.parquet", f"{feed}/part-1.parquet")
    versions = run_refresh(spark, root, {"item_changes": feed})

    con = duckdb.connect()
    undoing = f"""from '{small}/item_changes.parquet' where _commit_ts < TIMESTAMP '{newer[0]}' and i_item_sk in
        (select i_item_sk from '{small}/item_changes.parquet' where _commit_ts >= TIMESTAMP '{newer[0]}')"""
    # A late change counts for nothing if any newer one of its key has come, with it or before it.
    expected_late = con.execute(
        f"""select count(*) from '{small}/item_changes.parquet' a where _commit_ts < TIMESTAMP '{newer[0]}' and exists
            (select 1 from '{small}/item_changes.parquet' b where a.i_item_sk = b.i_item_sk
             and (b._seq > a._seq or b._seq = a._seq and a._action = 'DELETE' and b._action <> 'DELETE'))"""
    ).fetchone()[0]
    assert expected_late > 0
    assert spark.read.parquet(Refresher(spark, root).late_changes).count() == expected_late

    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in (*SOURCE_TABLES, *FEEDS):
        if t != "item_changes":
            os.symlink(f"{small}/{t}.parquet", f"{src}/{t}.parquet")
    con.execute(
        f"""copy (select * from '{small}/item_changes.parquet' where _seq not in (select _seq {undoing}))
        to '{src}/item_changes.parquet' (format parquet)"""
    )
    model = Model(src)
    model.refresh(feeds(src))
    for name in ("silver_item", "dim_item"):
        df = versions.read(TABLES[name])
        assert_same_rows(as_dicts(df), model.tables()[name], df.columns)
