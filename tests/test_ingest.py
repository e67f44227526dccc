"""Landing the change feeds: deduplicated, restartable, failing on unknown actions."""

import tempfile

import duckdb
import pytest

from tidemark.streaming.ingest import land_change_feeds, landed_counts
from tidemark.streaming.refresh import FEEDS


def expected_counts(src):
    con = duckdb.connect()
    out = {}
    for feed in FEEDS:
        for d, a, n in con.execute(
            f"select cast(_commit_ts as date), _action, count(*) from (select distinct * from '{src}/{feed}.parquet') group by all"
        ).fetchall():
            out[(feed, d, a)] = n
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_twice_lands_each_row_once(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {f: f"{src}/{f}.parquet" for f in FEEDS}
    land_change_feeds(spark, root, paths)
    first = {(r[0], r[1], r[2]): r[3] for r in landed_counts(spark, root).collect()}
    assert first == expected_counts(src)
    # The same stream restarted from its checkpoint reads nothing new.
    land_change_feeds(spark, root, paths)
    assert {(r[0], r[1], r[2]): r[3] for r in landed_counts(spark, root).collect()} == first
    # A second stream with a fresh checkpoint reads every row again and finds each one landed.
    land_change_feeds(spark, root, paths, checkpoint=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    second = {(r[0], r[1], r[2]): r[3] for r in landed_counts(spark, root).collect()}
    assert second == first


def test_unknown_action_fails(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up feed copy whose first row carries an action the format does not allow.
    duckdb.connect().execute(
        f"copy (select * replace (case when row_number() over () = 1 then 'MERGE' else _action end as _action) "
        f"from '{src}/item_changes.parquet') to '{bad}/item_changes.parquet' (format parquet)"
    )
    with pytest.raises(Exception, match="unknown change action"):
        land_change_feeds(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), {"item_changes": f"{bad}/item_changes.parquet"})
