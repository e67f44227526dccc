"""One batch through every merge: the golden table of keys 1..9 and a NULL key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import net_changes
from tidemark.operators.merge import project_changes, scd1_merge, scd2_events, scd2_merge, soft_delete_upsert
from tidemark.plans.incremental import tick_nets

T0 = dt.datetime(2025, 1, 1)
EARLIER = dt.datetime(2024, 12, 1)
COMMIT = dt.datetime(2025, 1, 5, 10, 0, 30)
T1 = dt.datetime(2025, 1, 5, 10, 1)  # the end of the commit's minute
CHANGE_DDL = "k BIGINT, v STRING, _action STRING, _is_update BOOLEAN, _seq BIGINT, _commit_ts TIMESTAMP_NTZ"


def change(k, v, action, seq, is_update=False):
    return (k, v, action, is_update, seq, COMMIT + dt.timedelta(microseconds=seq))


@pytest.fixture(scope="module")
def batch(spark):
    silver = spark.createDataFrame(
        [(1, "A", False), (2, "B", False), (3, "C", False), (4, "D", True), (8, "H", False), (9, "J", False)],
        "key BIGINT, val STRING, is_deleted BOOLEAN",
    )
    dim = spark.createDataFrame(
        [
            (1, "A", T0, None, True),
            (2, "B", T0, None, True),
            (3, "C", T0, None, True),
            (4, "D", EARLIER, T0, False),
            (8, "H", T0, None, True),
            (9, "J", T0, None, True),
        ],
        "key BIGINT, val STRING, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, current_flag BOOLEAN",
    )
    changes = spark.createDataFrame(
        [
            change(1, "A", "DELETE", 10, True),
            change(1, "A2", "INSERT", 10, True),
            change(2, "B", "DELETE", 11),
            change(4, "D2", "INSERT", 12),
            change(5, "E", "INSERT", 13),
            change(6, "F", "DELETE", 14),
            change(7, "G", "INSERT", 15),
            change(7, "G", "DELETE", 16),
            change(8, "H", "UPDATE", 17),
            change(9, "J2", "UPDATE", 18),
            change(9, "J3", "UPDATE", 19),
            change(None, "X", "INSERT", 20),
        ],
        CHANGE_DDL,
    )
    nets = tick_nets(changes, ("k",))
    projected = project_changes(nets, {"key": F.col("k"), "val": F.col("v")}, extra=["_as_of"])
    return silver, dim, projected


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_silver_soft_delete_upsert(batch):
    silver, _, changes = batch
    out = soft_delete_upsert(silver, changes, ["key"])
    assert rows(out, "key", "val", "is_deleted") == [
        (1, "A2", False), (2, "B", True), (3, "C", False), (4, "D2", False), (5, "E", False), (8, "H", False), (9, "J3", False),
    ]


def test_type2_dimension(batch):
    silver, dim, changes = batch
    events = scd2_events(silver, changes, ["key"], ["val"], ["key", "val"])
    out = scd2_merge(dim, events, ["key"])
    assert rows(out, "key", "val", "from_dt", "to_dt", "current_flag") == [
        (1, "A", T0, T1, False),
        (1, "A2", T1, None, True),
        (2, "B", T0, T1, False),
        (3, "C", T0, None, True),
        (4, "D", EARLIER, T0, False),
        (4, "D2", T1, None, True),
        (5, "E", T1, None, True),
        (8, "H", T0, None, True),
        (9, "J", T0, T1, False),
        (9, "J3", T1, None, True),
    ]


def test_type1_dimension(batch, spark):
    silver, _, changes = batch
    dim = silver.filter(~F.col("is_deleted")).select("key", "val")
    out = scd1_merge(dim, changes.select("_tick", "_live", "key", "val"), ["key"])
    assert rows(out, "key", "val") == [(1, "A2"), (3, "C"), (4, "D2"), (5, "E"), (8, "H"), (9, "J3")]


def test_several_ticks_give_one_version_per_tick(spark):
    """A key changed in two ticks gets a version per tick; within one tick only the net change counts."""
    silver = spark.createDataFrame([(1, "A", False)], "key BIGINT, val STRING, is_deleted BOOLEAN")
    dim = spark.createDataFrame([(1, "A", T0, None, True)], "key BIGINT, val STRING, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, current_flag BOOLEAN")
    second = COMMIT + dt.timedelta(minutes=5)
    changes = spark.createDataFrame(
        [
            (1, "B", "UPDATE", False, 1, COMMIT),
            (1, "C", "UPDATE", False, 2, COMMIT),
            (1, "C", "DELETE", False, 3, second),
            (1, "D", "INSERT", False, 4, second + dt.timedelta(minutes=1)),
        ],
        CHANGE_DDL,
    )
    projected = project_changes(tick_nets(changes, ("k",)), {"key": F.col("k"), "val": F.col("v")}, extra=["_as_of"])
    events = scd2_events(silver, projected, ["key"], ["val"], ["key", "val"])
    out = scd2_merge(dim, events, ["key"])
    t_c, t_del, t_d = T1, dt.datetime(2025, 1, 5, 10, 6), dt.datetime(2025, 1, 5, 10, 7)
    assert rows(out, "val", "from_dt", "to_dt", "current_flag") == [
        ("A", T0, t_c, False),
        ("C", t_c, t_del, False),
        ("D", t_d, None, True),
    ]
    assert rows(soft_delete_upsert(silver, projected, ["key"]), "key", "val", "is_deleted") == [(1, "D", False)]


def test_tied_images_fail(spark):
    changes = spark.createDataFrame([change(1, "A", "INSERT", 5), change(1, "B", "INSERT", 5)], CHANGE_DDL)
    with pytest.raises(Exception, match="share the highest _seq"):
        tick_nets(changes, ("k",)).collect()


def test_identical_rows_count_once(spark):
    changes = spark.createDataFrame([change(1, "A", "INSERT", 5), change(1, "A", "INSERT", 5)], CHANGE_DDL)
    assert tick_nets(changes, ("k",)).count() == 1


def test_unknown_action_fails(spark):
    # A made-up change row with an action the feed format does not allow.
    changes = spark.createDataFrame([change(1, "A", "upsert", 5)], CHANGE_DDL)
    with pytest.raises(Exception, match="unknown change action"):
        tick_nets(changes, ("k",)).collect()


def test_merge_into_first_true_clause_wins(spark):
    from tidemark.operators.merge import match_changes, merge_into

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k BIGINT, v STRING, n BIGINT")
    source = spark.createDataFrame([(1, "a1", "U"), (2, "b1", "D"), (4, "d", "I"), (5, "e", "D"), (None, "x", "I")], "k BIGINT, v STRING, op STRING")
    out = merge_into(
        target,
        source,
        ["k"],
        matched=[(F.col("s.op") == "D", "delete", None), (None, "update", {"v": F.col("s.v"), "n": F.col("t.n") + 1})],
        not_matched=[(F.col("s.op") == "I", {"k": F.col("s.k"), "v": F.col("s.v"), "n": F.lit(0)})],
    )
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([(1, "a1", 11), (3, "c", 30), (4, "d", 0), (None, "x", 0)], key=repr)
    dup = spark.createDataFrame([(1, "a", "U"), (1, "b", "U")], "k BIGINT, v STRING, op STRING")
    with pytest.raises(Exception, match="duplicate keys"):
        merge_into(target, dup, ["k"], matched=[(None, "update", {"v": F.col("s.v")})]).collect()
    tagged = match_changes(target, source, ["k"], where=F.col("n") > 15)
    assert sorted((r["k"], r["_matched"]) for r in tagged.collect() if r["k"] is not None) == [(1, False), (2, True), (4, False), (5, False)]


def test_images_that_differ_only_in_where_a_null_stands_are_tied(spark):
    rows = [(1, 5, None, "INSERT", 7), (1, None, 5, "INSERT", 7)]
    changes = spark.createDataFrame(rows, "k int, a int, b int, _action string, _seq long")
    with pytest.raises(Exception, match=r'highest _seq: \{"k":1\}'):
        net_changes(changes, ["k"]).collect()
    once = spark.createDataFrame([rows[0], rows[0]], changes.schema)
    assert net_changes(once, ["k"]).count() == 1
