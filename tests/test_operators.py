"""Samples, snapshot differences, history reads and integrity checks."""

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import as_dicts, assert_same_rows
from tidemark.operators.changes import apply_net_changes, net_changes, snapshot_diff
from tidemark.operators.history import as_of, integrity_violations, version_at
from tidemark.operators.sampling import sample_n, sample_seeded
from tidemark.plans import load_jobs, refresh_jobs
from tidemark.plans.warehouse import Sources
from tidemark.sources import schemas


def test_hash_sample_does_not_depend_on_partitioning(spark, data_dir):
    customers = Sources(spark, f"{data_dir}/sf0.01").customer()
    one = sample_seeded(customers.repartition(1), ["c_customer_sk"], 3, 25)
    many = sample_seeded(customers.repartition(7, "c_customer_id"), ["c_customer_sk"], 3, 25)
    assert sorted(r[0] for r in one.select("c_customer_sk").collect()) == sorted(r[0] for r in many.select("c_customer_sk").collect())
    assert sample_n(customers.repartition(5), "c_customer_sk", 50, 25).select("c_customer_sk").collect() == \
        sample_n(customers.repartition(1), "c_customer_sk", 50, 25).select("c_customer_sk").collect()


def test_bootstrap_sample_size_is_within_bound(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    full = load_jobs.bootstrap_warehouse(spark, src, sales_percent=100)
    full_rows = as_dicts(full)
    n = len(full_rows)
    sampled = load_jobs.bootstrap_warehouse(spark, src)
    p = 0.01
    got = sampled.count()
    assert abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 2
    full_keys = {tuple(sorted(r.items())) for r in full_rows}
    assert all(tuple(sorted(r.items())) in full_keys for r in as_dicts(sampled))


def test_applying_the_diff_to_old_gives_new(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    old = src.customer()
    nets = net_changes(src.feed("customer_changes"), ["c_customer_sk"])
    new = apply_net_changes(old, nets, ["c_customer_sk"], old.columns)
    diff = snapshot_diff(old, new, ["c_customer_sk"])
    deletes = diff.filter(F.col("_action") == "DELETE").select("c_customer_sk")
    inserts = diff.filter(F.col("_action") == "INSERT").select(*old.columns)
    rebuilt = old.join(deletes, "c_customer_sk", "left_anti").select(*old.columns).unionByName(inserts)
    assert_same_rows(as_dicts(rebuilt), as_dicts(new), old.columns)
    pairs = diff.filter(F.col("_is_update")).groupBy("c_customer_sk").count()
    assert pairs.filter(F.col("count") != 2).count() == 0


def test_diff_of_equal_snapshots_is_empty(spark, data_dir):
    old = Sources(spark, f"{data_dir}/sf0.001").customer()
    assert snapshot_diff(old, old, ["c_customer_sk"]).count() == 0


VERSION_DDL = "k BIGINT, v STRING, from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, current_flag BOOLEAN"
T = [dt.datetime(2025, 1, d) for d in range(1, 8)]


def test_as_of_and_version_at(spark):
    dim = spark.createDataFrame(
        [(1, "a", None, T[2], False), (1, "b", T[2], None, True), (2, "c", T[4], None, True)], VERSION_DDL
    )
    assert sorted(tuple(r) for r in as_of(dim, T[3]).select("k", "v").collect()) == [(1, "b")]
    assert sorted(tuple(r) for r in as_of(dim, T[1]).select("k", "v").collect()) == [(1, "a")]
    facts = spark.createDataFrame(
        [(1, T[1]), (1, T[2]), (1, T[2]), (2, T[3]), (2, None), (3, T[5])], "k BIGINT, at TIMESTAMP_NTZ"
    )
    got = sorted(
        (tuple(r) for r in version_at(facts, dim, "k", "k", "at", {"vv": "v"}).select("k", "at", "vv").collect()),
        key=repr,
    )
    assert got == sorted(
        [(1, T[1], "a"), (1, T[2], "b"), (1, T[2], "b"), (2, T[3], None), (2, None, None), (3, T[5], None)], key=repr
    )


def test_integrity_violations(spark):
    dim = spark.createDataFrame(
        [
            (1, "ok", None, T[2], False), (1, "ok", T[2], None, True),
            (2, "two current", T[1], None, True), (2, "two current", T[3], None, True),
            (3, "overlap", T[1], T[4], False), (3, "overlap", T[3], T[5], False),
            (4, "open not current", T[1], None, False),
            (5, "closed but current", T[1], T[2], True),
            (6, "empty interval", T[2], T[2], False), (6, "empty interval", T[2], None, True),
        ],
        VERSION_DDL,
    )
    got = sorted(tuple(r) for r in integrity_violations(dim, "k", "d").collect())
    assert got == [
        ("d", 2, "many_current"), ("d", 2, "overlap"),
        ("d", 3, "overlap"),
        ("d", 4, "flag_mismatch"),
        ("d", 5, "flag_mismatch"),
    ]


def test_refreshed_dimensions_keep_the_version_rules(spark, data_dir):
    assert refresh_jobs.scd2_integrity_violations(spark, f"{data_dir}/sf0.01").count() == 0


def test_point_in_time_reads_match_brute_force(spark, data_dir):
    """as_of and version_at over the refreshed tables of the tick model, against plain Python."""
    from model import Model, feeds

    src = f"{data_dir}/sf0.001"
    model = Model(src)
    model.refresh(feeds(src))
    tables = model.tables()
    dim_cols = schemas.column_names(schemas.DIM_CUSTOMER)
    fact_cols = schemas.column_names(schemas.FACT_STORE_SALES)
    dim = spark.createDataFrame([tuple(r[c] for c in dim_cols) for r in tables["dim_customer"]], schemas.struct_type(schemas.DIM_CUSTOMER))
    fact = spark.createDataFrame([tuple(r[c] for c in fact_cols) for r in tables["fact_store_sales"]], schemas.struct_type(schemas.FACT_STORE_SALES))

    def valid(v, at):
        return (v["from_dt"] is None or v["from_dt"] <= at) and (v["to_dt"] is None or at < v["to_dt"])

    at = dt.datetime(2025, 1, 15)
    expected = [v for v in tables["dim_customer"] if valid(v, at)]
    assert_same_rows(as_dicts(as_of(dim, at)), expected, dim_cols)

    by_key = {}
    for v in tables["dim_customer"]:
        by_key.setdefault(v["customer_id"], []).append(v)
    expected_rows = []
    for f in tables["fact_store_sales"]:
        match = [v for v in by_key.get(f["customer_id"], []) if f["sold_at"] is not None and valid(v, f["sold_at"])]
        assert len(match) <= 1
        v = match[0] if match else {}
        expected_rows.append(dict(f, customer_from_dt=v.get("from_dt"), first_name=v.get("first_name")))
    got = version_at(fact, dim, "customer_id", "customer_id", "sold_at", {"customer_from_dt": "from_dt", "first_name": "first_name"})
    assert_same_rows(as_dicts(got), expected_rows, fact_cols + ["customer_from_dt", "first_name"])
    assert any(r["customer_from_dt"] is not None for r in expected_rows)



def test_version_at_of_repeated_keys_and_unknown_times(spark):
    facts = spark.createDataFrame(
        [(1, T[1]), (1, T[3]), (1, T[5]), (1, None), (2, T[3]), (3, T[3])], "k BIGINT, at TIMESTAMP_NTZ"
    )
    dim = spark.createDataFrame(
        [(1, "a", None, T[2], False), (1, "b", T[2], None, True), (2, "c", T[4], None, True)], VERSION_DDL
    )
    got = version_at(facts, dim, "k", "k", "at", {"vv": "v"}).select("k", "at", "vv")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, T[1], "a"), (1, T[3], "b"), (1, T[5], "b"), (1, None, None), (2, T[3], None), (3, T[3], None)], key=repr
    )
