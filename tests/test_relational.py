"""The small relational, nested and text operators on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import concat_text, seeded_hash_bucket, time_text, uniform_int
from tidemark.operators.nested import build_object, collect_objects, extract_path, flatten_array
from tidemark.operators.relational import (
    attach_scalar,
    filter_ilike,
    find_orphans,
    keep_valid,
    layer_counts,
    lookup_join,
    lookup_keys,
    next_key,
    project_rename,
    require_keys,
    sort_rows,
    star_join,
    top_k,
)


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [(1, "Ann", 3), (2, None, 0), (None, "Bob", 5), (4, "Cy", None), (4, "Cy", None)], "id BIGINT, name STRING, qty BIGINT"
    )


def test_project_keys_and_validity(people):
    renamed = project_rename(people, {"key": "id", "label": F.upper("name"), "one": F.lit(1)})
    assert renamed.columns == ["key", "label", "one"]
    assert require_keys(people, ["id"]).count() == 4
    assert sorted((r["name"] for r in keep_valid(people, ["name"], ["qty"]).collect())) == ["Ann", "Bob"]
    assert lookup_keys(people, "id", [4, 4, 9]).count() == 2


def test_lookup_and_semi_joins_never_multiply(spark, people):
    dim = spark.createDataFrame([(1, "x"), (4, "y")], "k BIGINT, v STRING")
    looked = lookup_join(people, dim, "id", "k", {"v": "v"})
    assert looked.count() == people.count()
    assert sorted((r["id"], r["v"]) for r in looked.collect() if r["id"] is not None) == [(1, "x"), (2, None), (4, "y"), (4, "y")]
    versions = spark.createDataFrame([(1,), (1,), (4,)], "k BIGINT")
    assert star_join(people, [("id", versions, "k")]).count() == 3
    orphans = find_orphans(people, dim, "id", "k")
    assert [r["id"] for r in orphans.collect()] == [2]
    with pytest.raises(Exception, match="orphan row"):
        find_orphans(people, dim, "id", "k", strict=True).collect()


def test_counts_keys_scalars_and_order(spark, people):
    counts = layer_counts([("a", "people", people), ("b", "none", people.limit(0))])
    assert sorted(map(tuple, counts.collect())) == [("a", "people", 5), ("b", "none", 0)]
    assert next_key(people, "id").first()[0] == 5
    assert next_key(people.filter("id is null"), "id").first()[0] == 1
    with_total = attach_scalar(people, people.agg(F.sum("qty")), "total")
    assert {r["total"] for r in with_total.collect()} == {8}
    ordered = sort_rows(people, F.col("qty").desc_nulls_last(), F.col("id").asc_nulls_first())
    assert [r["qty"] for r in ordered.collect()] == [5, 3, 0, None, None]
    assert [r["id"] for r in top_k(people, [F.col("qty").desc_nulls_last()], 2).collect()] == [None, 1]


def test_ilike_wildcards(spark):
    names = spark.createDataFrame([("TASK_PROCESS_DIM_X",), ("task-process-dim",), ("PROCESSDIM",), ("other",)], "name STRING")
    got = sorted(r[0] for r in filter_ilike(names, "name", any_of=["%PROCESS_DIM%"]).collect())
    assert got == ["TASK_PROCESS_DIM_X", "task-process-dim"]


def test_objects_round_trip(spark):
    lines = spark.createDataFrame([(7, 2, "b"), (7, 1, "a"), (7, 1, "a"), (8, None, "c")], "t BIGINT, q BIGINT, s STRING")
    nested = collect_objects(lines, ["t"], {"q": "q", "s": "s"})
    rows = {r["t"]: r for r in nested.collect()}
    assert rows[7]["line_count"] == 3 and [x["q"] for x in rows[7]["lines"]] == [1, 1, 2]
    flat = flatten_array(nested, "lines", ["t"], {"q": "q", "s": "s"})
    assert sorted((r["t"], r["q"], r["s"]) for r in flat.collect() if r["q"] is not None) == [(7, 1, "a"), (7, 1, "a"), (7, 2, "b")]
    assert sorted(r["position"] for r in flat.filter("t = 7").collect()) == [0, 1, 2]
    as_json = lines.select(F.to_json(build_object({"q": "q", "s": "s"})).alias("j"))
    typed = as_json.select(extract_path("j", "$.q", "bigint").alias("q"), extract_path("j", "$.s", "string").alias("s"))
    assert sorted((r["q"], r["s"]) for r in typed.collect() if r["q"] is not None) == [(1, "a"), (1, "a"), (2, "b")]


def test_text_and_draws(spark):
    df = spark.createDataFrame([(9, 5, 7, 3), (None, 1, 2, 3)], "h INT, m INT, s INT, k BIGINT")
    got = df.select(time_text("h", "m", "s"), concat_text(F.lit("NC_"), "k"), seeded_hash_bucket(25, "k")).collect()
    assert got[0][0] == "9:5:7" and got[1][0] is None and got[0][1] == "NC_3"
    assert got[0][2] == got[1][2]
    draws = spark.range(5000).select(uniform_int(1, 10, 7, "q", "id").alias("q"))
    values = {r["q"] for r in draws.collect()}
    assert values == set(range(1, 11))
