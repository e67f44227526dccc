"""The manifest against trees built whole, and its versions against trees of the changed rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest
from tidemark.llm.manifest import build_manifest, leaf_digest


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def top(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def root(rows, change=None):
    """The root over all rows (part, key, text); one row's text may be changed first."""
    parts = {}
    for i, (part, key, text) in enumerate(rows):
        parts.setdefault(part, []).append((key, h(field(key), field(change[1] if change and change[0] == i else text))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    return top([top([leaf for _, leaf in sorted(parts[p], key=lambda x: x[0])]) for p in order])


@pytest.mark.parametrize("levels", [1, 4])
def test_versions_have_the_root_of_the_changed_data(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    rng = random.Random(1)
    sizes = {"a": 150, "b": 9, "é": 8, "": 1, None: 3, "z": 2}
    parts = [p for p, n in sizes.items() for _ in range(n)]
    keys = rng.sample(range(1000), len(parts))
    rows = [(p, k, rng.choice([None, "", "Text", f"TEXT {k}", "x" * 20_000])) for p, k in zip(parts, keys, strict=True)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "part string, key long, text string, size int")
    changed = F.when(F.col("key") % 2 == 0, leaf_digest("key", F.lower("text")))
    got = {r.key: r for r in build_manifest(table, "part", "key", leaf_digest("key", "text"), changed, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    whole = root(rows)
    for i, (_, key, text) in enumerate(rows):
        row = got[key]
        assert row.root == whole and row.leaf == h(field(key), field(text))
        lower = text and text.lower()
        assert row.version[-1] == (root(rows, (i, lower)) if key % 2 == 0 and lower != text else whole)
        assert row.version[0] == h(field(key), field(lower if key % 2 == 0 else text))


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None)], "part string, key long")
    leaf = leaf_digest("key")
    got = build_manifest(rows, "part", "key", leaf, F.lit(None).cast("string"), f"{tmp_path}/a").collect()
    one, none = h("1:1"), h("-")
    assert sorted(r.leaf for r in got) == sorted([one, one, none]) and {r.root for r in got} == {h(none, one, one)}
    assert build_manifest(rows.limit(0), "part", "key", leaf, F.lit(None).cast("string"), f"{tmp_path}/b").count() == 0
