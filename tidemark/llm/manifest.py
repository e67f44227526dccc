"""A Merkle manifest: one digest for a whole data set, and proofs for its rows.

Rows are the leaves of a tree per part of the data set (such as a language); each run of 8 nodes has
the digest of its joined digests as parent.  The parts' top nodes are leaves of one more tree, whose
top is the root.  Trees are built in aligned blocks, each a small subtree of its own, level of blocks
by level of blocks, until one node is left.

A changed row makes a new version of the tree: only the nodes above its leaf are copied, in its block
and then in the blocks above, and all others are shared with the first version.  Versions of any
number of rows need no tree of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_folder, read_source

FANOUT = 8
#: Levels of one block; it has at most 8^4 leaves.
LEVELS = 4
BLOCK = FANOUT**LEVELS

#: What lies above a node: siblings left and right of its path at each level up to the root, and the tops.
ABOVE = "`left` array<string>, `right` array<string>, subroot string, root string"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values: each is `-` if null, else its UTF-8 length, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(leaves: list[str], alone: bool) -> list[list[str]]:
    """All levels of one block, leaves first.

    A block that is the whole tree (`alone`) ends at its single top node; others always have
    `LEVELS` levels above the leaves, so that all tops stand at the same height.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The digests left and right of a leaf's path, joined at each level."""
    left, right = [], []
    for nodes in levels[:-1]:
        run = at - at % FANOUT
        left.append("".join(nodes[run:at]))
        right.append("".join(nodes[at + 1 : run + FANOUT]))
        at //= FANOUT
    return left, right


def copy_path(leaf: str, left: list[str], right: list[str]) -> list[str]:
    """The nodes that a version with another leaf has of its own, from the leaf to the root."""
    nodes = [leaf]
    for a, b in zip(left, right, strict=True):
        nodes.append(digest(a + nodes[-1] + b))
    return nodes


def _read_block(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    table = table.sort_by("at")
    return table, grow(table["digest"].to_pylist(), table["size"][0].as_py() <= BLOCK)


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top node of each block of `nodes` (tree, at, digest, size), as nodes of the next level of blocks."""

    def top(table: pa.Table) -> pa.Table:
        table, levels = _read_block(table)
        tree, at, size = (table[c][0].as_py() for c in ("tree", "at", "size"))
        row = {"tree": [tree], "at": [at // BLOCK], "digest": levels[-1], "size": [-(-size // BLOCK)]}
        return pa.table(row, schema=table.select(list(row)).schema)

    blocks = nodes.select("tree", "at", "digest", "size").groupBy("tree", F.floor(F.col("at") / BLOCK))
    return blocks.applyInArrow(top, "tree string, at long, digest string, size long")


def _with_above(nodes: DataFrame, above: DataFrame, rows: Callable[[pa.Table, list, dict], pa.Table], ddl: str) -> DataFrame:
    """Apply `rows` to each block of `nodes` with its levels and what lies above its top node."""

    def meet(table: pa.Table, tops: pa.Table) -> pa.Table:
        return rows(*_read_block(table), tops.to_pylist()[0])

    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
    return blocks.cogroup(above.groupBy("tree", F.col("at").alias("block"))).applyInArrow(meet, ddl)


def _paths(table: pa.Table, levels: list[list[str]], top: dict) -> pa.Table:
    """Each node's own siblings, then those of its block's top node."""
    rows = []
    for at, tree in enumerate(table["tree"].to_pylist()):
        left, right = siblings(levels, at)
        own = {"left": left + top["left"], "right": right + top["right"], "subroot": top["subroot"], "root": top["root"]}
        rows.append({"tree": tree, "at": table["at"][at].as_py()} | own)
    texts = pa.list_(pa.string())
    kinds = {"tree": pa.string(), "at": pa.int64(), "left": texts, "right": texts, "subroot": pa.string(), "root": pa.string()}
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def _versions(table: pa.Table, levels: list[list[str]], top: dict) -> pa.Table:
    """Each leaf's proof, and the nodes that its changed version copies."""
    proofs, copies = [], []
    for at, (leaf, changed) in enumerate(zip(table["digest"].to_pylist(), table["changed"].to_pylist(), strict=True)):
        left, right = siblings(levels, at)
        left, right = left + top["left"], right + top["right"]
        proofs.append(digest("".join([x + y for x, y in zip(left, right, strict=True)])))
        copies.append(copy_path(changed or leaf, left, right))
    out = table.drop_columns(["tree", "at", "size", "digest", "changed"]).append_column("leaf", table["digest"])
    out = out.append_column("subroot", pa.array([top["subroot"]] * len(table), pa.string()))
    out = out.append_column("root", pa.array([top["root"]] * len(table), pa.string()))
    return out.append_column("proof", pa.array(proofs, pa.string())).append_column("version", pa.array(copies, pa.list_(pa.string())))


def number_leaves(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """`leaves` with `at`, each one's place in its `tree` by `order`, from 0, and `size`, the tree's leaves.

    Rows are sorted in ranges, so one tree may fill many tasks; only the ranges' counts are added up.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(ranges.withColumn("__row", F.monotonically_increasing_id()), folder)
    part = F.shiftright("__row", 33)
    counts = rows.groupBy("tree", part.alias("__part")).agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("__rows").over(tree.orderBy("__part")) - F.col("__rows")
    counts = counts.select("tree", "__part", "__first", before.alias("__before"), F.sum("__rows").over(tree).alias("size"))
    numbered = rows.withColumn("__part", part).join(counts, ["tree", "__part"])
    return numbered.withColumn("at", F.col("__row") - F.col("__first") + F.col("__before")).drop("__row", "__part", "__first", "__before")


def build_manifest(rows: DataFrame, part: str, order: str, leaf: Column, changed: Column, folder: str) -> DataFrame:
    """(`order`, leaf, subroot, root, proof, version) for each row.

    Rows are leaves of the tree of their `part` (null is a part of its own, before all others), in
    ascending `order` and, if that is equal, by leaf.  `leaf` is a row's digest and `changed` that of
    its changed state, null if it has none.  `proof` is the digest of all siblings on the leaf's way to
    the root; `version` lists the nodes that the changed row's version has of its own, leaf first and
    its root last.  Intermediate tables go to `folder`.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(F.col(order), tree.alias("tree"), leaf.alias("digest"), changed.alias("changed"))
    leaves = materialize(number_leaves(leaves, [order, "digest"], f"{folder}/sorted"), f"{folder}/leaves")

    def climb(nodes: DataFrame, name: str) -> list[DataFrame]:
        """All levels of blocks over `nodes`, up to single nodes."""
        levels = [nodes]
        while levels[-1].agg(F.max("size")).first()[0] not in (None, 1) or len(levels) == 1:
            levels.append(materialize(block_tops(levels[-1]), f"{folder}/{name}-{len(levels)}"))
        return levels

    parts = climb(leaves, "parts")
    tops = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest", F.lit(None).cast("string").alias("changed"))
    tops = materialize(number_leaves(tops, ["part"], f"{folder}/tops-sorted"), f"{folder}/tops")
    whole = climb(tops, "whole")

    none = F.array().cast("array<string>")
    above = whole[-1].select("tree", "at", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    ddl = f"tree string, at long, {ABOVE}"
    for nodes in reversed(whole[:-1]):
        above = _with_above(nodes.select("tree", "at", "digest", "size"), above, _paths, ddl)
    above = above.join(tops.select("at", "part", "digest"), "at")
    above = above.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(parts[1:-1]):
        above = _with_above(nodes, above, _paths, ddl)
    kind = rows.select(order).schema[0].dataType.simpleString()
    ddl = f"`{order}` {kind}, leaf string, subroot string, root string, proof string, version array<string>"
    return _with_above(leaves, above, _versions, ddl)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by language, and what it says of tampered copies.

    Every third document (by checksum of its id) is tampered with: its letters A to Z turn to lower
    case.  A document verifies if its version of the tree has the manifest's root.
    """
    docs = read_source(spark, sf_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(tampered, leaf_digest(*fields, lower))
    rows = build_manifest(docs, "lang", "doc_id", leaf_digest(*fields, "text"), changed, new_run_folder(spark, "manifest"))
    rows = rows.withColumn("folded_root", F.element_at("version", -1))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
