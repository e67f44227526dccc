"""Near-duplicate texts by order MinHash.

A text's sketch holds, for several hash functions, the few least of its word runs (k-mers), kept
in the order in which they stand in the text; the second copy of a run counts as another run.  Two
texts agree in a sketch with a chance that follows their edit similarity.  Texts that agree
anywhere are candidates, and a banded alignment of their words decides.

Copies of one text are handled as one.  Each candidate group first compares its members to its
least text only, which joins most families with n - 1 pairs for n texts.  Where members are still in
different classes after that, all pairs across classes are compared too, until each is unlike or in
one class.  Word counts rule most of these out.  Sketches are grouped a second time by pairs of
neighbouring sketches, which finds more of the alike texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, split_words, window_hashes
from tidemark.sources.tables import read_source

#: Texts handled at once in a task.
BATCH = 256
#: Texts, and their words, in one block of a group; two blocks are compared in one task.
BLOCK, BLOCK_WORDS = 1000, 2_000_000
#: Counters into which the words of a text are dealt.
COUNTERS = 256


def sketches(words: np.ndarray, runs: np.ndarray, count: int, picked: int) -> np.ndarray:
    """Keys of the `count` order-MinHash sketches of one text, and of each sketch with the next.

    `runs` are the hashes of its word runs in text order.  A text shorter than a run is one run.
    """
    if not len(runs):
        runs = np.array([np.bitwise_xor.reduce(mix(words + np.arange(1, len(words) + 1, dtype=np.uint64)))])
    order = np.argsort(runs, kind="stable")
    equal = runs[order][1:] == runs[order][:-1]
    if equal.any():  # label each copy with its number
        begin = np.flatnonzero(np.concatenate(([True], ~equal)))
        number = np.arange(len(runs)) - np.repeat(begin, np.diff(np.append(begin, len(runs))))
        runs = runs.copy()
        runs[order] += number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    values = (runs[None, :] ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    if picked < len(runs):
        places = np.sort(np.argpartition(values, picked - 1, axis=1)[:, :picked], axis=1)
        values = np.take_along_axis(values, places, axis=1)
    else:
        values = np.broadcast_to(runs, (count, len(runs)))
    keys = seeds.copy()
    for column in values.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return np.concatenate((keys, mix(keys + np.uint64(3) * np.roll(keys, 1))))


def edit_distance(a: list, b: list, most: int) -> int:
    """Insertions, deletions and replacements between two sequences, or more than `most`.

    Only cells within `most` of the diagonal are looked at.  Each column of that band is a pair of
    bit vectors: where the distance rises and where it falls from one cell to the next below.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    band = (1 << 2 * most + 1) - 1
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i + most
    falls = (1 << most) - 1  # above the first word, the distance grows upwards
    rises = band ^ falls
    end, total = 1 << len(a) - len(b) + most, len(a) - len(b)
    for j, x in enumerate(b):
        equal = where.get(x, 0) >> j & band
        same = (((equal & rises) + rises ^ rises) | equal | falls) & band  # as the cell up and left
        if not same & end:
            total += 1
            if total > most:
                break
        right_rises = (falls | ~(same | rises)) << 1 | 1
        right_falls = (rises & same) << 1
        rises = ((right_falls | ~(same | right_rises)) & band) >> 1 | 1 << 2 * most
        falls = (same & right_rises & band) >> 1
    return total


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether at most (1 - similarity) of the longer text's words need an edit."""
    most = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    if len(a) == len(b) and np.count_nonzero(a != b) <= most:
        return True
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    both = np.concatenate((a, b))
    side = np.repeat([1, -1], [len(a), len(b)])
    words, place = np.unique(both, return_inverse=True)
    surplus = np.bincount(place, weights=side, minlength=len(words))
    if max(surplus[surplus > 0].sum(), -surplus[surplus < 0].sum()) > most:
        return False  # each edit mends one word on either side at most
    return edit_distance(a.tolist(), b.tolist(), most) <= most


def links_across(
    nodes: np.ndarray, classes: np.ndarray, blocks: np.ndarray, texts: list[np.ndarray], similarity: float
) -> list[tuple[int, int]]:
    """Links that leave no two alike texts in different classes.

    Texts of two blocks are compared across the blocks, texts of one block with each other.  An edit
    changes two of a text's word counts by one at most, so texts whose counts are too far apart
    can't be alike and aren't aligned.
    """
    classes, links = classes.copy(), []
    sizes = np.array([len(text) for text in texts])
    counts = np.array([np.bincount((text % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS) for text in texts], np.int32)
    one_block = (blocks == blocks[0]).all()
    for i in range(1, len(texts)):
        most = ((1 - similarity) * np.maximum(sizes[:i], sizes[i]) + 1e-9).astype(np.int64)
        longer = np.abs(sizes[:i] - sizes[i])
        others = np.flatnonzero((classes[:i] != classes[i]) & (longer <= most) & (one_block | (blocks[:i] != blocks[i])))
        apart = np.abs(counts[others] - counts[i]).sum(axis=1) + longer[others]
        for j in others[apart <= 2 * most[others]]:
            if classes[i] != classes[j] and alike(texts[i], texts[j], similarity):
                links.append((nodes[i], nodes[j]))
                classes[classes == classes[j]] = classes[i]
    return links


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    run: int = 5,
    similarity: float = 0.8,
    count: int = 16,
    picked: int = 2,
) -> DataFrame:
    """The near-duplicate class of every row: (`key`, text_hash, class_id, class_text_hash, class_size).

    Two texts are linked if they share a sketch of `run`-word runs and at most 1 - `similarity` of
    the longer one's words need an edit; linked texts, directly or through others, are one class.
    A class is named by its member with the least `key`, null first, then the least hash.
    Equal texts are always one class, those without words too.  A null text is a class of its own
    key.  Repeated rows stay.

    With 16 sketches of 2 runs, texts that share 80% of their word runs are found with a chance of
    over 0.9999, those that share half of them with 0.99.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("node", F.xxhash64("text"))
    rows = rows.where("text is not null")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            once = np.unique(whole.column(0).to_numpy(), return_index=True)[1]
            for at in range(0, len(once), BATCH):
                batch = whole.take(pa.array(once[at : at + BATCH]))
                words = split_words(batch.column(1))
                hashes = words.hashes()
                runs, starts = window_hashes(hashes, words.first, run)
                bounds = np.searchsorted(starts, words.first)
                full = np.flatnonzero(words.counts)
                keys = [
                    sketches(hashes[words.first[i] : words.first[i + 1]], runs[bounds[i] : bounds[i + 1]], count, picked)
                    for i in full
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(batch.column(0).to_numpy()[full], 2 * count), pa.int64()),
                        pa.array(np.concatenate(keys).view(np.int64) if keys else [], pa.int64()),
                        pa.array(np.repeat(words.counts[full], 2 * count), pa.int64()),
                    ],
                    ["node", "sketch", "words"],
                )

    members = rows.select("node", "text").mapInArrow(sketch, "node long, sketch long, words long")
    least = members.groupBy("sketch").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    groups = members.join(least, "sketch").where("node != first").select("sketch", "node", "first", "words").checkpoint()
    pairs = groups.select("node", "first").distinct().checkpoint()

    # One row of each text in a pair; copies are spread by their keys.
    texts = pairs.select(F.explode(F.array("node", "first")).alias("node")).distinct()
    one = rows.groupBy("node").agg(F.min("key").alias("key")).join(texts, "node", "left_semi")
    texts = rows.join(one, (rows.node == one.node) & rows.key.eqNullSafe(one.key), "left_semi").dropDuplicates(["node"])
    a = texts.select("node", F.col("text").alias("a"))
    b = texts.select(F.col("node").alias("first"), F.col("text").alias("b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH)
                x, y = split_words(batch.column("a")), split_words(batch.column("b"))
                hx, hy = x.hashes(), y.hashes()
                same = [
                    alike(hx[x.first[i] : x.first[i + 1]], hy[y.first[i] : y.first[i + 1]], similarity)
                    for i in range(len(batch))
                ]
                yield batch.select(["node", "first"]).filter(pa.array(same, pa.bool_()))

    links = pairs.join(a, "node").join(b, "first").select("node", "first", "a", "b").mapInArrow(verify, "node long, first long")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("first").alias("b"))).checkpoint()

    # Groups whose other members are still in different classes; of groups with the same members, one.
    rest = groups.select("sketch", "node", "words").distinct().join(classes, "node", "left")
    rest = rest.withColumn("component", F.coalesce("component", "node"))
    apart = rest.groupBy("sketch").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count("*").alias("size"),
        F.sum("words").alias("all_words"),
        F.bit_xor("node").alias("these"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    apart = apart.where("low < high").groupBy("size", "all_words", "these", "members").agg(F.min("sketch").alias("sketch"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("all_words") / BLOCK_WORDS))
    apart = apart.select("sketch", blocks.alias("blocks"))
    cells = rest.join(apart, "sketch").withColumn("block", F.pmod(F.xxhash64("node", "sketch"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("cell", F.xxhash64("sketch", F.least("block", "other"), F.greatest("block", "other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, found = None, [], []

        def finish() -> None:
            if len(held) > 1:
                nodes, classes, blocks, texts = zip(*held, strict=True)
                found.extend(links_across(np.array(nodes), np.array(classes), np.array(blocks), texts, similarity))
            held.clear()

        def links() -> pa.RecordBatch:
            ends = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH)
                words = split_words(batch.column("text"))
                hashes = words.hashes()
                numbers = (batch.column(name).to_pylist() for name in ("cell", "node", "component", "block"))
                for i, (own, *row) in enumerate(zip(*numbers, strict=True)):
                    if own != cell:
                        finish()
                        cell = own
                    held.append((*row, hashes[words.first[i] : words.first[i + 1]]))
                yield links()
        finish()
        yield links()

    cells = cells.select("cell", "node", "component", "block").join(texts, "node").select("cell", "node", "component", "block", "text")
    across = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").checkpoint()
    if not across.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))

    found = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).isNull().alias("none"))
    found = found.join(classes, found.text_hash == classes.node, "left")
    found = found.select(
        "key", "text_hash", "none", F.when(F.col("none"), F.xxhash64("key")).otherwise(F.coalesce("component", "text_hash")).alias("component")
    )
    named = found.groupBy("none", "component").agg(
        F.min(F.struct("key", "text_hash")).alias("least"), F.count("*").alias("class_size")
    )
    return found.join(named, ["none", "component"]).select(
        F.col("key").alias(key),
        "text_hash",
        F.col("least.key").alias("class_id"),
        F.col("least.text_hash").alias("class_text_hash"),
        "class_size",
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named by its least member, and the class's size."""
    return near_duplicates(read_source(spark, sf_dir, "documents")).select("doc_id", "class_id", "class_size")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`docs` with one row of every near-duplicate class: the member with the least doc_id."""
    text, key = "text", "doc_id"
    classes = near_duplicates(docs, text, key)
    kept = classes.select(F.col("class_id").alias("__key"), F.col("class_text_hash").alias("__hash")).distinct()
    marked = docs.withColumn("__hash", F.xxhash64(text)).withColumn("__key", F.col(key))
    same = marked["__key"].eqNullSafe(kept["__key"]) & (marked["__hash"] == kept["__hash"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["__key", "__hash"]).select(*docs.columns)
