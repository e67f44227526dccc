"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash, so equal texts stand side by side.  Ranges of that order are the
atoms; the smallest capacity with which the shards can hold all atoms in order is found by binary
search, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_source


def shards_needed(ends: list[int], capacity: int, start: int = 0) -> int:
    """Shards that greedy filling takes from atom `start` on; `ends` are the atoms' running totals from 0."""
    count = 0
    while start < len(ends) - 1:
        start = bisect_right(ends, ends[start] + capacity) - 1
        count += 1
    return count


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first begins, for the least possible largest shard.

    Among cuts that keep to this capacity, each is the one nearest to an equal share of what is
    left, so the last shards aren't short.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        last = bisect_right(ends, ends[start] + low) - 1
        fair = ends[start] + (ends[-1] - ends[start]) / left
        near = min(max(bisect_right(ends, fair) - 1, start), last)
        if near < last and ends[near + 1] - fair < fair - ends[near]:
            near += 1
        a, b = near, last  # the nearest from which the rest still fits
        while a < b:
            middle = (a + b) // 2
            if shards_needed(ends, low, middle) <= left - 1:
                b = middle
            else:
                a = middle + 1
        start = a
        cuts.append(start)
    return cuts


def shard_evenly(
    docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", overhead: int = 16, bits: int = 16, run: int = 100_000
) -> DataFrame:
    """`docs` with `size`, `shard` and `slot`.

    `size` is the text's UTF-8 length plus `overhead`; null counts as empty.  Equal texts share a
    shard.  The largest shard is as small as the order of the 2^`bits` atoms allows; their totals
    are all that reaches the driver.  `slot` numbers a shard's rows from 0 without gaps; each task
    numbers about `run` of them.  Columns of the input with these names are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("size", (F.octet_length(whole) + overhead).cast("long"))
    docs = docs.withColumn("__atom", F.shiftrightunsigned(F.xxhash64(whole), 64 - bits).cast("int"))
    atoms = docs.groupBy("__atom").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("__atom").collect()
    cuts = minimax_cuts([a["size"] for a in atoms], shards)
    begins = [atoms[c]["__atom"] if c < len(atoms) else 1 << bits for c in cuts]
    # Plain comparisons: the optimiser loses columns when it moves a filter on the result of a lambda function.
    shard = sum(((F.col("__atom") >= b).cast("int") for b in begins), F.lit(0))
    docs = docs.withColumn("shard", shard)

    parts = max(1, sum(a["rows"] for a in atoms) // run)
    docs = docs.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    counts = docs.groupBy("shard", "__part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "__part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy("shard", "__part").orderBy(key, "__atom", "size"))
    numbered = docs.withColumn("__number", number).join(counts, ["shard", "__part"])
    return numbered.withColumn("slot", F.col("__before") + F.col("__number") - 1).drop("__atom", "__part", "__before", "__number")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    docs = read_source(spark, sf_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_evenly(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
