"""Fingerprints of texts from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, gives the hash of any span by one subtraction
and one product.  Two spans are then compared in constant time, whatever their length, and the
longest common extension of two places is found by binary search.

A fingerprint keeps the prefix hashes at places that the text around them picks, so an edit moves
only the places near it.  The spans between places follow from the fingerprint alone.
"""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_source

#: Two primes below 2^31; products of residues fit in 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)
#: Characters that decide whether a place is picked, and how many places a text has at least.
AROUND = 8
PLACES = 16
#: Levels that mark a text's two ends, and its places at round numbers.
ENDS, ROUND = 64, 255
_RECORD = np.dtype([("at", "<u4"), ("level", "u1"), ("low", "<u4"), ("high", "<u4")])


class Powers:
    """Powers of the bases, or of their inverses, long enough for the longest text so far."""

    def __init__(self, sign: int = 1) -> None:
        self.sign, self.tables = sign, [np.ones(1, np.int64) for _ in PRIMES]
        self.inverse = Powers(-1) if sign == 1 else self

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) <= n:
            for i, (p, b) in enumerate(zip(PRIMES, BASES, strict=True)):
                old = self.tables[i]
                self.tables[i] = np.concatenate((old, old * pow(b, self.sign * len(old), p) % p))
        return self.tables


def characters(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def prefixes(text: np.ndarray, powers: Powers) -> list[np.ndarray]:
    """Prefix hashes under each prime: entry i covers the first i characters."""
    out = []
    for p, power in zip(PRIMES, powers.upto(len(text)), strict=True):
        sums = np.zeros(len(text) + 1, dtype=np.int64)
        np.cumsum((text + 1) * power[: len(text)] % p, out=sums[1:])
        out.append(sums % p)
    return out


def same_span(a: list[np.ndarray], i: int, b: list[np.ndarray], j: int, length: int, powers: Powers) -> bool:
    """Whether `length` characters from i on in one text equal those from j on in another."""
    table = powers.upto(max(i, j))
    return all(
        int(x[i + length] - x[i]) % p * int(t[j]) % p == int(y[j + length] - y[j]) % p * int(t[i]) % p
        for x, y, t, p in zip(a, b, table, PRIMES, strict=True)
    )


def common_extension(a: list[np.ndarray], i: int, b: list[np.ndarray], j: int, powers: Powers) -> int:
    """How many characters from i on in one text equal those from j on in another."""
    low, high = 0, min(len(a[0]) - 1 - i, len(b[0]) - 1 - j)
    while low < high:
        middle = (low + high + 1) // 2
        if same_span(a, i, b, j, middle, powers):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(text: np.ndarray, hashes: list[np.ndarray]) -> str:
    """Length and prefix hashes (from `prefixes`) at picked places, as text; equal texts have equal fingerprints.

    A place's level is the number of low zero bits in the hash of the characters before it; a text
    keeps the places of the highest level that leaves about 2 * PLACES of them, and its two ends.
    Places at round numbers in its second half, 8 to 17 of them, tell how far two texts begin alike,
    whatever is in them.
    """
    n = max(0, len(text) - AROUND)
    mixed = np.zeros(n, dtype=np.uint64)
    for column in range(AROUND):
        mixed += text[column : column + n].view(np.uint64)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    least = max(3, int(math.log2(max(1, len(text)) / PLACES / 2)))
    at = np.flatnonzero(mixed & np.uint64((1 << least) - 1) == 0)
    picked = mixed[at] | np.uint64(1 << 62)
    levels = np.log2((picked & (~picked + np.uint64(1))).astype(np.float64)).astype(np.uint8)
    step = 1 << max(0, len(text).bit_length() - 5)
    even = np.arange(len(text) // 2 // step * step, len(text) + 1, step)
    at = np.concatenate(([0], at + AROUND, [len(text)], even))
    records = np.zeros(len(at), dtype=_RECORD)
    records["at"], records["level"] = at, np.concatenate(([ENDS], levels, [ENDS], [ROUND] * len(even)))
    records["low"], records["high"] = (h[at] for h in hashes)
    return f"{least}:" + base64.b64encode(records.tobytes()).decode()


def _spans(records: np.ndarray, least: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of each span between places of at least a level, told by the fingerprint alone."""
    records = records[(records["level"] >= least) & (records["level"] != ROUND)]
    at = records["at"].astype(np.int64)
    lengths = np.diff(at)
    out = lengths.astype(np.uint64)
    for name, p, back in zip(("low", "high"), PRIMES, powers.inverse.upto(int(at[-1])), strict=True):
        spans = np.diff(records[name].astype(np.int64)) % p * back[at[:-1]] % p
        out = out * np.uint64(0x9E3779B97F4A7C15) + spans.astype(np.uint64)
    return out, lengths


def common_beginning(left: np.ndarray, right: np.ndarray) -> int:
    """How many characters two texts begin with alike, up to the last place that both fingerprints keep.

    Once two prefixes differ, all longer ones do, so a binary search over the shared places finds it.
    """
    places, i, j = np.intersect1d(left["at"], right["at"], return_indices=True)
    low, high = 0, len(places) - 1
    while low < high:
        middle = (low + high + 1) // 2
        x, y = left[i[middle]], right[j[middle]]
        if x["low"] == y["low"] and x["high"] == y["high"]:
            low = middle
        else:
            high = middle - 1
    return int(places[low])


def likeness(a: str, b: str, powers: Powers) -> float:
    """Share of the longer text, 0 to 1, that lies in spans which both fingerprints hold.

    It is at least the share of their common beginning, as far as the places that both keep tell.
    """
    if a == b:
        return 1.0
    marks = [x.partition(":") for x in (a, b)]
    least = max(int(x[0]) for x in marks)
    left, right = (np.frombuffer(base64.b64decode(x[2]), dtype=_RECORD) for x in marks)
    (x, nx), (y, ny) = _spans(left, least, powers), _spans(right, least, powers)
    longer = max(1, int(nx.sum()), int(ny.sum()))
    hashes, place = np.unique(np.concatenate((x, y)), return_inverse=True)
    both = np.minimum(np.bincount(place[: len(x)], minlength=len(hashes)), np.bincount(place[len(x) :], minlength=len(hashes)))
    size = np.zeros(len(hashes), dtype=np.int64)
    size[place[: len(x)]] = nx
    common = int((both * size).sum())
    return max(common, common_beginning(left, right)) / longer


def compare_with_next(docs: DataFrame, text: str = "text", key: str = "doc_id", part_bytes: int = 8 << 20) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness.

    The edited copy has its last quarter replaced by as many first characters of the next text, by
    ascending `key`; after the last comes the first.  Returns `key`, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, and same_start: how many characters the text
    and its edited copy begin with alike, found by binary search.  `key` must be a number.  A null text is
    empty; rows with a null key come first; rows with equal keys follow one another by their text.

    Keys are cut into ranges of about `part_bytes` of text.  Each range goes to one task with the
    text that follows it.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / part_bytes)
    number = docs.select(F.col("key").cast("double").alias("number"))
    cuts = sorted(set(number.approxQuantile("number", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    splits = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="number", outputCol="part", handleInvalid="keep")
    if not cuts:
        splits.setSplits([-math.inf, 0.0, math.inf])
    dealt = splits.transform(docs.withColumn("number", F.col("key").cast("double"))).drop("number")
    dealt = dealt.withColumn("part", F.when(F.col("key").isNull(), -1).otherwise(F.col("part")).cast("int"))

    # The first text of each range follows the last of the range before; one row for each range.
    firsts = dealt.groupBy("part").agg(F.min("key").alias("key"))
    order = [r["part"] for r in firsts.select("part").orderBy("part").collect()]
    before = docs.sparkSession.createDataFrame([(p, order[i - 1]) for i, p in enumerate(order)], "part int, before int")
    heads = dealt.join(F.broadcast(firsts), (dealt.part == firsts.part) & dealt.key.eqNullSafe(firsts.key), "left_semi")
    heads = heads.groupBy("part").agg(F.min("text").alias("follows"))
    heads = heads.join(F.broadcast(before), "part").select(F.col("before").alias("part"), "follows")

    def compare(table: pa.Table, follows: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        if table.column("key").null_count:
            table = table.take(pc.sort_indices(table, [("key", "ascending"), ("text", "ascending")], null_placement="at_start"))
        powers, rows = Powers(), []
        texts = table.column("text")

        def hashed(text: str) -> tuple[list[np.ndarray], str]:
            letters = characters(text)
            hashes = prefixes(letters, powers)
            return hashes, fingerprint(letters, hashes)

        own = texts[0].as_py()
        hashes, mark = hashed(own)
        for i in range(len(table)):
            after = texts[i + 1].as_py() if i + 1 < len(table) else follows.column("follows")[0].as_py()
            after_hashes, after_mark = hashed(after)
            quarter = len(own) // 4
            edited = own[: len(own) - quarter] + after[:quarter]
            edited_hashes, edited_mark = hashed(edited)
            digest = hashlib.sha256(edited.encode()).hexdigest()
            rows.append(
                (
                    len(own),
                    digest,
                    mark,
                    edited_mark,
                    likeness(mark, edited_mark, powers),
                    likeness(mark, after_mark, powers),
                    common_extension(hashes, 0, edited_hashes, 0, powers),
                )
            )
            own, hashes, mark = after, after_hashes, after_mark
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
        return pa.table({"key": table.column("key"), **dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))})

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_start long"
    return dealt.groupBy("part").cogroup(heads.groupBy("part")).applyInArrow(compare, schema).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return compare_with_next(read_source(spark, sf_dir, "documents"))
