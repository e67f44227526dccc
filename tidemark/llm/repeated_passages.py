"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.  Windows whose hash
occurs anywhere else are repeated; overlapping repeated windows merge into the longest intervals,
and those are cut out of the texts.

How it runs: rows are dealt into chunks of bounded size.  A chunk sends the sorted distinct hashes
of its windows to hash ranges, as one packed array for each range, so a passage that occurs in
every document counts once for each chunk.  A range finds the hashes that more than one chunk
sent and answers each chunk with one bit for each hash.  Chunks then cut their own texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, split_words, window_hashes
from tidemark.sources.tables import read_source

#: UTF-8 bytes of text in a chunk, and bytes of window hashes in a hash range, on average.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes with equal byte places side by side: the high bytes then compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _cut(words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts without the removed words and the white space after them."""
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    upto = np.empty(len(words.starts), dtype=np.int64)
    upto[:-1] = words.starts[1:]
    last = words.first[1:][words.counts > 0] - 1
    upto[last] = words.offsets[1:][words.counts > 0]
    change[words.starts[removed]] += 1
    np.subtract.at(change, upto[removed], 1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    kept = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept[1:])
    return words.data[keep], kept[words.offsets]


def remove_repeated_passages(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    window: int = 35,
    chunk_bytes: int = CHUNK_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and the counts `n_words` and `n_removed`.

    A word goes if it lies in a window of `window` words that also starts anywhere else, in the
    same text or another; all copies go.  Windows are judged on the texts as given.  What stays
    keeps its white space.  A null text stays null and has no words; a text shorter than a window
    stays as it is.  Every row is kept, repeated rows too.  Columns of the input that are named
    like the two counts are replaced.  `key` only deals rows into chunks; it may be null.

    Two different windows share a 64-bit hash with a chance of about 1 in 10^19.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, ranges = math.ceil((size + 1) / chunk_bytes), math.ceil((size + 1) * 8 / 6 / range_bytes)
    names = docs.columns
    dealt = docs.withColumn("__chunk", F.pmod(F.xxhash64(F.col(key)), F.lit(chunks)).cast("int"))
    at = names.index(text) if text in names else [n.lower() for n in names].index(text.lower())
    shift = np.uint64(11)

    def windows(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(table.column(at))
        return words, *window_hashes(words.hashes(), words.first, window)

    def bounds(hashes: np.ndarray) -> np.ndarray:
        """Where each hash range begins among sorted hashes."""
        which = ((hashes >> shift).astype(np.float64) * (ranges / 2.0**53)).astype(np.int64)
        return np.searchsorted(which, np.arange(ranges + 1))

    def send(table: pa.Table) -> pa.Table:
        chunk = table.column("__chunk")[0].as_py()
        hashes = np.unique(windows(table)[1])
        cuts = bounds(hashes)
        full = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
        return pa.table(
            {
                "hash_range": pa.array(full, pa.int32()),
                "__chunk": pa.array([chunk] * len(full), pa.int32()),
                "packed": pa.array([_pack(hashes[cuts[r] : cuts[r + 1]]) for r in full], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        parts = [_unpack(x.as_buffer()) for x in table.column("packed")]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        equal = np.diff(hashes[order]) == 0
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[order[1:][equal]] = True
        repeated[order[:-1][equal]] = True
        ends = np.cumsum([len(p) for p in parts])
        bits = [np.packbits(repeated[e - len(p) : e]).tobytes() for p, e in zip(parts, ends, strict=True)]
        return pa.table(
            {"hash_range": table.column("hash_range"), "__chunk": table.column("__chunk"), "bits": pa.array(bits, pa.binary())}
        )

    def strip(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, hashes, starts = windows(table)
        distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated, cuts = count > 1, bounds(distinct)
        for r, bits in zip(answers.column("hash_range").to_pylist(), answers.column("bits"), strict=True):
            own = slice(cuts[r], cuts[r + 1])
            repeated[own] |= np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=own.stop - own.start).astype(bool)
        begin = starts[repeated[place]]
        change = np.zeros(len(words.starts) + window + 1, dtype=np.int32)
        change[begin] += 1
        change[begin + window] -= 1
        removed = np.cumsum(change)[: len(words.starts)] > 0
        total = np.zeros(len(removed) + 1, dtype=np.int64)
        np.cumsum(removed, out=total[1:])
        gone = np.diff(total[words.first])
        data, offsets = _cut(words, removed)
        texts = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(offsets), pa.py_buffer(data))
        old = table.column(at)
        texts = pc.if_else(old.is_null().combine_chunks(), None, texts).cast(old.type)
        return (
            table.set_column(at, names[at], texts)
            .drop_columns(["__chunk"])
            .append_column("n_words", pa.array(words.counts, pa.int64()))
            .append_column("n_removed", pa.array(gone, pa.int64()))
        )

    sent = dealt.groupBy("__chunk").applyInArrow(send, "hash_range int, __chunk int, packed binary")
    answers = sent.groupBy("hash_range").applyInArrow(answer, "hash_range int, __chunk int, bits binary")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return dealt.groupBy("__chunk").cogroup(answers.groupBy("__chunk")).applyInArrow(strip, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: its words, how many lie in repeated 35-word passages, and a digest of the rest."""
    out = remove_repeated_passages(read_source(spark, sf_dir, "documents").select("doc_id", "text"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`docs` without repeated passages; documents of which nothing is left go."""
    out = remove_repeated_passages(docs)
    return out.where("n_removed < n_words or n_removed = 0").select(*docs.columns)
