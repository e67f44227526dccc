"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to three bytes counts which byte came next.  A
context predicts the bytes it has seen and leaves an escape probability, by how many different
ones it has seen, to the next shorter context.  With frozen counts, that fixes the probability of
every byte after every context.  The language that gives a text the shortest code is the answer.

The trees are sparse: a context with the byte after it is one number, and only those that were seen
are kept, in sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import split_words
from tidemark.sources.tables import read_source

#: Bytes in the longest context.
ORDER = 3


def context_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of the texts, the three bytes before it and itself as one 32-bit number.

    A text begins as if after spaces.
    """
    codes = data.astype(np.uint32)
    starts, ends = offsets[:-1], offsets[1:]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), ord(" "), dtype=np.uint32)
        before[back:] = data[:-back]
        for k in range(back):
            at = starts + k
            before[at[at < ends]] = ord(" ")
        codes |= before << np.uint32(8 * back)
    return codes


def count_contexts(docs: DataFrame, text: str = "text", label: str = "lang", most_rows: int = 20_000) -> DataFrame:
    """How often each byte follows each context of three bytes, by label: (label, code, n).

    Learns from about `most_rows` rows of each label, picked by a hash of the text, and from their
    whole texts.  Rows with a null text or label are left out.
    """
    docs = docs.select(F.col(label).alias("label"), F.col(text).alias("text")).where("text is not null and label is not null")
    sizes = docs.groupBy("label").agg(F.count("*").alias("rows"))
    picked = docs.join(F.broadcast(sizes), "label")  # one row for each language
    picked = picked.where(F.pmod(F.xxhash64("text"), "rows") < most_rows).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for value in pc.unique(whole.column(0)).to_pylist():
                texts = split_words(whole.filter(pc.equal(whole.column(0), value)).column(1))
                codes, n = np.unique(context_codes(texts.data, texts.offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(codes)), pa.array(codes, pa.int64()), pa.array(n, pa.int64())], ["label", "code", "n"]
                )

    return picked.mapInArrow(count, "label string, code long, n long").groupBy("label", "code").agg(F.sum("n").alias("n"))


class Level(NamedTuple):
    """Contexts of one length, for all languages: what was seen, and what it costs in nats by language."""

    codes: np.ndarray  # contexts with the byte after them, ascending
    costs: np.ndarray
    contexts: np.ndarray  # the contexts alone, ascending
    escapes: np.ndarray  # what is added if another byte follows


def context_trees(codes: np.ndarray, languages: np.ndarray, n: np.ndarray, count: int) -> list[Level]:
    """The trees of `count` languages, longest contexts first, from how often each code was seen in each.

    A context's escape probability is the number of its different bytes over that number plus its
    count; it is shared among the bytes it hasn't seen as the shorter context predicts them.
    """
    levels, shorter_codes, shorter = [], np.zeros(1, np.uint32), np.full((1, count), 1 / 256)
    for order in range(ORDER + 1):
        own, place = np.unique(codes & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        seen = np.bincount(place * count + languages, weights=n, minlength=len(own) * count).reshape(-1, count)
        contexts, first, context = np.unique(own >> np.uint32(8), return_index=True, return_inverse=True)
        # What the shorter context says: each code without its first byte was seen there, too.
        less = shorter[np.searchsorted(shorter_codes, own & np.uint32((1 << 8 * order) - 1))]
        total, kinds = np.add.reduceat(seen, first), np.add.reduceat((seen > 0).astype(np.int64), first)
        unseen = np.maximum(1 - np.add.reduceat(np.where(seen > 0, less, 0), first), 1e-12)
        escape = np.where(kinds == 0, 1.0, np.where(kinds == 256, 0.0, kinds / np.maximum(total + kinds, 1)))
        scale = escape / unseen
        chances = np.where(seen > 0, seen / np.maximum(total, 1)[context] * (1 - escape[context]), scale[context] * less)
        costs, escapes = (-np.log(np.maximum(x, 1e-300)).astype(np.float32) for x in (chances, scale))
        levels.insert(0, Level(own, costs, contexts, escapes))
        shorter_codes, shorter = own, chances
    return levels


def code_lengths(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Code length in nats, by language, of the last byte of each code after the bytes before it."""
    out = np.zeros((len(codes), levels[0].costs.shape[1]), np.float32)
    left = np.arange(len(codes))
    for order, level in zip(range(ORDER, -1, -1), levels, strict=True):
        at = np.minimum(np.searchsorted(level.codes, codes), len(level.codes) - 1)
        known = level.codes[at] == codes
        out[left[known]] += level.costs[at[known]]
        left, codes = left[~known], codes[~known]
        context = codes >> np.uint32(8)
        at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        known = level.contexts[at] == context
        out[left[known]] += level.escapes[at[known]]
        codes = codes & np.uint32((1 << 8 * order) - 1)
    out[left] += np.float32(np.log(256))  # bytes that no text had
    return out


def identify_language(docs: DataFrame, counts: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`.

    `counts` comes from `count_contexts`.  The trees grow with the rows that were learned from, which
    are bounded, not with the corpus; every task gets them whole.  `score`, 0 to 1, is the
    answer's probability if all languages are equally likely.  A text that is null or has no letter
    is `und` with score 0, as is every text if nothing was learned.  Columns with these names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score")
    table = counts.toArrow()
    labels = sorted(pc.unique(table.column("label")).to_pylist())
    language = pc.index_in(table.column("label"), pa.array(labels, pa.string())).to_numpy()
    codes, n = table.column("code").to_numpy().astype(np.uint32), table.column("n").to_numpy()
    trees = docs.sparkSession.sparkContext.broadcast((labels, context_trees(codes, language, n, len(labels)) if labels else []))
    at = [c.lower() for c in docs.columns].index(text.lower())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, levels = trees.value
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                texts = split_words(batch.column(at))
                total = np.zeros((len(batch), max(1, len(labels))))
                if labels:
                    lengths = code_lengths(context_codes(texts.data, texts.offsets), levels)
                    full = np.flatnonzero(np.diff(texts.offsets))
                    if len(full):
                        total[full] = np.add.reduceat(lengths, texts.offsets[full], axis=0, dtype=np.float64)
                best = total.argmin(1)
                score = 1 / np.exp(total.min(1, keepdims=True) - total).sum(1)
                letters = pc.fill_null(pc.match_substring_regex(batch.column(at), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                known = letters & bool(labels)
                answer = [labels[b] if k else "und" for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(answer, pa.string()), pa.array(np.where(known, score, 0.0))],
                    [*batch.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(predict, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from the three quarters that aren't held out."""
    docs = read_source(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    counts = count_contexts(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), counts)
    return found.select("doc_id", "held_out", "lang_pred", "score")
