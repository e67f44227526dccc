"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, a group ends:
the ends of both token lists are kept in dictionaries, their common keys cut the lists into groups,
and inside a group every two tokens that share a byte are linked.  How often two ids are linked in
the whole corpus says how well they translate into one another.

Neither tokenizer joins a blank to the character before it, so a text is cut before single blanks
and each distinct piece of a batch is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.frequent_keys import join_by_frequency
from tidemark.sources.tables import materialize, new_run_folder, read_source

#: A blank that begins a new piece of text; a last one doesn't, since sentencepiece ignores empty texts.
CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: Pieces kept from batch to batch; more are forgotten together.
REMEMBERED = 400_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer (`tokenizers` JSON); special tokens inside a text are plain text."""

    def __init__(self, data: bytes):
        self.tokenizer = Tokenizer.from_str(data.decode())
        self.tokenizer.encode_special_tokens = True
        byte = byte_level_alphabet()
        names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.bytes = [bytes(byte[c] for c in names.get(i, "")) for i in range(max(names) + 1)]

    def encode(self, text: str) -> list[int]:
        """Ids of a blank and the text."""
        return self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids


class Pieces:
    """A sentencepiece model, which puts a blank before each text itself."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.bytes = []
        for i in range(self.model.vocab_size()):
            name = self.model.id_to_piece(i)
            self.bytes.append(bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def token_ends(ids: list[int], sizes: list[int]) -> dict[int, int]:
    """How many tokens end at or before each byte where one ends."""
    return {end: i for i, end in enumerate(accumulate([sizes[x] for x in ids]), 1)}


def linked(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[int]:
    """All pairs of a group's ids whose tokens share a byte: A's id times 2^32 plus B's."""
    pairs, i, j = [], 0, 0
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    while True:
        pairs.append(a[i] << 32 | b[j])
        if a_end == b_end:
            return pairs
        if a_end < b_end:
            i += 1
            a_end += a_sizes[a[i]]
        else:
            j += 1
            b_end += b_sizes[b[j]]


class Aligner:
    """Aligned pieces of text, each distinct one worked out once."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = [len(x) for x in a.bytes], [len(x) for x in b.bytes]
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def learn(self, pieces: set[str]) -> None:
        """Remember each piece's numbers of A's tokens, B's tokens and groups, its groups as text and its linked pairs.

        A piece that either tokenizer spells otherwise is remembered as None.
        """
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [x for x in pieces if x not in self.known]
        # A piece that ends in white space would run into the next one.
        self._align([x for x in new if not x[-1].isspace()])
        for piece in new:
            if piece[-1].isspace():
                self._align([piece])

    def _align(self, pieces: list[str]) -> None:
        if not pieces:
            return
        text = " ".join(pieces)
        a, b, whole = self.a.encode(text), self.b.encode(text), b" " + text.encode()
        if b"".join([self.a.bytes[x] for x in a]) != whole or b"".join([self.b.bytes[x] for x in b]) != whole:
            if len(pieces) == 1:
                self.known[pieces[0]] = None
            else:
                self._align(pieces[: len(pieces) // 2])
                self._align(pieces[len(pieces) // 2 :])
            return

        a_ends, b_ends = token_ends(a, self.a_sizes), token_ends(b, self.b_sizes)
        groups, names, links = {0: 0}, [], []  # groups and links up to each common end
        upto, i, j = [0], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            to_i, to_j = a_ends[end], b_ends[end]
            if to_i == i + 1 and to_j == j + 1:
                names.append(f"{a[i]}|{b[j]}")
                links.append(a[i] << 32 | b[j])
            else:
                own_a, own_b = a[i:to_i], b[j:to_j]
                names.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links += linked(own_a, own_b, self.a_sizes, self.b_sizes)
            upto.append(len(links))
            groups[end] = len(names)
            i, j = to_i, to_j
        pairs = np.array(links, np.int64).tobytes()
        a_ends[0] = b_ends[0] = start = 0
        for piece in pieces:
            end = start + 1 + (len(piece) if piece.isascii() else len(piece.encode()))
            g, h = groups[start], groups[end]
            self.known[piece] = (
                a_ends[end] - a_ends[start],
                b_ends[end] - b_ends[start],
                h - g,
                ";".join(names[g:h]),
                pairs[8 * upto[g] : 8 * upto[h]],
            )
            start = end

    def document(self, pieces: list[str]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray] | None:
        """One document's row: counts, groups, its distinct pairs and how often it links each."""
        found = [self.known[x] for x in pieces]
        if not found or None in found:
            return None
        n_a, n_b, n_groups, names, pairs = zip(*found, strict=True)
        links = np.frombuffer(b"".join(pairs), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), len(links), ";".join(names), pairs, times.astype(np.int32)


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each text's tokens by a byte-level tokenizer (A) and a sentencepiece model (B), aligned.

    Returns `key`, the numbers of tokens, groups and links, `groups` (ids as `a1,a2|b1;a3|b2,b3`), and
    the distinct linked id pairs (A's id times 2^32 plus B's) with how often the text links them.  Both
    encode a blank and the text.  Texts that are null or empty, or that either tokenizer spells
    otherwise, have no tokens: zeros and empty values.
    """
    context = docs.sparkSession.sparkContext
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        models = context.broadcast((a.read(), b.read()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = models.value
        aligner = Aligner(ByteLevel(a), Pieces(b))
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = [CUT.split(x) if x else [] for x in batch.column(1).to_pylist()]
                aligner.learn({piece for pieces in texts for piece in pieces})
                none = 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)
                columns = zip(*[aligner.document(pieces) or none for pieces in texts], strict=True)
                *counts, groups, pairs, times = columns
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        *[pa.array(x, pa.int64()) for x in counts],
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(ends, np.concatenate(pairs)),
                        pa.ListArray.from_arrays(ends, np.concatenate(times)),
                    ],
                    names=[key, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, {ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, count, best) of all links: `best` tells that no other partner of B's id is linked to it more often."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("__b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row for each id of B's vocabulary at most.
    highest = counts.groupBy("__b").agg(F.max("count").alias("__highest"))
    counts = counts.join(F.broadcast(highest), "__b")
    return counts.select("pair", "count", (F.col("count") == F.col("__highest")).alias("best"))


def score_links(aligned: DataFrame, folder: str, row: str = "row") -> DataFrame:
    """(`row`, n_best, count_sum) of each row with links, from the counts of all rows' pairs.

    `n_best` counts the links whose pair is among the most frequent ones of its B id; `count_sum`
    adds up the counts of all links.  `aligned` should be a written table: it is read three times.
    `folder` takes the pair counts.
    """
    links = aligned.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    links = links.select(row, F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    counts = materialize(pair_counts(links), folder)
    counted = join_by_frequency(links, counts, "pair", "count")
    return counted.groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("times") * F.col("count")).cast("long").alias("count_sum"),
    )


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of every document aligned, and how usual their links are in the corpus.

    `tokenizers` is the folder that holds byte_bpe_50k.json and piece_bpe_32k.model; by default the
    one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_source(spark, sf_dir, "documents")
    aligned = align_tokenizers(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    folder = new_run_folder(spark, "alignment")
    aligned = aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups")
    aligned = materialize(aligned, f"{folder}/aligned")
    scored = aligned.drop("pairs", "times").join(score_links(aligned, f"{folder}/counts"), "row", "left")
    return scored.fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
