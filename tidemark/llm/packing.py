"""Packing tokenised documents into training sequences of fixed length.

Documents are packed by best fit, in groups of bounded size side by side.  Sequences that come out
nearly full are done.  The others become single items and are packed again in fewer groups, and
so on, until one group is left or a round saves nothing.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_folder, read_source, shared_root

LENGTH = 1024
END = 2
#: A text that has an id of its own, the one after those of the file.
SPECIAL = "<|endoftext|>"
#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_pieces(
    docs: DataFrame, ranks_file: str | None = None, text: str = "text", key: str = "doc_id", length: int = LENGTH, end: int = END
) -> DataFrame:
    """Token ids of each document in pieces of at most `length`: (`key`, piece, start, length, ids).

    `ranks_file` is a byte-pair vocabulary, one base64 token and its id a line; by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.  Each document ends with the id
    `end`; a null text is empty and has that id alone.  All pieces but the first are full.  `ids`
    holds little-endian unsigned 32-bit numbers.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        encoder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                rows = []
                for i, value in enumerate(batch.column(1)):
                    ids = np.array([*encoder.encode(value.as_py() or "", allowed_special="all"), end], dtype="<u4")
                    first = (len(ids) - 1) % length + 1
                    cuts = [0, *range(first, len(ids) + 1, length)]
                    rows += [(i, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row, piece, start, size, data = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.array(data, pa.binary()),
                    ],
                    [key, "piece", "start", "length", "ids"],
                )

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the bins' fill: longest first, each to the fullest bin that has room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free length
    some = 0  # bit r is set if a bin has r free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            own, room = len(fill), capacity
            fill.append(0)
        bins[item], offsets[item] = own, fill[own]
        fill[own] += size
        with_room[room - size].append(own)
        some |= 1 << room - size
    return bins, offsets, np.array(fill, np.int64)


def _packer(level: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; a new sequence is named by its round, its group and its place in the group."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("item", "ascending")])
        bins, offsets, fill = best_fit(table.column("size").to_numpy(), capacity)
        own = (level << 56) + (table.column("__group")[0].as_py() << 28)
        return pa.table({"item": table.column("item"), "bin": own + bins, "at": offsets, "size": fill[bins]})

    return fit


def pack(pieces: DataFrame, capacity: int = LENGTH, spare: int = 4, group: int = 100_000) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each piece lies in a sequence of `capacity`.

    `pieces` has a column `length`, 1 to `capacity`.  Sequences are filled without gaps from 0;
    one with at most `spare` places free is done.  `group` bounds the items that one task packs.
    Pieces and each round's results are written to the checkpoint folder, so a piece keeps its
    number if an executor is lost.  An empty table gives an empty result.
    """
    shared_root(pieces.sparkSession)
    pieces = pieces.withColumn("__item", F.monotonically_increasing_id()).checkpoint()
    items = pieces.select(F.col("__item").alias("item"), F.col("length").cast("long").alias("size"))
    placed = pieces.withColumns({"sequence_id": F.col("__item"), "offset": F.lit(0).cast("long")})
    count, level = items.where(F.col("size") < capacity - spare).count(), 1

    while count > 1:
        groups = math.ceil(count / group)
        open_items = items.where(F.col("size") < capacity - spare)
        dealt = open_items.withColumn("__group", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(groups)))
        round_ = dealt.groupBy("__group").applyInArrow(_packer(level, capacity), "item long, bin long, at long, size long").checkpoint()
        placed = placed.join(round_, placed.sequence_id == round_.item, "left").select(
            *pieces.columns,
            F.coalesce("bin", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset"),
        )
        items = round_.select(F.col("bin").alias("item"), "size").distinct()
        left = items.where(F.col("size") < capacity - spare).count()
        made = items.count()
        if groups == 1 or made > 0.999 * count:
            break
        count, level = left, level + 1
    return placed.drop("__item")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, each with its place in the training sequences.

    `ids` holds little-endian unsigned 32-bit numbers: a sequence is its pieces' ids in order of `offset`.
    """
    pieces = token_pieces(docs).withColumn("__row", F.monotonically_increasing_id())
    pieces = materialize(pieces, new_run_folder(spark, "pieces"))
    return pack(pieces.drop("ids")).join(pieces.select("__row", "ids"), "__row").drop("__row")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    pieces = token_pieces(read_source(spark, sf_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
