"""Mixing, sharding and packing: the promised totals, places and bounds on small made-up tables."""

import base64
import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.curriculum import default_plan, document_mix, in_training_order, mix_sources
from tidemark.llm.packing import best_fit, document_packing, pack, pack_documents, token_pieces
from tidemark.llm.sharding import minimax_cuts, shard_evenly

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def mixed_documents(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), "en", rng.choice(["a", "a", "a", "b", None]), 1) for i in range(300)]
    rows += [(900, "tiny source", "en", "c", 1), (901, None, "en", "a", 1), (902, "", "en", "b", 1), rows[0], (None, "x y", "en", "b", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_sources_meet_their_targets(spark):
    docs = mixed_documents(spark)
    rows = mix_sources(docs.withColumnRenamed("n_chars", "target"), default_plan(docs)).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    assert len(rows) == docs.count() and all(r.source_size == sizes[r.source] for r in rows)
    # Targets, by handing the excess on until no source is above three passes.
    weight, full, left = {"a": 5, "b": 2, "c": 1, None: 5}, set(), sum(sizes.values())
    while True:
        rest = left - sum(3 * sizes[s] for s in full)
        share = {s: rest * w / sum(weight[x] for x in weight if x not in full) for s, w in weight.items() if s not in full}
        over = {s for s, x in share.items() if x > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert targets == pytest.approx({s: share.get(s, 3 * sizes[s]) for s in weight})
    assert all(abs(taken[s] - targets[s]) <= 1 for s in weight)


def test_training_order_keeps_the_columns(spark):
    docs = mixed_documents(spark)
    out = in_training_order(spark, docs, "")
    assert out.columns == docs.columns and out.count() > 0
    assert in_training_order(spark, docs.limit(0), "").count() == 0


def test_the_mix_is_sorted_by_first_position(spark, tmp_path):
    rows = [(i, "word " * (i % 7), "en", "web" if i % 3 else "books", 5 * (i % 7)) for i in range(300)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    first = [r.positions[0] if r.positions else 2.0 for r in document_mix(spark, str(tmp_path)).collect()]
    assert len(first) == 300 and first == sorted(first)


def test_cuts_have_the_least_possible_largest_shard():
    rng = random.Random(2)
    for _ in range(60):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 10))]
        shards = rng.randrange(1, 5)

        def largest(cuts):
            ends = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))

        best = min(largest(c) for c in combinations([*range(len(sizes) + 1)] * shards, shards - 1) if list(c) == sorted(c))
        assert largest(minimax_cuts(sizes, shards)) == best


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randrange(200) + str(i) for i in range(2000)] + ["copy"] * 50 + [None, ""]
    docs = spark.createDataFrame([(i % 1990, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shard_evenly(docs, 7, run=100).collect()
    assert len(rows) == len(texts)
    totals, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len(r.text or "") + 16
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[r.text or ""].add(r.shard)
    assert sorted(totals) == list(range(7)) and max(totals.values()) < 1.03 * sum(totals.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    by_shard = shard_evenly(docs, 7).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert {r.shard: r["size"] for r in by_shard} == totals
    assert shard_evenly(docs.limit(0), 7).count() == 0


def test_best_fit_fills_without_overlap():
    sizes = np.array([5, 5, 3, 7, 2, 8, 10, 1, 9])
    bins, offsets, fill = best_fit(sizes, 10)
    assert len(fill) == 5 and fill.sum() == sizes.sum()
    places = sorted((b, o, s) for b, o, s in zip(bins.tolist(), offsets.tolist(), sizes.tolist()))
    for (b, o, s), (b2, o2, _) in zip(places, places[1:]):
        assert o2 == (o + s if b == b2 else 0)


@pytest.mark.parametrize("group", [100_000, 300])
def test_packing_is_gapless_and_tight(spark, group):
    rng = random.Random(4)
    lengths = [rng.randrange(1, 65) for _ in range(3000)] + [64] * 40
    rows = pack(spark.createDataFrame([(n,) for n in lengths], "length long"), capacity=64, spare=1, group=group).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(lengths) / 64


def test_token_pieces_join_to_the_whole_text(spark, tmp_path):
    # A made-up vocabulary of single bytes, so ids are the text's bytes.
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    texts = {1: "héllo wörld " * 9, 2: None, 3: "", 4: "x" * 31, 5: "y" * 32, 6: "z" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = defaultdict(list)
    for r in token_pieces(docs, str(ranks), length=32, end=300).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    for key, text in texts.items():
        own = sorted(pieces[key])
        ids = [x for p in own for x in p[3]]
        assert ids == [*(text or "").encode(), 300]
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == len(p[3]) for p in own)
        assert [p[1] for p in own] == [sum(q[2] for q in own[:i]) for i in range(len(own))]
        assert all(p[2] == 32 for p in own[1:]) and own[0][2] <= 32


# Made up: special tokens as text, contractions, runs of blanks, characters of several bytes.
ODD_TEXTS = ["a<|endoftext|> b", "<|endoftext|>", "It's  1,000\n\n\tDON'T\u00a0x ", "naïve 東京 🙂🙂\r\n é \x00\x85", None, "", "word " * 9000]


def test_packed_ids_are_those_of_the_tokenizer(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string, length int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD_TEXTS)}
    rows = document_packing(spark, str(tmp_path)).collect()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(whole[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert sum(r.length for r in rows) == sum(map(len, whole.values()))

    kept = pack_documents(spark, docs, "").collect()
    assert len(kept) == len(rows)
    for r in kept:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole[r.doc_id][r.start : r.start + r.length]
    assert pack_documents(spark, docs.limit(0), "").count() == 0
