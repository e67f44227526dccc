"""Repeated passages, near-duplicate classes and components against brute force on made-up texts."""

import random
import re

import pytest

from tidemark.llm import near_duplicates as near_module
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import edit_distance, keep_one_of_each, near_duplicates
from tidemark.llm.repeated_passages import cut_repeats, remove_repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(60)) for _ in range(n))


def without_repeats(texts, window):
    """The words that stay of each text, from every window compared with every other."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = {}
    for d, w in enumerate(words):
        for i in range(len(w) - window + 1):
            seen.setdefault(tuple(w[i : i + window]), []).append((d, i))
    gone = {(d, i + k) for places in seen.values() if len(places) > 1 for d, i in places for k in range(window)}
    return [[x for i, x in enumerate(w) if (d, i) not in gone] for d, w in enumerate(words)]


@pytest.mark.parametrize("chunk_bytes,range_bytes", [(8 << 20, 16 << 20), (700, 900)])
def test_repeated_passages_match_brute_force(spark, chunk_bytes, range_bytes):
    rng = random.Random(5)
    passage = sentence(rng, 9)
    texts = [f"{sentence(rng, 12)}\n{passage}  {sentence(rng, rng.randrange(9))}" for _ in range(12)]
    texts += [None, "", " \t\n", "one two", "x " * 40, sentence(rng, 3000), texts[0], texts[0], "é ü " * 4 + passage]
    rows = [(i if i % 7 else None, t, 99) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(3)
    out = remove_repeated_passages(docs, window=6, chunk_bytes=chunk_bytes, range_bytes=range_bytes).collect()
    expected = sorted((i if i % 7 else -1, len(re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")), " ".join(w))
                      for i, w in enumerate(without_repeats(texts, 6)))
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in out)
    assert found == expected
    assert sum(r.text is None for r in out) == 1


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_cutting_repeats_drops_only_texts_with_nothing_left(spark):
    rng = random.Random(2)
    whole = sentence(rng, 40)
    rows = [(1, whole), (2, whole), (3, whole + " and more"), (4, ""), (5, "short")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], DOCS)
    assert {r.doc_id: r.text for r in cut_repeats(spark, docs, "").collect()} == {3: "and more", 4: "", 5: "short"}


def test_edit_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(400):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        for most in (0, 2, 5, 12):
            assert min(edit_distance(a, b, most), most + 1) == min(row[-1], most + 1)


def test_near_duplicate_classes(spark):
    rng = random.Random(3)
    base = sentence(rng, 100).split()
    near = base[:30] + ["new"] + base[31:70] + ["words", "here"] + base[70:]
    halfway = base[:50] + sentence(rng, 50).split()
    rows = [(10, " ".join(base)), (4, " ".join(near)), (11, " ".join(base)), (5, " ".join(halfway)), (20, "a b c"), (21, "a b c")]
    rows += [(30, None), (31, None), (40, ""), (41, ""), (50, sentence(rng, 20000)), (None, sentence(rng, 30)), (20, "a b c")]
    classes = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(classes) == len(rows)
    assert {r.doc_id: (r.class_id, r.class_size) for r in classes} == {
        10: (4, 3), 4: (4, 3), 11: (4, 3), 5: (5, 1), 20: (20, 3), 21: (20, 3),
        30: (30, 1), 31: (31, 1), 40: (40, 2), 41: (40, 2), 50: (50, 1), None: (None, 1),
    }


@pytest.mark.parametrize("block", [1000, 40])
def test_alike_texts_meet_among_unlike_relatives(spark, monkeypatch, block):
    """Each family has two alike texts; the others share most passages with them, but are unlike all."""
    monkeypatch.setattr(near_module, "BLOCK", block)
    rng = random.Random(8)
    rows = []
    for family in range(5):
        base = sentence(rng, 100).split()
        rows += [(1000 * family, " ".join(base)), (1000 * family + 1, " ".join(base[:50] + ["new"] + base[51:]))]
        for i in range(2, 200):
            at = rng.randrange(78)
            rows.append((1000 * family + i, " ".join(base[:at] + [f"w{family}x{i}x{k}" for k in range(22)] + base[at + 22 :])))
    classes = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - (i % 1000 == 1) for i, _ in rows}


def test_one_of_each_class_stays(spark):
    rng = random.Random(4)
    text, other = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, text), (2, text), (2, text), (3, text + " end"), (7, other), (7, other), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], DOCS)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 8]
    assert keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_components_match_a_search(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (None, 3), (5, None)]
    edges += [(rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(25)]
    name = {x: x for e in edges if None not in e for x in e}
    for _ in name:
        for a, b in edges:
            if a is not None and b is not None:
                name[a] = name[b] = min(name[a], name[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == name and len(found) == len(name)
