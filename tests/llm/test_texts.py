"""Quality, language, fingerprint, licence and tool-call operators on made-up texts and chats."""

import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.language_trees import code_lengths, context_codes, context_trees, count_contexts, identify_language
from tidemark.llm.licence_digests import NOTICES, TEXTS, document_licences, match_licences, whole_licences
from tidemark.llm.prefix_hashes import Powers, characters, common_extension, compare_with_next, prefixes, same_span
from tidemark.llm.target_ratio import layout_counts, score_against_target
from tidemark.llm.tool_calls import link_tool_calls

ODD = [None, "", " \n\t ", "a", "é ü #1\n é ü #1\n\n", "a b c d e a b c d e", "x " * 30, "same line\nsame line\nother", "\x0b\x0cword\r\n"]


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_layout_counts_match_counting_by_hand(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab#  \n") for _ in range(rng.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    for r in layout_counts(docs).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts_by_hand(texts[r.doc_id]), texts[r.doc_id]


def test_texts_like_the_target_score_higher(spark):
    rng = random.Random(2)
    good = [" ".join(f"g{rng.randrange(50)}" for _ in range(40)) for _ in range(40)]
    bad = [" ".join(f"b{rng.randrange(50)}" for _ in range(40)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + ODD)], "doc_id int, text string")
    target = spark.createDataFrame([(t,) for t in good], "text string")
    rows = {r.doc_id: r for r in score_against_target(docs, target).collect()}
    assert len(rows) == len(good + bad + ODD)
    assert all(rows[i].kept for i in range(40)) and not any(rows[i].kept for i in range(40, len(rows)))
    assert min(rows[i].target_ratio for i in range(40)) > max(rows[i].target_ratio for i in range(40, 80))
    assert all(rows[80 + i].base_failed for i in range(len(ODD)))
    assert score_against_target(docs, target.limit(0)).count() == len(rows)
    assert score_against_target(docs.limit(0), target).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    words = {
        "en": "the water with which this house shall think through thought when there other".split(),
        "de": "das wasser ist nicht durch schön auch zwischen über haus mädchen straße wenn".split(),
        "ru": "вода дом который когда через человек этот другой думать между".split(),
    }

    def texts(n):
        return [(x, " ".join(rng.choice(w) for _ in range(20))) for x, w in words.items() for _ in range(n)]

    counts = count_contexts(spark.createDataFrame([*texts(30), (None, "x"), ("en", None)], "lang string, text string"))
    unseen = [*texts(15), ("und", None), ("und", ""), ("und", "12 34 !?")]
    docs = spark.createDataFrame([(*t, 1) for t in unseen], "lang string, text string, score int")
    rows = identify_language(docs, counts).collect()
    assert len(rows) == len(unseen) and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_language(docs, counts.limit(0)).collect()} == {"und"}
    assert identify_language(docs.limit(0), counts).count() == 0


def chance(seen, before, byte):
    """Probability of a byte after others, by the rule of partial matching, from all learned (context, byte) pairs."""

    def after(context):
        counts = Counter(b for c, b in seen if c.endswith(context))
        shorter = after(context[1:]) if context else dict.fromkeys(range(256), 1 / 256)
        if not counts:
            return shorter
        total, rest = counts.total(), sum(p for b, p in shorter.items() if b not in counts)
        escape = len(counts) / (total + len(counts))
        return {b: counts[b] / total * (1 - escape) if b in counts else escape * p / rest for b, p in shorter.items()}

    return after(before)[byte]


def test_code_lengths_match_partial_matching_by_hand():
    learned = [["abracadabra", "ab é", ""], ["дом дома", "abba Я"]]
    pairs = []
    for texts in learned:
        padded = [b"   " + t.encode() for t in texts]
        pairs.append([(t[i - 3 : i], t[i]) for t in padded for i in range(3, len(t))])
    codes = np.array([int.from_bytes(c + bytes([b])) for p in pairs for c, b in p], np.uint32)
    levels = context_trees(codes, np.repeat([0, 1], [len(p) for p in pairs]), np.ones(len(codes)), 2)
    text = "abrab дом éz\x00 Я".encode()
    found = code_lengths(context_codes(np.frombuffer(text, np.uint8), np.array([0, 6, len(text)])), levels)
    for begin, end in ((0, 6), (6, len(text))):
        padded = b"   " + text[begin:end]
        for i in range(end - begin):
            expected = [-math.log(chance(p, padded[i : i + 3], padded[i + 3])) for p in pairs]
            assert found[begin + i] == pytest.approx(expected, rel=1e-4)


def test_span_equality_and_common_extension_match_comparing_characters():
    rng, powers = random.Random(4), Powers()
    for _ in range(60):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(1, 40))) for _ in range(2))
        x, y = prefixes(characters(a), powers), prefixes(characters(b), powers)
        for _ in range(20):
            i, j = rng.randrange(len(a)), rng.randrange(len(b))
            n = rng.randrange(min(len(a) - i, len(b) - j) + 1)
            assert same_span(x, i, y, j, n, powers) == (a[i : i + n] == b[j : j + n])
            common = 0
            while i + common < len(a) and j + common < len(b) and a[i + common] == b[j + common]:
                common += 1
            assert common_extension(x, i, y, j, powers) == common


@pytest.mark.parametrize("part_bytes", [8 << 20, 3000])
def test_texts_are_compared_with_the_next_one(spark, part_bytes):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh é😀") for _ in range(rng.randrange(200, 900))) for _ in range(40)]
    texts[7], texts[8], texts[12], texts[13], texts[20] = None, "", texts[11], texts[11], "z" * 30000
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    rows = sorted(compare_with_next(docs, part_bytes=part_bytes).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [3 * i for i in range(40)]
    for i, r in enumerate(rows):
        own, after = texts[i] or "", texts[(i + 1) % 40] or ""
        quarter = len(own) // 4
        edited = own[: len(own) - quarter] + after[:quarter]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert r.same_start == len(os.path.commonprefix([own, edited]))
        assert r.near_edited >= 0.7 or len(own) < 300
        assert (r.fingerprint == rows[(i + 1) % 40].fingerprint) == (own == after)
        if len(own) > 300 and own != after:
            assert r.near_edited > 0.3 > r.near_next
    assert rows[11].near_next == rows[12].near_next == 1.0


def test_comparing_odd_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), (1, "b"), (1, "b"), (1, "c")], "doc_id long, text string")
    assert compare_with_next(docs).count() == 5
    assert compare_with_next(docs.limit(0)).count() == 0


def test_licences_match_whatever_their_layout(spark):
    mit, isc = TEXTS[0][1], TEXTS[1][1]
    rows = [
        (1, mit, "MIT"),
        (2, "Copyright (c) 2019 A Made-Up Name\n\n" + mit.upper().replace("\n", "  \r\n"), "MIT"),
        (3, isc.replace('"', "'").replace("MERCHANTABILITY", "MERCHANTIBILITY"), "ISC"),
        (4, mit + " But not on Sundays.", None),
        (5, NOTICES[2][1].replace("License,", "licence"), "Apache-2.0"),
        (6, None, None),
        (7, "", None),
        (7, "", None),
        (8, "word " * 50_000, None),
        (9, "Copyright 2021 Foo. Released under the MIT License.", "MIT"),
        (10, "MIT License Copyright (c) 2021 A. Made-Up Name " + " ".join(mit.split()[2:]), "MIT"),
        (11, "SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        (12, "The copyright of 1999 was mine.", None),
        (13, "The copyright of 2001 is yours.", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, digest string")
    found = match_licences(docs, TEXTS + NOTICES).collect()
    assert sorted((r.doc_id, r.licence or "") for r in found) == sorted((i, x or "") for i, _, x in rows)
    assert len({r.digest for r in found if r.doc_id in (7, 12, 13)}) == 3
    assert match_licences(docs.limit(0), NOTICES).count() == 0


def test_notices_in_wide_lines_are_found(spark, tmp_path):
    texts = ["/" + "*" * 80 + " Released under the MIT License. " + "*" * 80 + "/\ncode", "Licensed" + " " * 200 + "under CC BY 4.0.", "released"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.notices for r in document_licences(spark, str(tmp_path)).collect()} == {0: ["MIT"], 1: ["CC-BY-4.0"], 2: []}


def test_whole_texts_of_common_licences_are_known(spark, tmp_path):
    known = whole_licences()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0", "MIT", "ISC"} <= {name for name, _ in known}
    rows = [(i, text.replace("\n", " \r\n"), "en", "web", len(text)) for i, (_, text) in enumerate(known)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.licence for r in document_licences(spark, str(tmp_path)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(known)}


def test_calls_follow_what_they_use(spark):
    # Made-up chats with a made-up tool.
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    calls = [
        (1, "late", 1, "add", '{"a": 1}', ["early", "far"]),
        (1, "early", 2, "add", '{"a": "x"}', None),
        (1, "far", 5, "add", "{}", ["early", "unknown"]),
        (2, "x", 1, "add", '{"b": 1, "a": 2}', ["y"]),
        (2, "y", 2, "sub", "{", ["x"]),
        (2, "z", 3, "sub", None, []),
        (2, "z", 3, "sub", None, []),
        (None, "z", 3, "add", "{}", []),
    ]
    results = [(1, "late", 9, "second"), (1, "late", 8, "first"), (2, "none", 1, "lost"), (1, "early", None, None)]
    calls = spark.createDataFrame(calls, "conv_id int, call_id string, turn int, name string, arguments string, uses array<string>")
    results = spark.createDataFrame(results, "conv_id int, call_id string, turn int, content string")
    rows = link_tool_calls(calls, results, schemas).collect()
    assert [r.call_id for r in rows if r.conv_id == 1] == ["early", "far", "late"]
    assert {r.call_id: r.step for r in rows if r.conv_id == 2} == {"x": None, "y": None, "z": 0}
    assert len(rows) == 7
    faults = {r.call_id: r.fault for r in rows}
    assert faults == {
        "late": None, "early": "arguments.a is no integer", "far": "arguments.a is missing",
        "x": "arguments.b is unknown", "y": "arguments aren't JSON", "z": "the tool is unknown",
    }
    late = next(r.linked for r in rows if r.call_id == "late")
    assert late == '{"arguments":{"a":1},"call_id":"late","content":"first","name":"add"}' == json.dumps(json.loads(late), separators=(",", ":"))
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_any_arguments_are_survived(spark):
    # Made-up arguments: half an emoji, deep nesting, numbers that aren't JSON, types in a list.
    schemas = {"t": {"properties": {"n": {"type": ["integer", "null"], "enum": [1, None, "\ud83d"]}}}}
    texts = {
        '{"n": 1.0}': None,
        '{"n": null}': None,
        '{"n": true}': "arguments.n is no integer or null",
        '{"n": 2}': "arguments.n is none of the allowed values",
        '{"m": "\\ud83d"}': None,
        '{"m": NaN}': "arguments aren't JSON",
        "[" * 200_000 + "]" * 200_000: "arguments aren't JSON",
    }
    calls = [(1, f"c{i}", i, "t", text, None) for i, text in enumerate(texts)]
    calls = spark.createDataFrame(calls, "conv_id int, call_id string, turn int, name string, arguments string, uses array<string>")
    rows = link_tool_calls(calls, spark.createDataFrame([], "conv_id int, call_id string, turn int, content string"), schemas).collect()
    assert [r.fault for r in rows] == list(texts.values())
    assert json.loads(rows[4].linked)["arguments"] == {"m": "\ud83d"} and "NaN" in json.loads(rows[5].linked)["arguments"]
