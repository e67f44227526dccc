"""Aligned tokens against a byte-by-byte comparison, on made-up texts with odd blanks and characters."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from tidemark.llm.token_alignment import ByteLevel, Pieces, document_alignment

# Made up: runs of blanks, ends in blanks, special tokens as text, bytes that no piece covers, the
# character that sentencepiece uses for a blank, no blanks at all.
TEXTS = [
    "The quick brown fox, the quick brown fox.",
    "a  b \n c ",
    " starts and ends ",
    "tabs\tand\r\nlines\n\n  twice",
    "<|endoftext|> <s> </s> <0x41>",
    "naïve Übergröße 東京 🙂🙂 é",
    "a ▁ b",
    "x",
    " ",
    "\n",
    "",
    None,
    "word " * 3000,
    "unbroken" * 2000,
    "The quick brown fox, the quick brown fox.",
]


def owners(ids, names):
    return [i for i, x in enumerate(ids) for _ in names[x]]


def by_bytes(texts, folder):
    """Every column worked out from which token holds each byte."""
    with open(f"{folder}/byte_bpe_50k.json", "rb") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        a, b = ByteLevel(a.read()), Pieces(b.read())
    found, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        x, y = (a.encode(text), b.encode(text)) if text else ([], [])
        if not text or any(b"".join(t.bytes[i] for i in ids) != whole for t, ids in ((a, x), (b, y))):
            found.append(None)
            continue
        places = list(zip(owners(x, a.bytes), owners(y, b.bytes), strict=True))
        links = [(x[i], y[j]) for i, j in sorted(set(places))]
        groups, own = [], [[places[0][0]], [places[0][1]]]
        for (i, j), (k, n) in zip(places, places[1:]):
            if i != k and j != n:
                groups.append(own)
                own = [[k], [n]]
            else:
                own = [own[0] + [k] * (i != k), own[1] + [n] * (j != n)]
        groups.append(own)
        names = ";".join(",".join(str(x[i]) for i in g) + "|" + ",".join(str(y[j]) for j in h) for g, h in groups)
        counts.update(links)
        found.append((len(x), len(y), len(groups), links, sha256(names.encode()).hexdigest()))
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [
        f and (*f[:3], len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4]) for f in found
    ]


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_alignment_matches_the_bytes(spark, tmp_path, texts):
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    expected = by_bytes(texts, os.environ["TOKENIZER_DIR"])
    assert len(rows) == len(texts)
    for i, row in enumerate(expected):
        assert rows[i] == (row or (0, 0, 0, 0, 0, 0, "")), texts[i]
    assert not texts or (expected[6] is None and sum(x is None for x in expected) == 3)
