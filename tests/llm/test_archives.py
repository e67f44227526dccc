"""Archived pages come back whole, copies are stored once, and chosen records are read in few ranges."""

import random
from hashlib import sha256

from tidemark.llm import archives
from tidemark.llm.archives import joined_ranges, read_archives, warc_record, write_archives

PAGES = "page_id long, url string, html string, digest string"


def test_pages_come_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 5000)
    monkeypatch.setattr(archives, "TASK_BYTES", 4000)
    # Made-up pages: shared, tiny, empty and long ones, one with a header's end inside, and odd keys and URLs.
    rng = random.Random(1)
    texts = ["shared é " * 30, "s" * 100, "s" * 99, "", None, "a\r\n\r\nb WARC/1.1\r\n" * 20, "long " * 50_000]
    rows = [(i, f"http://a.example/{i}", rng.choice(texts) if i % 3 else texts[0], "x") for i in range(200)]
    rows += [(None, None, texts[0], "x"), (None, "http://b.example/ \n", "only one " * 20, "x"), rows[0]]
    index = write_archives(spark.createDataFrame(rows, PAGES).repartition(5), str(tmp_path))
    assert index.select("archive").distinct().count() > 5
    got = read_archives(index, str(tmp_path)).collect()
    least = {}
    for key, _, text, _ in rows:
        if key is not None:
            least[text or ""] = min(key, least.get(text or "", key))
    expected = []
    for key, _, text, _ in rows:
        data, first = (text or "").encode(), least.get(text or "")
        copy = len(data) >= 100 and first is not None and (key is None or key > first)
        own = ("revisit", str(first)) if copy else ("response", None)
        expected.append((key, *own, sha256(data).hexdigest(), len(data), None if copy else data))
    rows = [tuple(None if x is None else bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)

    some = index.where("page_id % 50 = 7")
    assert sorted(r.page_id for r in read_archives(some, str(tmp_path)).collect()) == [7, 57, 107, 157]


def test_empty_table(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert read_archives(index, str(tmp_path)).count() == 0


def test_neighbours_are_read_together():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 20 + archives.GAP, 5), ("a", 10**6, 5), ("b", 0, archives.RANGE), ("b", archives.RANGE, 1)]
    assert joined_ranges(places) == [
        ("a", 0, 25 + archives.GAP, 3),
        ("a", 10**6, 5, 1),
        ("b", 0, archives.RANGE, 1),
        ("b", archives.RANGE, 1, 1),
    ]


def test_a_record_reads_as_warc():
    head, http, payload = warc_record(5, "http://a.example/a b", b"<p>", "d" * 64, None, "2025-01-01T00:00:00Z").split(b"\r\n\r\n")[:3]
    lines = head.decode().split("\r\n")
    assert lines[0] == "WARC/1.1" and "WARC-Target-URI: http://a.example/a%20b" in lines and "WARC-Type: response" in lines
    assert f"Content-Length: {len(http) + 4 + len(payload)}" in lines and payload == b"<p>"
