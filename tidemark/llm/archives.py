"""Keeping web pages in WARC files, and reading chosen ones back through an index.

Each task writes archives of its own, record after record, each compressed by itself.  What it returns
is the index: archive, offset, length, URL and digest of every record.  A reader sorts the index rows
that it wants by place, joins neighbours into one range, and reads each range once.

Archives are read and written with pyarrow's file systems: local or mounted folders, S3, GCS, Azure and
HDFS.  A task that is run again writes new files; the index names only those of the run that counted.
"""

from __future__ import annotations

import datetime as dt
import gzip
import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frequent_keys import join_by_frequency
from tidemark.sources.tables import materialize, new_run_folder, read_source

#: Payloads from this size on are stored once.
LEAST_SHARED = 100
#: Bytes after which a task begins its next archive.
ARCHIVE_BYTES = 1 << 28
#: Ranges are joined if no more than this lies between them, up to this length.
GAP, RANGE = 1 << 16, 1 << 23
#: Compressed bytes that one task reads.
TASK_BYTES = 1 << 24

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, url string, digest string"
RECORD = "record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def record_name(key: object) -> str:
    return f"<urn:x-record:{'' if key is None else key}>"


def warc_record(key: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """One record: a response, or if `first` names the record with the same payload, a revisit of it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": record_name(key), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda x: f"%{ord(x[0]):02X}", url)
    if first is not None:
        fields |= {"WARC-Refers-To": record_name(first), "WARC-Profile": REVISIT}
    fields |= {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple[str, str | None, str, int, bytes | None]:
    """A record's type, the key it refers to, its digest and full length as declared, and its payload, if any."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, first = fields["WARC-Type"], fields.get("WARC-Refers-To")
    return (
        kind,
        first and first.removeprefix("<urn:x-record:").removesuffix(">"),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        int(_fields(http)["Content-Length"]),
        payload if kind == "response" else None,
    )


def find_copies(pages: DataFrame, key: str, folder: str) -> DataFrame:
    """(`key`, digest, first) of the rows whose payload another row with a smaller key has too.

    `pages` has `key`, `digest` and `bytes`.  Payloads of fewer than `LEAST_SHARED` bytes aren't shared.
    Of two rows that share key and payload, neither is a copy of the other.
    """
    sized = materialize(pages.where(F.col("bytes") >= LEAST_SHARED).select(key, "digest"), f"{folder}/digests")
    firsts = sized.groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    firsts = materialize(firsts, f"{folder}/shared")
    copies = join_by_frequency(sized, firsts, "digest", "rows").where(F.coalesce(F.col(key) > F.col("first"), F.col("first").isNotNull()))
    return copies.select(key, "digest", "first").distinct()


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", date: dt.datetime | None = None
) -> DataFrame:
    """Write a WARC record for each row, and return the written index: `key`, archive, offset, length, url, digest.

    Of rows with equal payloads of `LEAST_SHARED` bytes or more, the one with the least key is a response
    and the others are revisits of it; rows that share key and payload are all responses.  A null payload
    is empty; a null key comes after all others.  `date` stands in every record, by default the time of the call.
    """
    day = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    pages = pages.select(F.col(key), F.col(url).alias("url"), whole.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    copies = find_copies(pages, key, folder).select(F.col(key).alias("__key"), F.col("digest").alias("__digest"), "first")
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("digest") == F.col("__digest"))
    pages = pages.join(copies, same, "left").select(key, "url", "payload", "digest", "first")
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(archives)
        system.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for row in zip(*batch.columns, strict=True):
                    own, url, payload, digest, first = (x.as_py() for x in row)
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    record = gzip.compress(warc_record(own, url, payload, digest, first, day), 3, mtime=0)
                    out.write(record)
                    rows.append((name, offset, len(record), url, digest))
                    offset += len(record)
                names, offsets, lengths, urls, digests = zip(*rows, strict=True) if rows else [()] * 5
                columns = [pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                columns += [pa.array(urls, pa.string()), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "archive", "offset", "length", "url", "digest"])
        finally:
            if out is not None:
                out.close()

    kind = pages.schema[key].dataType.simpleString()
    return materialize(pages.mapInArrow(write, f"`{key}` {kind}, {INDEX}"), f"{folder}/index")


def joined_ranges(places: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int]]:
    """Sorted (archive, offset, length) joined to ranges: (archive, offset, length, number of places)."""
    ranges: list[tuple[str, int, int, int]] = []
    for archive, offset, length in places:
        if ranges:
            last, start, size, count = ranges[-1]
            if archive == last and offset - start - size <= GAP and offset + length - start <= RANGE:
                ranges[-1] = archive, start, offset + length - start, count + 1
                continue
        ranges.append((archive, offset, length, 1))
    return ranges


def read_archives(index: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """The records that `index` rows name, from the archives under `folder`.

    Returns `key`, record_type, refers_to (the key of the response that a revisit repeats, as text), the
    digest and length that the record declares for its full payload, and `payload`, null for revisits.
    """
    archives = f"{folder}/archives"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(archives)
        file, opened = None, None
        for batch in batches:
            names, offsets, lengths = (batch.column(i).to_pylist() for i in (1, 2, 3))
            at = 0
            for archive, start, size, count in joined_ranges(list(zip(names, offsets, lengths, strict=True))):
                if archive != opened:
                    if file is not None:
                        file.close()
                    file, opened = system.open_input_file(f"{path}/{archive}"), archive
                data = file.read_at(size, start)
                places = zip(offsets[at : at + count], lengths[at : at + count], strict=True)
                records = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in places]
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*records, strict=True), kinds, strict=True)]
                names_ = [key, "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, count), *columns], names=names_)
                at += count

    tasks = max(1, math.ceil((index.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))
    places = index.select(key, "archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    kind = index.schema[key].dataType.simpleString()
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, f"`{key}` {kind}, {RECORD}")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read every record back and say what it holds."""
    folder = new_run_folder(spark, "archives")
    index = write_archives(read_source(spark, sf_dir, "pages"), folder)
    return read_archives(index, folder).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
