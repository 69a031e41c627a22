"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Archives are gzip files with one member per record. The reader deals out byte
ranges, not files: a task looks for gzip's magic bytes in its range, takes a
place for a member only if a WARC header can be decompressed from it, and reads
every record that starts inside its range to the record's end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.files import open_at, open_new
from quarry.runtime import read_table, ship_package, work_path

#: Payloads of fewer bytes are stored each time: a revisit record would save nothing.
REVISIT_BYTES = 1000
#: Archive bytes written before the next file is begun, and bytes of a reading task's range.
FILE_BYTES, RANGE_BYTES = 256 << 20, 8 << 20
#: Reading tasks at most; beyond it, each reads several ranges.
MOST_TASKS = 50_000
GZIP = b"\x1f\x8b\x08"
READ = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    block = http.encode() + (payload if refers_to is None else b"")
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    stream, path, size, files = None, "", 0, []
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if stream is None:
                path, stream = open_new(folder, ".warc.gz")
            pack = zlib.compressobj(4, wbits=31)
            record = _record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to)
            size += stream.write(pack.compress(record) + pack.flush())
            if size >= FILE_BYTES:
                stream.close()
                files.append({"path": path, "size": size})
                stream, size = None, 0
    if stream:
        stream.close()
        files.append({"path": path, "size": size})
    yield pa.RecordBatch.from_pylist(files, pa.schema([("path", pa.string()), ("size", pa.int64())]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) into archives in ``folder``.

    Of rows with equal html of at least REVISIT_BYTES bytes, the one with the
    largest page_id is stored and the others refer to it. Null html is an empty
    payload; a row without page_id is always stored. Returns path and size of
    each archive.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    payload = F.encode("html", "UTF-8")
    keys = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1(payload).alias("digest"))
    path = work_path(spark, "payload-digests")
    keys.where("page_id is not null").write.parquet(path)
    keys = spark.read.parquet(path)
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # A repeated page_id may have several payloads; the digest tells them apart.
    records = pages.withColumn("digest", F.sha1(payload)).join(revisits, ["page_id", "digest"], "left")
    listing = work_path(spark, "archive-list")
    records.select("page_id", "url", "html", "refers_to").mapInArrow(
        partial(_write, folder=folder), "path string, size long"
    ).write.parquet(listing)
    return spark.read.parquet(listing)


class _Member:
    """Decompresses one gzip member from ``at``; ``end`` is known once it is read through."""

    def __init__(self, stream, at: int):
        self._stream, self._next, self._unpack = stream, at, zlib.decompressobj(31)

    def read(self) -> bytes:
        while not self._unpack.eof:
            data = self._unpack.unconsumed_tail or self._stream.read_at(READ, self._next)
            if not data:
                raise EOFError("a record is cut off")
            if data is not self._unpack.unconsumed_tail:
                self._next += len(data)
            if out := self._unpack.decompress(data, READ * 16):
                return out
        return b""

    @property
    def end(self) -> int:
        return self._next - len(self._unpack.unused_data)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_number(uri: str | None) -> int | None:
    own = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(own[1]) if own else None


def _sha1_hex(named: str | None) -> str | None:
    """A digest header's SHA-1 in hex, written there in base 32 or 16; None for other digests."""
    value = (named or "").partition(":")
    if value[0].lower() != "sha1" or len(value[2]) not in (32, 40):
        return None
    return value[2].lower() if len(value[2]) == 40 else base64.b32decode(value[2].upper()).hex()


def _read_record(member: _Member) -> dict | None:
    """Digest a record piece by piece; None if no WARC record starts here."""
    head = b""
    try:
        while b"\r\n\r\n" not in head and (part := member.read()):
            head += part
            if not b"WARC/".startswith(head[:5]) and not head.startswith(b"WARC/"):
                return None
    except (zlib.error, EOFError):
        return None
    warc, _, payload = head.partition(b"\r\n\r\n")
    about, http = _headers(warc), {}
    rest = int(about.get("content-length", 0))
    if about.get("content-type", "").startswith("application/http"):
        while b"\r\n\r\n" not in payload[:rest] and len(payload) < rest and (part := member.read()):
            payload += part
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http, rest = _headers(lines), max(0, rest - len(lines) - 4)
    size, digest = rest, hashlib.sha1()
    while rest > 0:
        digest.update(payload[:rest])
        rest -= len(payload)
        payload = member.read() if rest > 0 else b""
        if rest > 0 and not payload:
            raise EOFError("a record is shorter than its header says")
    while member.read():
        pass
    named, kind = _sha1_hex(about.get("warc-payload-digest")), about.get("warc-type")
    if kind == "response" and named not in (None, digest.hexdigest()):
        raise ValueError(f"payload of {about.get('warc-record-id')} doesn't match its digest")
    if kind == "revisit":  # the payload is stored elsewhere
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    return {
        "page_id": _page_number(about.get("warc-record-id")),
        "url": about.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": named if kind == "revisit" else digest.hexdigest(),
        "record_type": kind,
        "refers_to": _page_number(about.get("warc-refers-to")) if kind == "revisit" else None,
    }


def read_range(stream, start: int, end: int) -> Iterator[dict]:
    """Yield the records that start in bytes ``start`` to ``end`` of an archive."""
    at = start
    while at < end:
        window = stream.read_at(min(READ, end - at) + len(GZIP) - 1, at)
        found = window.find(GZIP)
        if found < 0:
            at += max(1, len(window) - len(GZIP) + 1)
            continue
        at += found
        member = _Member(stream, at)
        record = _read_record(member)
        if record:
            yield record
        at = member.end if record else at + 1


RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_RECORD = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in RECORD.split(", "))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_at(row["path"]) as stream:
                rows = []
                for record in read_range(stream, row["start"], row["end"]):
                    rows.append(record)
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read archives (path, size) by byte ranges; one row per record, payload digests checked.

    Records of all types are listed. The payload is what follows the HTTP headers,
    or the whole block of a record without any. page_id and refers_to are null for
    records that :func:`write_archives` didn't write, and so is what a header lacks.
    """
    ship_package(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "size", starts.alias("start"))
    ranges = ranges.select("path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))
    # The rows are tiny but each stands for many bytes, so their number of tasks is given.
    tasks = max(1, min(MOST_TASKS, ranges.count()))
    return ranges.repartition(tasks, "path", "start").mapInArrow(_read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list the records that the archives hold."""
    files = write_archives(read_table(spark, data_dir, "pages"), work_path(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
