"""Token-id files that store ids as compressed byte planes.

A file holds, after eight magic bytes, chunks of at most CHUNK ids. A chunk's
32-bit ids are transposed into four byte planes, each compressed with zstandard
on its own: high bytes repeat far more than low ones. The footer has the chunk
index (ids and plane lengths), the documents (id and number of token ids) and,
last, its own length and the magic bytes again, so a reader can seek to any
chunk or document.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import broadcast_tokenizer, text_encoder, tokenizer_path
from quarry.llm.files import open_at, open_new
from quarry.runtime import read_table, ship_package, work_path

MAGIC = b"IDPLANE1"
CHUNK = 1 << 18


class PlaneWriter:
    """Appends documents' ids to one file."""

    def __init__(self, stream):
        self._out, self._pack = stream, zstandard.ZstdCompressor(level=3)
        self._waiting, self._held = [], 0
        self._chunks, self._documents = [], []
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._documents.append((doc_id is not None, doc_id or 0, len(ids) // 4))
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= 4 * CHUNK:
            data = memoryview(b"".join(self._waiting))
            whole = len(data) - len(data) % (4 * CHUNK)
            for at in range(0, whole, 4 * CHUNK):
                self._write(data[at : at + 4 * CHUNK])
            self._waiting, self._held = [bytes(data[whole:])], len(data) - whole

    def _write(self, data) -> None:
        planes = np.frombuffer(data, np.uint8).reshape(-1, 4).T
        packed = [self._pack.compress(np.ascontiguousarray(p)) for p in planes]
        self._chunks.append((len(data) // 4, *map(len, packed)))
        self._out.write(b"".join(packed))

    def close(self) -> None:
        if self._held:
            self._write(b"".join(self._waiting))
        chunks = np.array(self._chunks, "<i8").reshape(-1, 5).tobytes()
        documents = np.array(self._documents, "<i8").reshape(-1, 3).tobytes()
        footer = struct.pack("<q", len(self._chunks)) + self._pack.compress(chunks + documents)
        self._out.write(footer + struct.pack("<q", len(footer)) + MAGIC)
        self._out.close()


def read_planes(stream) -> Iterator[tuple[int | None, int, int]]:
    """Yield doc_id, number of ids and their CRC-32 for each document of a file, chunk by chunk."""
    size = stream.size()
    length, magic = struct.unpack("<q8s", stream.read_at(16, size - 16))
    if magic != MAGIC:
        raise ValueError("not a token-id file, or one whose writing broke off")
    footer = stream.read_at(length, size - 16 - length)
    unpack = zstandard.ZstdDecompressor()
    n = struct.unpack("<q", footer[:8])[0]
    index = np.frombuffer(unpack.decompress(footer[8:]), "<i8")
    chunks, documents = index[: 5 * n].reshape(-1, 5), index[5 * n :].reshape(-1, 3)
    stream.seek(len(MAGIC))

    def ids() -> Iterator[memoryview]:
        for count, *lengths in chunks.tolist():
            planes = np.empty((count, 4), np.uint8)
            for k, part in enumerate(lengths):
                planes[:, k] = np.frombuffer(unpack.decompress(stream.read(part)), np.uint8)
            yield memoryview(planes.tobytes())

    source, held = ids(), memoryview(b"")
    for known, doc_id, count in documents.tolist():
        crc, rest = 0, 4 * count
        while rest:
            held = held or next(source)
            crc = zlib.crc32(held[:rest], crc)
            rest, held = rest - min(rest, len(held)), held[rest:]
        yield doc_id if known else None, count, crc


def _write(batches: Iterator[pa.RecordBatch], definition, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    encoder, end, writer = text_encoder(definition.value), np.array([end_id], "<u4").tobytes(), None
    total = 0
    for batch in batches:
        if writer is None:
            path, stream = open_new(folder, ".ids")
            writer = PlaneWriter(stream)
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
            writer.add(doc_id, ids + end)
            total += len(ids) // 4 + 1
    if writer:
        writer.close()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path, "n_ids": total}])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``documents`` and write their ids in ascending doc_id order.

    Each range of doc_ids becomes one file in ``folder``. Returns the files in
    order: part, path, n_ids and first_id (ids in all files before). Null texts
    count as empty, and a null doc_id comes first; rows that repeat a doc_id are
    all written, ordered by their text's hash. An empty table makes no file.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = broadcast_tokenizer(spark, tokenizer)
    order = ["doc_id", F.xxhash64("text")]
    files = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(partial(_write, definition=definition, end_id=end_id, folder=folder), "part long, path string, n_ids long")
    )
    listing = work_path(spark, "token-file-list")
    files.write.parquet(listing)
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.parquet(listing).withColumn("first_id", F.coalesce(before, F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_at(row["path"]) as stream:
                found = list(read_planes(stream))
            counts = np.array([n for _, n, _ in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d for d, _, _ in found], pa.int64()),
                    pa.array(row["first_id"] + np.cumsum(counts) - counts),
                    pa.array(counts),
                    pa.array([c for _, _, c in found], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: doc_id, start (ids before the document), n_tokens, ids_crc32."""
    ship_package(files.sparkSession)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.select("path", "first_id").repartition("path").mapInArrow(_read, schema)


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token-id files (lower-case word tokenizer, end id 1) and digest what they hold."""
    files = write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        folder=work_path(spark, "token-files"),
    )
    return read_token_files(files)
