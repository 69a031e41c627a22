"""Packing of documents into sequences of a fixed number of tokens.

How many sequences are needed depends only on how many pieces have each length,
and there are no more lengths than tokens in a sequence. So Spark counts the
lengths, the driver packs the counts (a table of bounded size, however many
documents there are), and Spark deals the places out to the pieces.

The counts are first shrunk by Martello and Toth's dominance reduction: a set of
pieces that would serve at least as well as any other content of one sequence is
fixed there for good. Best fit in descending order packs the rest.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import broadcast_tokenizer, text_encoder, tokenizer_path
from quarry.runtime import read_table, ship_package, work_path

#: A sequence's content as (length, pieces of it), and how many sequences have it.
Pattern = tuple[list[tuple[int, int]], int]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sequences whose content dominates every alternative; takes their pieces from ``counts``."""
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                partners = _dominating(counts, length, capacity - length)
                if partners is None:
                    break
                content = [length, *partners]
                need = {x: content.count(x) for x in content}
                times = min(counts[x] // n for x, n in need.items())
                for x, n in need.items():
                    counts[x] -= times * n
                    if not counts[x]:
                        del counts[x]
                fixed.append((sorted(need.items(), reverse=True), times))
                changed = True
    return fixed


def _dominating(counts: dict[int, int], length: int, room: int) -> list[int] | None:
    """Pieces that, beside one of ``length``, serve as well as anything else that fits; None if unknown."""
    free = sorted(x for x, n in counts.items() if n - (x == length) > 0)
    fits = free[: bisect_right(free, room)]
    if not fits:
        return []
    smallest = [x for x in fits[:3] for _ in range(min(3, counts[x] - (x == length)))][:3]
    largest = fits[-1]
    if largest == room or len(smallest) < 2 or sum(smallest[:2]) > room:
        return [largest]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    second = [x for x in fits if x <= room - largest and counts[x] - (x == length) - (x == largest) > 0]
    half = fits[bisect_right(fits, room // 2) - 1]
    return [largest, second[-1]] if second and half <= second[-1] else None


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit in descending order, many equal pieces and many equal sequences at a time."""
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(content: list[tuple[int, int]], times: int, room: int) -> None:
        if times:
            if room not in open_by_room:
                rooms.insert(bisect_left(rooms, room), room)
            open_by_room.setdefault(room, []).append((content, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, content, times = capacity, [], left
            each = min(left, room // length)
            filled = min(times, left // each)
            left -= filled * each
            put([*content, (length, each)], filled, room - each * length)
            if content:
                put(content, times - filled, room)
    return [pattern for group in open_by_room.values() for pattern in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces as runs: length, first rank, end rank, first sequence, pieces in each, offset.

    The pieces of one length are numbered from 0; those with ranks in a run fill
    its sequences in order.
    """
    counts = {length: n for length, n in counts.items() if n}
    runs, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for content, times in [*reduce_by_dominance(counts, capacity), *best_fit(counts, capacity)]:
        offset = 0
        for length, each in content:
            first = ranks[length]
            ranks[length] += times * each
            runs.append((length, first, ranks[length], sequence, each, offset))
            offset += length * each
        sequence += times
    return runs


def _pieces(batches: Iterator[pa.RecordBatch], definition, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(definition.value), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
            data = memoryview(ids + end)
            n, start = len(data) // 4, 0
            stops = range((n - 1) % capacity + 1, n + 1, capacity)
            for piece, stop in enumerate(stops):
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(data[4 * start : 4 * stop])))
                start = stop
        if rows:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack the token ids of ``documents`` into few sequences of at most ``capacity`` ids.

    Every document gets ``end_id`` at its end. Only documents longer than a
    sequence are cut, all pieces but the first being full. Returns one row per
    piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence). Null and empty
    texts are packed as a lone end id; repeated rows are packed each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = work_path(spark, "document-pieces")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_pieces, definition=broadcast_tokenizer(spark, tokenizer), end_id=end_id, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    ).write.parquet(path)
    pieces = spark.read.parquet(path)

    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long",
    )
    # A length may have a third of all pieces: they are ranked in shares of some thousand rows.
    shares = 64 + sum(counts.values()) // 20_000
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("base"))
    place = F.col("rank") - F.col("first_rank")
    return (
        # The plan's size depends on the capacity alone.
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= first_rank and rank < end_rank")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``documents`` (byte-level tokenizer, end id 2) into sequences of 1024 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)
