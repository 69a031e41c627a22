"""Stored batches and streaming jobs across several files and restarts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.runtime import FileSystem
from quarry.streaming.feeds import StreamPaths, run_hourly_stream, run_state_count_stream, run_word_count_stream
from quarry.streaming.upsert import add_word_counts, stored_word_counts

def counts_of(table):
    return {r.word: r.cnt for r in table.collect()}


def test_a_batch_counts_once_in_any_order(spark, tmp_out):
    lines = spark.createDataFrame(
        [(i, f"w{i % 3} x{i % 2}") for i in range(30)], "line_id bigint, line string"
    )
    root = f"{tmp_out}/wc"
    assert stored_word_counts(spark, root).count() == 0
    added = [add_word_counts(lines.filter(F.col("line_id") % 3 == b), root, f"b{b}") for b in [2, 0, 1, 0]]
    assert added == [True, True, True, False]
    assert counts_of(stored_word_counts(spark, root)) == {"w0": 10, "w1": 10, "w2": 10, "x0": 15, "x1": 15}


def test_a_batch_that_stopped_halfway_is_not_read_and_can_be_redone(spark, tmp_out, monkeypatch):
    lines = spark.createDataFrame([("a b a",)], "line string")
    root = f"{tmp_out}/wc"

    def stop(self, path, to):
        raise RuntimeError("stopped before the batch was complete")

    with monkeypatch.context() as stopped:
        stopped.setattr(FileSystem, "rename", stop)
        with pytest.raises(RuntimeError):
            add_word_counts(lines, root, 0)
    assert stored_word_counts(spark, root).count() == 0
    assert add_word_counts(lines, root, 0)
    assert counts_of(stored_word_counts(spark, root)) == {"a": 2, "b": 1}


def write_parts(spark, folder, parts, schema):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_word_count_stream_survives_a_restart(spark, tmp_out):
    schema = "line_id bigint, source_file string, line_no bigint, line string"
    src = f"{tmp_out}/corpus"
    paths = StreamPaths(f"{tmp_out}/stream")
    write_parts(spark, src, [[(1, "f", 1, "a b"), (2, "f", 2, None)], [(3, "f", 3, "b  c")]], schema)
    first = run_word_count_stream(spark, f"{src}/*", paths, max_files_per_trigger=1)
    assert counts_of(first) == {"a": 1, "b": 2, "c": 1}
    spark.createDataFrame([(4, "g", 1, "a\ta")], schema).coalesce(1).write.parquet(f"{src}/part9")
    again = run_word_count_stream(spark, f"{src}/*", paths, max_files_per_trigger=1)
    assert counts_of(again) == {"a": 3, "b": 2, "c": 1}
    unchanged = run_word_count_stream(spark, f"{src}/*", paths)
    assert counts_of(unchanged) == {"a": 3, "b": 2, "c": 1}


TS = datetime.datetime(2026, 4, 3, 12, 0, 0)


def tweet(record_id, geo, received=TS, created="2026-04-03T11:30:00Z"):
    # A payload made up for the test.
    payload = '{"user": "u%d", "geo": "%s", "tweet": "t", "created_at": "%s"}' % (record_id, geo, created)
    return record_id, received, payload


def test_state_counts_count_a_redelivered_record_once(spark, tmp_out):
    schema = "record_id bigint, received_at timestamp, payload string"
    src = f"{tmp_out}/tweets"
    cities = f"{tmp_out}/cities"
    spark.createDataFrame([("A", "S"), ("A", "S"), ("B", "T")], "city string, state string").write.parquet(cities)
    batches = [[tweet(1, "A"), tweet(2, "B"), (3, TS, "{broken")], [tweet(1, "A"), tweet(4, "A")]]
    write_parts(spark, src, batches, schema)
    paths = StreamPaths(f"{tmp_out}/stream")
    counts = run_state_count_stream(spark, f"{src}/*", cities, paths, max_files_per_trigger=1)
    assert {r.state: r.cnt for r in counts.collect()} == {"S": 2, "T": 1}
    rejected = spark.read.parquet(paths.table("rejected_payloads")).collect()
    assert [r.record_id for r in rejected] == [3]


def test_hourly_counts_set_late_records_aside(spark, tmp_out):
    schema = "record_id bigint, received_at timestamp, payload string"
    src = f"{tmp_out}/tweets"
    cities = f"{tmp_out}/cities"
    spark.createDataFrame([("A", "S")], "city string, state string").write.parquet(cities)
    late_received = datetime.datetime(2026, 4, 6, 12, 0, 0)
    rows = [tweet(1, "A"), tweet(2, "A", created="2026-04-03T11:59:59Z"), tweet(3, "A", received=late_received), tweet(1, "A")]
    write_parts(spark, src, [rows], schema)
    paths = StreamPaths(f"{tmp_out}/stream")
    counts = run_hourly_stream(spark, f"{src}/*", cities, paths)
    got = [(r.window_start, r.state, r.cnt) for r in counts.collect()]
    assert got == [(datetime.datetime(2026, 4, 3, 11, 0, 0), "S", 2)]
    late = spark.read.parquet(paths.table("late_records")).collect()
    assert [r.record_id for r in late] == [3]


def test_hourly_counts_keep_records_in_any_order(spark, tmp_out):
    schema = "record_id bigint, received_at timestamp, payload string"
    spark.createDataFrame([("A", "S")], "city string, state string").write.parquet(f"{tmp_out}/cities")
    future = tweet(9, "A", created="2099-01-01T00:10:00Z")
    parts = [[future, tweet(1, "A")], [tweet(2, "A", created="2026-04-01T12:30:00Z"), tweet(1, "A")], [tweet(3, "A")]]
    write_parts(spark, f"{tmp_out}/tweets", parts, schema)
    counts = run_hourly_stream(spark, f"{tmp_out}/tweets/*", f"{tmp_out}/cities", StreamPaths(f"{tmp_out}/s"), max_files_per_trigger=1)
    got = {r.window_start: r.cnt for r in counts.collect()}
    hour = datetime.datetime
    assert got == {hour(2099, 1, 1): 1, hour(2026, 4, 1, 12): 1, hour(2026, 4, 3, 11): 2}
