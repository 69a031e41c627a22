"""Structured Streaming jobs over the corpus and the tweet feed.

Each job reads a table folder (or a single Parquet file) as a file stream, keeps its
progress in a checkpoint folder, and stores each micro-batch's aggregated rows from
``foreachBatch`` (see :mod:`quarry.streaming.batches`). A micro-batch replayed after a
restart carries the same batch id and is stored once, so rows are counted exactly once
across stops and restarts.

The streams hold no state. The tweet jobs must count a redelivered record once,
however late and in whatever order it comes: what they store has a row per record, and
the counts are taken from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import bounded_broadcast
from quarry.runtime import FileSystem, table_path, output_path
from quarry.sources.tweets import TWEETS_SCHEMA, hours_between, parse_tweets, read_city_states
from quarry.streaming.batches import add_batch, read_batches
from quarry.streaming.upsert import add_word_counts, stored_word_counts

# One row per record and state that it counts for.
STATE_RECORDS = "state string, record_id bigint"
HOURLY_RECORDS = f"window_start timestamp, {STATE_RECORDS}"

# Records received more than this long after they were written are late.
LATE_HOURS = 48


@dataclass
class StreamPaths:
    """Where a stream job keeps its checkpoints and publishes its tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet rows from a folder, or from one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- word counts --------------------------------------------------------------------

def run_word_count_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count whitespace tokens of a stream of corpus lines into ``word_counts``: ``word, cnt``.

    Processes everything available, then stops; call again to pick up files
    that arrived since.
    """
    schema = spark.read.parquet(source).schema
    table = paths.table("word_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_word_counts(batch, table, batch_id)

    lines = read_stream(spark, source, schema, max_files_per_trigger).select("line")
    query = (
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("word_counts"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stored_word_counts(spark, table)


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts of the corpus read as a stream: ``word, cnt``."""
    paths = StreamPaths(output_path(spark, "stream-word-counts"))
    return run_word_count_stream(spark, table_path(data_dir, "corpus_lines"), paths)


# --- tweets per state ---------------------------------------------------------------

def _lookup(spark: SparkSession, cities_path: str) -> DataFrame:
    """Distinct ``city, state`` pairs, broadcast after a size check.

    A record reaching a state through two identical lookup rows counts once.
    """
    return bounded_broadcast(read_city_states(spark, cities_path).filter(F.col("city").isNotNull()).distinct())


def _quarantine_stream(parsed_rejected: DataFrame, paths: StreamPaths) -> StreamingQuery:
    return (
        parsed_rejected.writeStream.format("parquet")
        .option("path", paths.table("rejected_payloads"))
        .option("checkpointLocation", paths.checkpoint("rejected_payloads"))
        .trigger(availableNow=True)
        .start()
    )


def run_state_count_stream(
    spark: SparkSession,
    tweets_source: str,
    cities_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct records per state over a stream of raw tweets: ``state, cnt``.

    Payloads that are not JSON objects go to ``rejected_payloads``, the records
    that count to ``state_records``.
    """
    lookup = _lookup(spark, cities_path)
    table = paths.table("state_records")
    raw = read_stream(spark, tweets_source, TWEETS_SCHEMA, max_files_per_trigger)
    parsed = parse_tweets(raw)
    rejected = _quarantine_stream(parsed.rejected, paths)

    def publish(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(lookup, batch["geo"] == lookup["city"])
        add_batch(joined.select("state", "record_id").distinct(), table, batch_id)

    counts = (
        parsed.rows.select("record_id", "geo").writeStream.foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("state_counts"))
        .trigger(availableNow=True)
        .start()
    )
    _run(counts)
    _run(rejected)
    return read_batches(spark, table, STATE_RECORDS).groupBy("state").agg(F.count_distinct("record_id").alias("cnt"))


def streaming_tweets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live distinct-record counts per state over the tweet feed: ``state, cnt``."""
    paths = StreamPaths(output_path(spark, "stream-tweets-per-state"))
    return run_state_count_stream(spark, table_path(data_dir, "tweets"), table_path(data_dir, "city_states"), paths)


# --- hourly windows ---------------------------------------------------------------

def run_hourly_stream(
    spark: SparkSession,
    tweets_source: str,
    cities_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct records per state and UTC hour of ``created_at``: ``window_start, state, cnt``.

    Records received more than 48 hours after ``created_at`` are written to
    the ``late_records`` side table and left out of the counts. Every other
    record counts, in whatever order and batch it arrives.
    """
    lookup = _lookup(spark, cities_path)
    table = paths.table("hourly_records")
    raw = read_stream(spark, tweets_source, TWEETS_SCHEMA, max_files_per_trigger)
    rows = parse_tweets(raw).rows.filter(F.col("created_at").isNotNull())
    late = hours_between("received_at", "created_at") > LATE_HOURS

    late_query = (
        rows.filter(late)
        .writeStream.format("parquet")
        .option("path", paths.table("late_records"))
        .option("checkpointLocation", paths.checkpoint("late_records"))
        .trigger(availableNow=True)
        .start()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(lookup, batch["geo"] == lookup["city"])
        hour = F.window("created_at", "1 hour").start.alias("window_start")
        add_batch(joined.select(hour, "state", "record_id").distinct(), table, batch_id)

    counts = (
        rows.filter(~late)
        .select("record_id", "geo", "created_at")
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("hourly_counts"))
        .trigger(availableNow=True)
        .start()
    )
    _run(counts)
    _run(late_query)
    records = read_batches(spark, table, HOURLY_RECORDS)
    return records.groupBy("window_start", "state").agg(F.count_distinct("record_id").alias("cnt"))


def hourly_tweets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct-record counts per state over the streamed feed."""
    paths = StreamPaths(output_path(spark, "stream-hourly"))
    return run_hourly_stream(spark, table_path(data_dir, "tweets"), table_path(data_dir, "city_states"), paths)
