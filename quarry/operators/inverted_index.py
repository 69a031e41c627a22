"""A stored inverted index: where each word stands in a corpus of lines.

The index is laid out for lookups of single words. Words are dealt to folders
(``shard=<n>``) by a hash, so a lookup opens one folder; within it, files and their
row groups are sorted by word, so Parquet's statistics skip most of that folder. A
very frequent word is spread over several files by line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import with_normalized_tokens

SHARDS = 64
SCHEMA = "word string, line_id bigint, source_file string, line_no bigint, positions array<int>, shard int"


def _shard(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def index_lines(lines: DataFrame) -> DataFrame:
    """One row per word and line: ``word, line_id, source_file, line_no, positions``.

    Words are whitespace tokens without case, Unicode form and outer
    punctuation; positions count all tokens of the line from 0, ascending.
    """
    words = with_normalized_tokens(lines, ["line_id", "source_file", "line_no"])
    # Sorting (word, position) brings a word's places in the line together.
    placed = F.array_sort(F.transform("words", lambda word, pos: F.struct(word.alias("word"), pos.alias("pos"))))
    placed = F.filter(placed, lambda p: p["word"] != "")
    starts = F.filter(
        F.sequence(F.lit(0), F.size("placed") - 1),
        lambda i: (i == 0) | (F.get("placed", i)["word"] != F.get("placed", i - 1)["word"]),
    )
    spans = F.transform(
        "starts",
        lambda start, i: F.slice("placed", start + 1, F.coalesce(F.get("starts", i + 1), F.size("placed")) - start),
    )
    grouped = words.withColumn("placed", placed).where(F.size("placed") > 0).withColumn("starts", starts)
    return grouped.select("line_id", "source_file", "line_no", F.explode(spans).alias("span")).select(
        F.col("span")[0]["word"].alias("word"), "line_id", "source_file", "line_no", F.col("span.pos").alias("positions")
    )


def write_index(lines: DataFrame, path: str) -> None:
    """Index ``lines`` and store the index at ``path``, which must not exist."""
    layout = ["shard", "word", "line_id"]
    rows = index_lines(lines).withColumn("shard", _shard("word"))
    rows.repartitionByRange(*layout).sortWithinPartitions(*layout).write.partitionBy("shard").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a stored index."""
    return spark.read.schema(SCHEMA).parquet(path).drop("shard")


def look_up(spark: SparkSession, path: str, words: Iterable[str]) -> DataFrame:
    """The rows of some normalised words, read from their own folders only."""
    words = sorted(set(words))
    found = spark.createDataFrame([(w,) for w in words], "word string").select(_shard("word").alias("shard")).distinct()
    shards = [row.shard for row in found.collect()]
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("shard").isin(shards) & F.col("word").isin(words)).drop("shard")
