"""Text writers: ``key<TAB>value`` lines, ``('word', count)`` tuple lines,
``src dst1 dst2 ...`` adjacency lines and ``id<TAB>rank`` rank folders.

All of them use Spark's text writer, so every task writes its own part file and
nothing passes through the driver. A path that exists already is an error. A sorted output is sorted by a range
partitioning, which keeps the part files in key order.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.runtime import ship_package


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines without a header, ascending by key.

    String keys sort in binary (UTF-8 byte) order.
    """
    (
        df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"), key)
        .orderBy(key)
        .select("value")
        .write.text(path)
    )


def read_key_values(spark: SparkSession, path: str, key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back as ``key, value`` columns."""
    raw = spark.read.text(path)
    parts = F.split("value", "\t", 2)
    return raw.select(
        parts[0].cast(key_type).alias("key"),
        parts[1].cast(value_type).alias("value"),
    )


def _quote(col: Column) -> Column:
    """A single-quoted, backslash-escaped string literal that Python can read back."""
    escaped = F.regexp_replace(col, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, "'", r"\\'")
    escaped = F.regexp_replace(escaped, "\t", r"\\t")
    escaped = F.regexp_replace(escaped, "\n", r"\\n")
    escaped = F.regexp_replace(escaped, "\r", r"\\r")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def tuple_line(word: str = "word", cnt: str = "cnt", quoted: bool = True) -> Column:
    """``('word', count)``, or ``(id, value)`` if not ``quoted``.

    In quoted words, quotes, backslashes, tabs and line breaks are escaped.
    """
    key = _quote(F.col(word)) if quoted else F.col(word).cast("string")
    return F.concat(F.lit("("), key, F.lit(", "), F.col(cnt).cast("string"), F.lit(")"))


def write_tuples(df: DataFrame, path: str, order: list[Column], word: str = "word", cnt: str = "cnt",
                 single_file: bool = False) -> None:
    """Write ``('word', count)`` lines in ``order``; keys that are numbers stand without quotes.

    ``single_file`` gathers the lines into one part file; use it only for a
    bounded result such as a top-k list.
    """
    quoted = df.schema[word].dataType == T.StringType()
    lines = df.orderBy(*order).select(tuple_line(word, cnt, quoted).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.text(path)


def parse_tuple_line(line: str) -> tuple[str, int]:
    """Read one ``('word', count)`` line back into its values."""
    word, cnt = ast.literal_eval(line)
    return word, int(cnt)


@F.pandas_udf(T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]))
def _parse_tuple_lines(lines: pd.Series) -> pd.DataFrame:
    pairs = [parse_tuple_line(line) for line in lines]
    return pd.DataFrame({"word": [p[0] for p in pairs], "cnt": [p[1] for p in pairs]})


def read_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``('word', count)`` lines back as ``word, cnt``, keeping file order."""
    ship_package(spark)
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_order"), "value")
    return raw.select("_order", _parse_tuple_lines("value").alias("t")).orderBy("_order").select("t.word", "t.cnt")


def read_number_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, value)`` lines back as ``key bigint, value double``."""
    parts = F.split(F.regexp_replace("value", r"[()\s]", ""), ",")
    return spark.read.text(path).select(parts[0].cast("bigint").alias("key"), parts[1].cast("double").alias("value"))


def write_adjacency(df: DataFrame, path: str, src: str = "src", neighbors: str = "neighbors") -> None:
    """Write one ``src dst1 dst2 ...`` line per row."""
    line = F.concat_ws(" ", F.col(src).cast("string"), F.array_join(F.col(neighbors).cast("array<string>"), " "))
    line = F.when(F.size(neighbors) == 0, F.col(src).cast("string")).otherwise(line)
    df.select(line.alias("value")).write.text(path)


def write_rank_folder(ranks: DataFrame, path: str, node: str = "node_id", rank: str = "rank") -> None:
    """Write ``id<TAB>rank`` lines; doubles are printed so they read back exactly."""
    ranks.select(
        F.concat_ws("\t", F.col(node).cast("string"), F.col(rank).cast("string")).alias("value")
    ).write.text(path)
