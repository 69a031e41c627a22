"""Keep a stored word-count table current by adding newly arrived lines.

Each arrival batch is tokenised and counted, and its counts are stored under the
batch's id; adding a batch twice changes nothing, and readers see a batch whole or
not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import tokens, word_counts
from quarry.streaming.batches import add_batch, read_batches


def add_word_counts(lines: DataFrame, root: str, batch_id: int | str) -> bool:
    """Add the whitespace-token counts of ``lines`` to the table at ``root``; False if already added."""
    return add_batch(word_counts(tokens(lines, keep=())), root, batch_id)


def stored_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``: ``word, cnt`` over all batches."""
    return read_batches(spark, root, "word string, cnt bigint").groupBy("word").agg(F.sum("cnt").alias("cnt"))
