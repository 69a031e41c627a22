"""Shared reader types and the plain text-file reader."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Parsed(NamedTuple):
    """Typed rows of a reader and the rows it set aside.

    ``checked``, when a reader provides it, holds every input row with the
    reader's intermediate fields and validity flag, for one-pass summaries.
    """

    rows: DataFrame
    rejected: DataFrame
    checked: DataFrame | None = None

    def write_rejected(self, path: str) -> None:
        """Write the rejected rows as Parquet for review."""
        self.rejected.write.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``line_id``, ``line``.

    Line ids follow file order within each file split, so they are unique and
    stable for one read of the same files.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
