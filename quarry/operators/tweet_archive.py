"""A stored table of clean, unique tweets, loaded batch by batch and read by day.

The archive is a folder of Parquet files with one subfolder for each UTC day of
``created_at``. A load parses its batch, looks up which of its records the archive
holds already, and appends the others. Copies of a record have one creation time, so
only the days that occur in the batch are looked at. A batch that is loaded again,
also after a load that stopped halfway, adds only what is missing.

Loads into one archive must follow each other; two at the same time could both add
a record that arrives in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import FileSystem, cut_lineage, ensure_parallelism
from quarry.sources.tweets import parse_tweets, utc_day

SCHEMA = (
    "record_id bigint, received_at timestamp, user string, geo string, tweet string, created_at timestamp, day date"
)


class TweetArchive:
    """The archive at ``path``; payloads that are no JSON objects go to ``<path>-rejected``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._files = FileSystem(spark, self._path)

    def read(self) -> DataFrame:
        """All archived tweets; a filter on ``day`` reads the folders of those days only."""
        if not self._files.exists(self._path):
            return self._spark.createDataFrame([], SCHEMA)
        return self._spark.read.schema(SCHEMA).parquet(self._path)

    def load(self, batch: DataFrame) -> None:
        """Add the records of ``record_id, received_at, payload`` rows that are new to the archive."""
        parsed = parse_tweets(ensure_parallelism(batch))
        parsed.rejected.write.mode("append").parquet(f"{self._path}-rejected")
        rows = cut_lineage(parsed.rows.dropDuplicates(["record_id"]).withColumn("day", utc_day("created_at")))
        # At most one row for each day.
        days = [row.day for row in rows.select("day").distinct().collect()]
        held = self.read().where(F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days)))
        fresh = rows.join(held.select("record_id"), "record_id", "left_anti")
        # Files of even size: small days share a task and a large one is split.
        fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self._path)
