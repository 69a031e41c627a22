"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per group whatever the group's size.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which tracks
  a fixed number of words per task and merges the tasks' sketches.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``, which
  returns values seen in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count estimates.
DISTINCT_RSD = 0.01

# Words tracked per sketch.
HEAVY_HITTER_CAPACITY = 10_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``value`` per group, in fixed memory per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def heavy_hitters(words: DataFrame, k: int, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """The ``k`` words with the highest estimated counts: ``word, cnt``.

    One pass over ``words`` (a ``word`` column); memory per task is bounded by
    ``capacity`` counters.
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(capacity)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("cnt"))


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: ``quantile, <value>`` with an observed value."""
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias(value)))
    )
