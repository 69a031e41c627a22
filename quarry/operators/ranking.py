"""Ordering operators: global top-k and top-k within groups.

Both keep the order total (every sort ends in a unique tie-breaker supplied by
the caller), so results are repeatable. Per-group top-k uses ``row_number``
filtered by ``k``: Spark plans it with a partial group limit before the
shuffle, so a group holding a third of all rows sends at most ``k`` rows per
map task instead of its whole contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows if there are fewer)."""
    return df.orderBy(*order).limit(k)


def top_k_with_position(
    df: DataFrame, k: int, order: Sequence[Column], position_col: str = "position"
) -> DataFrame:
    """``top_k`` plus a 1-based position column, first in the output."""
    top = top_k(df, k, order)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(position_col), *df.columns)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    k: int,
    order: Sequence[Column],
    position_col: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based position."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(position_col, F.row_number().over(w))
    return ranked.filter(F.col(position_col) <= k)
