"""Lookup joins and previews.

A lookup (dimension) table is broadcast only after its row count has been
checked against a bound; larger lookups fall back to a shuffle join, where
adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "inner",
    drop_key: bool = True,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join facts to a lookup on differently named keys.

    The match is exact (case, spaces and Unicode form matter); null keys match
    nothing; a key listed twice in the lookup yields two joined rows. With
    ``drop_key`` the lookup's key column is left out of the result.
    """
    right = bounded_broadcast(dim, max_broadcast_rows).alias("_dim")
    left = facts.alias("_fact")
    joined = left.join(right, F.col(f"_fact.{left_on}") == F.col(f"_dim.{right_on}"), how)
    cols: list[Column] = [F.col(f"_fact.{c}") for c in facts.columns]
    cols += [F.col(f"_dim.{c}") for c in dim.columns if not (drop_key and c == right_on)]
    return joined.select(*cols)


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a fixed order, repeatable across runs."""
    return df.orderBy(*order).limit(n)
