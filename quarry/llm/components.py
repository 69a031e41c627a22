"""Connected components of a link table, in rounds of star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.runtime import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach: columns id, component_id.

    ``links`` has two id columns of one type. Links holding a null are ignored
    and an id without links has no row. Each round re-hangs neighbours on
    smaller neighbours (alternating large-star and small-star steps), so the
    number of rounds grows with the logarithm of the longest chain, and a round
    never makes more rows than there are links. An id's smallest neighbour is an
    aggregate, so the links of a hub are never sorted in one task. The rounds end
    as soon as every id hangs on the smallest of its component.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    while not _all_stars(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(edges.select("v", "v").distinct())


def _pair(**columns: Column) -> Column:
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id that hangs on a smaller one has no other link."""
    ends = edges.select(F.inline(F.array(_pair(id=F.col("u"), hangs=F.lit(1)), _pair(id=F.col("v"), hangs=F.lit(0)))))
    linked = ends.groupBy("id").agg(F.max("hangs").alias("hangs"), F.count("*").alias("n"))
    return not linked.where("hangs = 1 and n > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each id's larger neighbours on its smallest neighbour, or on itself if that is smaller.

    Links may repeat in the result; the small-star step that follows removes them.
    """
    both = edges.select(F.inline(F.array(_pair(u=F.col("u"), v=F.col("v")), _pair(u=F.col("v"), v=F.col("u")))))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
    return edges.join(low, "v").select("u", F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each id and its smaller neighbours on the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return edges.join(low, "u").select(hung.alias("u"), F.col("m").alias("v")).distinct()
