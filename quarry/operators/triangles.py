"""Triangles of a link graph, counted for each node.

Every pair of neighbours is kept once, at its node with fewer neighbours. In a
graph of m pairs no node then keeps more than sqrt(2 m) of them, however many
neighbours it has, so a hub's list is short and never built in full. A triangle
shows at exactly one pair: the two nodes' lists share its third node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import cut_lineage


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Different nodes joined by an edge in either direction, once each: ``a, b`` with ``a < b``."""
    ends = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return ends.distinct()


def node_triangles(edges: DataFrame) -> DataFrame:
    """``node_id, neighbours, triangles`` for each node of ``edges`` (``src, dst``) with a neighbour.

    ``triangles`` counts the pairs of a node's neighbours that are neighbours themselves.
    """
    pairs = cut_lineage(neighbour_pairs(edges))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node_id"))
    degrees = cut_lineage(nodes.groupBy("node_id").agg(F.count("*").alias("neighbours")))

    ends = pairs
    for side in ("a", "b"):
        ends = ends.join(degrees.select(F.col("node_id").alias(side), F.struct("neighbours", F.col(side).alias("id")).alias(f"{side}_place")), side)
    a_first = F.col("a_place") < F.col("b_place")
    kept = ends.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high"))
    lists = cut_lineage(kept.groupBy("low").agg(F.collect_list("high").alias("above")))

    # A node that keeps a single neighbour is the lowest of no triangle.
    low = lists.where(F.size("above") > 1).select("low", F.explode("above").alias("high"), "above")
    met = low.join(lists.toDF("high", "further"), "high").select("low", "high", F.array_intersect("above", "further").alias("third"))
    found = F.size("third").cast("long")
    counted = F.concat(
        F.array(F.struct(F.col("low").alias("node_id"), found.alias("n")), F.struct(F.col("high").alias("node_id"), found.alias("n"))),
        F.transform("third", lambda x: F.struct(x.alias("node_id"), F.lit(1).cast("long").alias("n"))),
    )
    triangles = met.where(F.size("third") > 0).select(F.inline(counted)).groupBy("node_id").agg(F.sum("n").alias("triangles"))
    return degrees.join(triangles, "node_id", "left").select("node_id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))
