"""Driver loops that follow the links of a graph: distances and strongly connected groups.

Each step moves a frontier, the nodes found last, along the edges. Edges are
cached by source and never move; what has been found is materialised after every step
and merged into one table every few steps, so the plan of step 500 is as small as that
of step 5.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.runtime import cut_lineage

#: Steps whose results are merged into one table.
MERGE_EVERY = 10


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``src, dst`` once each without self-loops, cached; call ``unpersist()`` when done."""
    return edges.where("src != dst").select("src", "dst").distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)


def biggest_hub(edges: DataFrame) -> DataFrame:
    """The node with the most incoming edges, of several the smallest: ``node_id``."""
    degrees = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count("*").alias("in_degree"))
    return top_k(degrees, 1, [F.col("in_degree").desc(), F.col("node_id").asc()]).select("node_id")


def distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest edges on a path from any node of ``start`` (``node_id``): ``node_id, hops``.

    Nodes that no path reaches have no row. The number of steps is that of the
    longest shortest path.
    """
    links = distinct_edges(edges)
    frontier = cut_lineage(start.select("node_id").distinct())
    found = frontier.withColumn("hops", F.lit(0))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        reached = links.join(frontier.withColumnRenamed("node_id", "src"), "src", "left_semi").select(F.col("dst").alias("node_id"))
        frontier = cut_lineage(reached.distinct().join(found, "node_id", "left_anti"))
        found = found.union(frontier.withColumn("hops", F.lit(hops)))
        if hops % MERGE_EVERY == 0:
            found = cut_lineage(found)
    links.unpersist()
    return found


def _until_stable(step, rows: DataFrame) -> DataFrame:
    """Repeat ``step`` on materialised rows until it changes none of them."""
    seen = None
    while True:
        rows = cut_lineage(rows)
        state = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return rows
        seen, rows = state, step(rows)


def edges_that_keep_flowing(edges: DataFrame) -> DataFrame:
    """The edges ``src, dst`` whose source lies on a cycle or can be reached from one.

    An edge out of a node that nothing leads to is dropped, and again, until none is left.
    """
    fed = lambda rows: rows.join(rows.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").select("src", "dst")
    return _until_stable(fed, edges.select("src", "dst").distinct())


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _first_ancestors(edges: DataFrame) -> DataFrame:
    """The first, in a random order, of all nodes that lead to a node or are it: ``node_id, first``."""

    def step(known: DataFrame) -> DataFrame:
        passed = edges.join(known.withColumnRenamed("node_id", "src"), "src").select(F.col("dst").alias("node_id"), "first")
        return known.union(passed).groupBy("node_id").agg(F.min("first").alias("first"))

    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    return _until_stable(step, nodes.select("node_id", F.struct(F.xxhash64("node_id").alias("place"), "node_id").alias("first")))


def strong_groups(edges: DataFrame) -> DataFrame:
    """Nodes that can reach one another, in groups of two or more: ``node_id, core_id`` (its smallest node).

    Every node learns which of its ancestors comes first in a random order. Nodes with
    the same first ancestor that also lead back to it are its group; the rest goes
    on without them. The order being random, chains of groups take few rounds.
    """
    left = edges.where("src != dst").select("src", "dst")
    groups = edges.sparkSession.createDataFrame([], "node_id long, core_id long")
    while True:
        # Only what is fed and feeds others, each in turn, can lie on a cycle.
        left = _reversed(edges_that_keep_flowing(_reversed(edges_that_keep_flowing(left))))
        if left.isEmpty():
            return groups
        first = _first_ancestors(left)
        ends = [first.toDF(side, f"{side}_first") for side in ("src", "dst")]
        inside = left.join(ends[0], "src").join(ends[1], "dst").where("src_first = dst_first")
        back = distances(_reversed(inside), first.select("first.node_id").distinct()).join(first, "node_id")
        smallest = back.groupBy("first").agg(F.min("node_id").alias("core_id"))
        found = cut_lineage(back.join(smallest, "first").select("node_id", "core_id"))
        groups = groups.union(found)
        for side in ("src", "dst"):
            left = left.join(found.select(F.col("node_id").alias(side)), side, "left_anti")
        left = cut_lineage(left.select("src", "dst"))
