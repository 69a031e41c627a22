"""Link-graph operators over parsed adjacency rows (``line_id, src, neighbors``).

Degrees are counted per source over all of its lines, repeated targets and
self-loops included, so the transition probabilities of a source always sum to
1 even when the source is listed on several lines.

Skew: hub nodes receive a large share of all links and a few lines list
thousands of targets. Every per-node count here is a partial aggregation (one
row per node per task before the shuffle), and joins on a source id let
adaptive execution split an oversized key, so no single task receives all the
edges of a hub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def edges(adj: DataFrame) -> DataFrame:
    """One row per listed target: ``line_id, pos, src, dst``."""
    return adj.select("line_id", "src", F.posexplode("neighbors").alias("pos", "dst")).select(
        "line_id", "pos", "src", "dst"
    )


def out_degrees(adj: DataFrame) -> DataFrame:
    """Targets listed per source over all its lines: ``src, out_degree`` (0 allowed)."""
    return adj.groupBy("src").agg(F.sum(F.size("neighbors")).cast("bigint").alias("out_degree"))


def transitions(adj: DataFrame) -> DataFrame:
    """Edges weighted by ``p = 1 / out_degree(src)``: ``line_id, pos, src, dst, p``.

    The degree is joined to lines, not to edges, so the join moves one row per
    line and the explode happens after it.
    """
    with_targets = adj.filter(F.size("neighbors") > 0)
    deg = out_degrees(with_targets)
    lines = with_targets.join(deg, "src")
    return lines.select(
        "line_id",
        "src",
        F.posexplode("neighbors").alias("pos", "dst"),
        (F.lit(1.0) / F.col("out_degree")).alias("p"),
    ).select("line_id", "pos", "src", "dst", "p")


def in_degrees(edge_df: DataFrame) -> DataFrame:
    """Edges into each node: ``node_id, in_degree``."""
    return edge_df.groupBy(F.col("dst").alias("node_id")).agg(F.count("*").alias("in_degree"))


def in_link_index(trans: DataFrame, spread: int = 1) -> DataFrame:
    """Each target's weighted in-links: ``dst, in_links array<struct<src, p>>``.

    Lists are sorted by ``src`` then ``p``. By default a hub's whole list is one
    row, as exports need it; with a ``spread`` it is dealt to that many rows by
    source, so no task builds it. Ranking never uses the index.
    """
    part = F.pmod(F.xxhash64("src"), F.lit(spread))
    listed = trans.groupBy("dst", part.alias("part")) if spread > 1 else trans.groupBy("dst")
    return listed.agg(F.array_sort(F.collect_list(F.struct("src", "p"))).alias("in_links")).select("dst", "in_links")


def flatten_in_links(index: DataFrame) -> DataFrame:
    """Undo :func:`in_link_index`: one ``src, dst, p`` row per list element."""
    return index.select("dst", F.inline("in_links")).select("src", "dst", "p")


def merged_adjacency(adj: DataFrame) -> DataFrame:
    """One row per source: all its targets over all lines, sorted; and their count."""
    return adj.groupBy("src").agg(
        F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors")
    ).select("src", "neighbors", F.size("neighbors").cast("bigint").alias("out_degree"))


def distinct_targets(adj: DataFrame) -> DataFrame:
    """Every node listed as a target at least once: ``node_id``."""
    return adj.select(F.explode("neighbors").alias("node_id")).distinct()


def rank_weights(trans: DataFrame) -> DataFrame:
    """Collapse repeated edges: ``src, dst, w`` with ``w`` the summed probability.

    Ranking only needs the total weight of each distinct ``src -> dst`` pair,
    so repeated links cost one row instead of one per repeat.
    """
    return trans.groupBy("src", "dst").agg(F.sum("p").alias("w"))


def contributions(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """Edges whose source holds a rank: ``line_id, pos, src, dst, contribution``, that is ``p * rank(src)``.

    Edges from unranked sources drop out. Degrees and ranks are joined to lines,
    not to edges; the lines' targets are unnested last.
    """
    with_targets = adj.filter(F.size("neighbors") > 0)
    ranked = with_targets.join(out_degrees(with_targets), "src").join(ranks.select(F.col("node_id").alias("src"), "rank"), "src")
    share = (F.lit(1.0) / F.col("out_degree") * F.col("rank")).alias("contribution")
    return ranked.select("line_id", "src", F.posexplode("neighbors").alias("pos", "dst"), share).select(
        "line_id", "pos", "src", "dst", "contribution"
    )


def strict_contributions(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """As :func:`contributions`, but an edge whose source has no rank is an error.

    The sources are checked before anything is returned, so the error comes up
    whatever is later read from the result. It names one such source.
    """
    sources = adj.filter(F.size("neighbors") > 0).select("src")
    missing = sources.join(ranks.select(F.col("node_id").alias("src")), "src", "left_anti").first()
    if missing:
        raise ValueError(f"edge source {missing['src']} has no seed rank")
    return contributions(adj, ranks)


def incoming_mass(contrib: DataFrame) -> DataFrame:
    """Summed contributions per target: ``node_id, mass``."""
    return contrib.groupBy(F.col("dst").alias("node_id")).agg(F.sum("contribution").alias("mass"))


def damped(mass: Column, n: Column | float, damping: float = DAMPING) -> Column:
    """``damping * mass + (1 - damping) / n``; an empty vector (n = 0) has no mass to damp."""
    teleport = F.lit(1.0 - damping) / (n if isinstance(n, Column) else F.lit(float(n or 1)))
    return F.lit(damping) * mass + teleport


def rank_step(weights: DataFrame, ranks: DataFrame, n: Column | float, damping: float = DAMPING) -> DataFrame:
    """One damped power-iteration step over collapsed edges ``src, dst, w``.

    Only nodes that receive weight from a ranked source get a row; a node
    without such an in-link loses its rank, and dangling nodes pass nothing on.
    """
    r = ranks.select(F.col("node_id").alias("src"), "rank")
    mass = (
        weights.join(r, "src")
        .groupBy(F.col("dst").alias("node_id"))
        .agg(F.sum(F.col("w") * F.col("rank")).alias("mass"))
    )
    return mass.select("node_id", damped(F.col("mass"), n, damping).alias("rank"))


def uniform_start(adj: DataFrame) -> tuple[DataFrame, int]:
    """Every distinct target at ``1 / N`` (N = number of distinct targets)."""
    targets = distinct_targets(adj)
    n = targets.count()
    return targets.select("node_id", F.lit(1.0 / n if n else 0.0).alias("rank")), n


def l1_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """``max_change`` and ``l1_change`` between two vectors; absent ranks count as 0."""
    b = before.select("node_id", F.col("rank").alias("r0"))
    a = after.select("node_id", F.col("rank").alias("r1"))
    diff = F.abs(F.coalesce("r1", F.lit(0.0)) - F.coalesce("r0", F.lit(0.0)))
    return b.join(a, "node_id", "full_outer").agg(
        F.max(diff).alias("max_change"), F.sum(diff).alias("l1_change")
    )
