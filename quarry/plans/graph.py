"""Jobs over the crawled link graph (``link_lines``) and the seed rank file (``rank_lines``).

PageRank here follows the adjacency-list job's rules, which differ from the
textbook algorithm on purpose:

* edges come from valid adjacency lines, repeats and self-loops kept; a source's
  out-degree counts its targets over all of its lines;
* ``N`` is the number of distinct targets (uniform and constant starts) or the
  size of the current vector, recounted every step (seeded runs);
* a node that receives nothing from a ranked source has no rank after a step,
  dangling nodes pass nothing on, and ranks are never renormalised;
* a run takes exactly the requested number of steps.

The ``*_SQL`` constants restate results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.ranking import top_k, top_k_with_position
from quarry.operators.triangles import node_triangles
from quarry.plans.iteration import (
    RankSnapshots,
    SourcePartitionedEdges,
    pagerank,
    pagerank_from,
    pagerank_to_convergence,
    prepare_weights,
    resumable_pagerank,
)
from quarry.plans.reachability import biggest_hub, distances, edges_that_keep_flowing, strong_groups
from quarry.runtime import cut_lineage, ensure_parallelism, output_path, read_table, work_path
from quarry.sinks.text import read_number_tuples, write_adjacency, write_rank_folder, write_tuples
from quarry.sources.adjacency import parse_adjacency, read_adjacency_text
from quarry.sources.common import Parsed, read_text_lines
from quarry.sources.ranks import classify_rank_lines, parse_rank_lines

ITERATIONS = 30
CONSTANT_START = 0.2
#: Rows that a hub's in-links are spread over in a stored index.
HUB_ROWS = 16


# --- inputs -----------------------------------------------------------------------

def adjacency(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed ``link_lines``: typed rows and the invalid lines."""
    return parse_adjacency(ensure_parallelism(read_table(spark, data_dir, "link_lines")))


def seeds(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed ``rank_lines``: accepted seed ranks and the rejected lines."""
    return parse_rank_lines(read_table(spark, data_dir, "rank_lines"))


# DuckDB: valid adjacency rows, edges with p, seeds, and the uniform start.
ADJACENCY_CTE = r"""
tok AS (SELECT line_id, regexp_extract_all(line, '[^ \t\r\n\f\v]+') AS t FROM link_lines),
valid AS (SELECT line_id, list_transform(t, lambda x: CAST(x AS BIGINT)) AS ids FROM tok
          WHERE len(t) > 0
            AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
adj AS (SELECT line_id, ids[1] AS src, ids[2:] AS neighbors FROM valid),
e AS (SELECT line_id, CAST(unnest(range(len(neighbors))) AS INTEGER) AS pos, src, unnest(neighbors) AS dst
      FROM adj WHERE len(neighbors) > 0),
deg AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src),
t AS (SELECT line_id, pos, src, dst, 1e0 / outdeg AS p FROM e JOIN deg USING (src)),
n AS (SELECT count(DISTINCT dst) AS n FROM e)
"""

SEEDS_CTE = r"""
rt AS (SELECT line_id, regexp_extract_all(line, '[^ \t\r]+') AS t FROM rank_lines),
rp AS (SELECT line_id,
         CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS node_id,
         CASE WHEN len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t[2] AS DOUBLE) END AS rank
       FROM rt WHERE len(t) > 0),
rok AS (SELECT * FROM rp WHERE node_id IS NOT NULL AND rank IS NOT NULL AND isfinite(rank)),
seeds AS (SELECT node_id, min(rank) AS rank FROM rok GROUP BY node_id HAVING count(*) = 1)
"""


def _with(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(c.strip() for c in ctes)


# --- parsing ----------------------------------------------------------------------

def adjacency_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed adjacency rows ``line_id, src, neighbors``; invalid lines written aside."""
    parsed = adjacency(spark, data_dir)
    parsed.write_rejected(output_path(spark, "adjacency-rejected"))
    return parsed.rows


ADJACENCY_PARSE_SQL = _with(ADJACENCY_CTE) + "\nSELECT line_id, src, neighbors FROM adj"


def rank_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted seed ranks ``node_id, rank``; invalid and repeated-id lines written aside."""
    parsed = seeds(spark, data_dir)
    parsed.write_rejected(output_path(spark, "rank-rejected"))
    return parsed.rows


RANK_FILE_PARSE_SQL = _with(SEEDS_CTE) + "\nSELECT node_id, rank FROM seeds"


# --- edges and degrees ------------------------------------------------------------

def edge_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with ``p = 1 / out_degree(src)``: ``line_id, pos, src, dst, p``."""
    return g.transitions(adjacency(spark, data_dir).rows)


EDGE_TRANSITIONS_SQL = _with(ADJACENCY_CTE) + "\nSELECT line_id, pos, src, dst, p FROM t"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every source of a valid line: ``src, out_degree``."""
    return g.out_degrees(adjacency(spark, data_dir).rows)


OUT_DEGREES_SQL = _with(ADJACENCY_CTE) + """
SELECT src, CAST(sum(len(neighbors)) AS BIGINT) AS out_degree FROM adj GROUP BY src"""


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sources per out-degree value: ``out_degree, sources``."""
    deg = g.out_degrees(adjacency(spark, data_dir).rows)
    return deg.groupBy("out_degree").agg(F.count("*").alias("sources"))


OUT_DEGREE_HISTOGRAM_SQL = f"""
SELECT out_degree, CAST(count(*) AS BIGINT) AS sources FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree"""


def in_link_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's sorted list of weighted in-links: ``dst, in_links``."""
    return g.in_link_index(g.transitions(adjacency(spark, data_dir).rows))


IN_LINK_INDEX_SQL = _with(ADJACENCY_CTE) + """
SELECT dst, list({'src': src, 'p': p} ORDER BY src, p) AS in_links FROM t GROUP BY dst"""


def in_links_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-link index, stored and read back as weighted edges: ``src, dst, p``.

    Hubs' lists are spread over several rows, so none is built whole.
    """
    path = work_path(spark, "in-link-index")
    g.in_link_index(g.transitions(adjacency(spark, data_dir).rows), spread=HUB_ROWS).write.parquet(path)
    return g.flatten_in_links(spark.read.parquet(path))


IN_LINKS_FLATTENED_SQL = _with(ADJACENCY_CTE) + "\nSELECT src, dst, p FROM t"


def top_in_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nodes with the most incoming edges: ``node_id, in_degree``."""
    deg = g.in_degrees(g.edges(adjacency(spark, data_dir).rows))
    return top_k(deg, 20, [F.col("in_degree").desc(), F.col("node_id").asc()])


TOP_IN_DEGREE_NODES_SQL = _with(ADJACENCY_CTE) + """
SELECT dst AS node_id, CAST(count(*) AS BIGINT) AS in_degree FROM e GROUP BY dst
ORDER BY in_degree DESC, node_id LIMIT 20"""


def link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to follow from the biggest hub to each node that it reaches: ``node_id, hops``."""
    edges = g.edges(adjacency(spark, data_dir).rows)
    return distances(edges, biggest_hub(edges))


# UNION drops a pair (node, hops) found twice; the bound on hops ends cycles.
LINK_DISTANCES_SQL = _with(ADJACENCY_CTE, recursive=True) + """,
u AS (SELECT DISTINCT src, dst FROM e),
h AS (SELECT dst AS node_id FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
reach(node_id, hops) AS (
  SELECT node_id, 0 FROM h
  UNION SELECT u.dst, hops + 1 FROM reach JOIN u ON u.src = reach.node_id WHERE hops < 40)
SELECT node_id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY node_id"""


def link_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages can reach one another, and which keep a rank: ``node_id, core_id, core_size, keeps_rank``.

    A page that no other can reach and be reached by is a group of its own.
    Ranks come only from ranked pages, so those on a cycle or after one keep theirs.
    """
    adj = adjacency(spark, data_dir).rows
    nodes = adj.select(F.explode(F.array_append("neighbors", F.col("src"))).alias("node_id")).distinct()
    edges = cut_lineage(g.edges(adj).select("src", "dst").distinct())
    lasting = edges_that_keep_flowing(edges).select(F.col("dst").alias("node_id"), F.lit(True).alias("lasting")).distinct()
    groups = strong_groups(edges)
    sizes = groups.groupBy("core_id").agg(F.count("*").alias("core_size"))
    known = nodes.join(groups, "node_id", "left").join(sizes, "core_id", "left").join(lasting, "node_id", "left")
    return known.select(
        "node_id",
        F.coalesce("core_id", "node_id").alias("core_id"),
        F.coalesce("core_size", F.lit(1)).cast("bigint").alias("core_size"),
        F.coalesce("lasting", F.lit(False)).alias("keeps_rank"),
    )


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close-knit each page's surroundings are: ``node_id, neighbours, triangles``.

    Pages are neighbours if a link joins them in either direction; ``triangles``
    counts the pairs of a page's neighbours that are linked to each other.
    """
    return node_triangles(g.edges(adjacency(spark, data_dir).rows))


LINK_TRIANGLES_SQL = _with(ADJACENCY_CTE) + """,
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src != dst),
nb AS (SELECT unnest([a, b]) AS node_id, count(*) AS neighbours FROM u GROUP BY 1),
tri AS (SELECT unnest([x.a, x.b, y.b]) AS node_id FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b),
per AS (SELECT node_id, count(*) AS triangles FROM tri GROUP BY node_id)
SELECT node_id, CAST(neighbours AS BIGINT) AS neighbours, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles
FROM nb LEFT JOIN per USING (node_id)"""


def dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets that are the source of no valid line: ``node_id, in_edges``."""
    adj = adjacency(spark, data_dir).rows
    deg = g.in_degrees(g.edges(adj)).withColumnRenamed("in_degree", "in_edges")
    sources = adj.select(F.col("src").alias("node_id"))
    return deg.join(sources, "node_id", "left_anti")


DANGLING_NODES_SQL = _with(ADJACENCY_CTE) + """
SELECT dst AS node_id, CAST(count(*) AS BIGINT) AS in_edges FROM e
WHERE dst NOT IN (SELECT src FROM adj) GROUP BY dst"""


def nodes_without_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that no valid line lists as a target: ``node_id, out_degree``."""
    adj = adjacency(spark, data_dir).rows
    deg = g.out_degrees(adj).withColumnRenamed("src", "node_id")
    return deg.join(g.distinct_targets(adj), "node_id", "left_anti")


NODES_WITHOUT_IN_LINKS_SQL = _with(ADJACENCY_CTE) + """
SELECT src AS node_id, CAST(sum(len(neighbors)) AS BIGINT) AS out_degree FROM adj
WHERE src NOT IN (SELECT dst FROM e) GROUP BY src"""


def merged_adjacency_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rewrite adjacency text files with one ``src dst1 dst2 ...`` line per source."""
    write_adjacency(g.merged_adjacency(read_adjacency_text(spark, input_path).rows), output_path)
    return _merged_lines(spark, output_path)


def _merged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text that has one line per source: ``src, neighbors, out_degree``."""
    return read_adjacency_text(spark, path).rows.select("src", "neighbors", F.size("neighbors").cast("bigint").alias("out_degree"))


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source with all of its targets, sorted, written as adjacency text."""
    out = work_path(spark, "merged-adjacency")
    write_adjacency(g.merged_adjacency(adjacency(spark, data_dir).rows), out)
    return _merged_lines(spark, out)


MERGED_ADJACENCY_SQL = _with(ADJACENCY_CTE) + """
SELECT src, list_sort(flatten(list(neighbors))) AS neighbors,
       CAST(sum(len(neighbors)) AS BIGINT) AS out_degree
FROM adj GROUP BY src"""


def link_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary of the adjacency text, from one pass over it.

    Identical valid lines are grouped first (partial aggregation), then per
    source, so repeated lines and split sources come out of the same pass as
    the line counts.
    """
    lines = read_table(spark, data_dir, "link_lines")
    checked = adjacency(spark, data_dir).checked
    same_text = checked.groupBy("valid", "src", "neighbors").agg(F.count("*").alias("k"))
    per_source = same_text.groupBy("valid", "src").agg(
        F.sum("k").alias("lines"), F.sum(F.col("k") - 1).alias("extra")
    )
    valid = F.col("valid")
    summary = per_source.agg(
        F.coalesce(F.sum(F.when(valid, F.col("lines"))), F.lit(0)).alias("valid_lines"),
        F.coalesce(F.sum(F.when(~valid, F.col("lines"))), F.lit(0)).alias("invalid_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("extra"))), F.lit(0)).alias("repeated_lines"),
        F.count_if(valid & (F.col("lines") >= 2)).alias("split_sources"),
    )
    total = lines.agg(F.count("*")).scalar()
    return summary.select(
        total.alias("total_lines"),
        (total - F.col("valid_lines") - F.col("invalid_lines")).alias("blank_lines"),
        F.col("invalid_lines").cast("bigint"),
        F.col("valid_lines").cast("bigint"),
        F.col("repeated_lines").cast("bigint"),
        F.col("split_sources").cast("bigint"),
    )


LINK_LINE_QUALITY_SQL = _with(ADJACENCY_CTE) + """,
tot AS (SELECT count(*) AS total_lines FROM link_lines),
nonblank AS (SELECT count(*) AS k FROM tok WHERE len(t) > 0),
v AS (SELECT count(*) AS valid_lines FROM adj),
rep AS (SELECT coalesce(sum(c - 1), 0) AS repeated_lines FROM (SELECT count(*) AS c FROM adj GROUP BY src, neighbors)),
sp AS (SELECT count(*) AS split_sources FROM (SELECT src FROM adj GROUP BY src HAVING count(*) >= 2))
SELECT CAST(total_lines AS BIGINT) AS total_lines, CAST(total_lines - k AS BIGINT) AS blank_lines,
       CAST(k - valid_lines AS BIGINT) AS invalid_lines, CAST(valid_lines AS BIGINT) AS valid_lines,
       CAST(repeated_lines AS BIGINT) AS repeated_lines, CAST(split_sources AS BIGINT) AS split_sources
FROM tot, nonblank, v, rep, sp"""


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node counts the PageRank variants use, in one row.

    Every valid line contributes its source once and each target once; one
    aggregation per node then yields the role counts and the line count.
    """
    adj = adjacency(spark, data_dir).rows
    roles = adj.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.col("src").alias("node_id"), F.lit(1).alias("as_source"), F.lit(0).alias("as_target"))),
                F.transform("neighbors", lambda d: F.struct(d.alias("node_id"), F.lit(0).alias("as_source"), F.lit(1).alias("as_target"))),
            )
        ).alias("r")
    ).select("r.*")
    per_node = roles.groupBy("node_id").agg(
        F.sum("as_source").alias("source_lines"), F.max("as_target").alias("is_target")
    )
    counts = per_node.agg(
        F.count_if(F.col("is_target") == 1).alias("distinct_targets"),
        F.count_if(F.col("source_lines") > 0).alias("distinct_sources"),
        F.count("*").alias("distinct_nodes"),
        F.coalesce(F.sum("source_lines"), F.lit(0)).cast("bigint").alias("adjacency_lines"),
    )
    return counts.select("*", seeds(spark, data_dir).rows.agg(F.count("*")).scalar().alias("seed_ids"))


NODE_COUNTS_SQL = _with(ADJACENCY_CTE, SEEDS_CTE) + """
SELECT (SELECT CAST(count(DISTINCT dst) AS BIGINT) FROM e) AS distinct_targets,
       (SELECT CAST(count(DISTINCT src) AS BIGINT) FROM adj) AS distinct_sources,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT dst FROM e UNION SELECT src FROM adj)) AS distinct_nodes,
       (SELECT CAST(count(*) AS BIGINT) FROM adj) AS adjacency_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM seeds) AS seed_ids"""


def rank_seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of how the seed rank file covers the graph."""
    raw = read_table(spark, data_dir, "rank_lines")
    # Lines that don't parse share the null id.
    listed = classify_rank_lines(raw).groupBy("node_id").agg(F.count("*").alias("lines"))
    adj = adjacency(spark, data_dir).rows
    source = F.struct(F.col("src").alias("node_id"), (F.size("neighbors") > 0).alias("links"))
    targets = F.transform("neighbors", lambda d: F.struct(d.alias("node_id"), F.lit(False).alias("links")))
    nodes = adj.select(F.inline(F.concat(F.array(source), targets))).groupBy("node_id").agg(F.max("links").alias("links"))
    known = F.col("node_id").isNotNull()
    seeded = known & F.coalesce(F.col("lines") == 1, F.lit(False))
    summary = listed.join(nodes, "node_id", "full_outer").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("filled_lines"),
        F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("invalid_lines"),
        F.count_if(known & (F.col("lines") >= 2)).alias("repeated_ids"),
        F.count_if(seeded).alias("seed_ids"),
        F.count_if(F.col("links") & ~seeded).alias("unseeded_sources"),
        F.count_if(seeded & F.col("links").isNull()).alias("seeds_outside_graph"),
    )
    return summary.select(
        (raw.agg(F.count("*")).scalar() - F.col("filled_lines")).alias("blank_lines"),
        "invalid_lines",
        "repeated_ids",
        "seed_ids",
        "unseeded_sources",
        "seeds_outside_graph",
    )


RANK_SEED_COVERAGE_SQL = _with(ADJACENCY_CTE, SEEDS_CTE) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM rt WHERE len(t) = 0) AS blank_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM rp WHERE node_id IS NULL OR rank IS NULL OR NOT isfinite(rank)) AS invalid_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT node_id FROM rok GROUP BY node_id HAVING count(*) >= 2)) AS repeated_ids,
       (SELECT CAST(count(*) AS BIGINT) FROM seeds) AS seed_ids,
       (SELECT CAST(count(DISTINCT src) AS BIGINT) FROM e WHERE src NOT IN (SELECT node_id FROM seeds)) AS unseeded_sources,
       (SELECT CAST(count(*) AS BIGINT) FROM seeds WHERE node_id NOT IN (SELECT src FROM adj UNION SELECT dst FROM e)) AS seeds_outside_graph"""


# --- one step ---------------------------------------------------------------------

def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge contributions ``p * rank(src)`` under the uniform ``1/N`` start."""
    adj = adjacency(spark, data_dir).rows
    return g.contributions(adj, g.uniform_start(adj)[0])


RANK_CONTRIBUTIONS_SQL = _with(ADJACENCY_CTE) + """,
r AS (SELECT DISTINCT dst AS node_id, 1e0 / n.n AS rank FROM e, n)
SELECT line_id, pos, src, dst, p * rank AS contribution FROM t JOIN r ON src = node_id"""


def rank_contributions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge contributions from the seed file; an unseeded edge source is an error."""
    return g.strict_contributions(adjacency(spark, data_dir).rows, seeds(spark, data_dir).rows)


def incoming_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed uniform-start contributions per receiving node: ``node_id, mass``."""
    return g.incoming_mass(rank_contributions(spark, data_dir))


INCOMING_MASS_SQL = f"""
SELECT dst AS node_id, sum(contribution) AS mass FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst"""


def rank_step_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped step from the uniform start: ``0.85 * mass + 0.15 / N``."""
    adj = adjacency(spark, data_dir).rows
    start, n = g.uniform_start(adj)
    mass = g.incoming_mass(g.contributions(adj, start))
    return mass.select("node_id", g.damped(F.col("mass"), n).alias("rank"))


RANK_STEP_ONCE_SQL = _with(ADJACENCY_CTE) + f""",
m AS ({INCOMING_MASS_SQL})
SELECT node_id, 0.85e0 * mass + (1 - 0.85e0) / n.n AS rank FROM m, n"""


def seeded_rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped step from the seed file, ``N`` = number of accepted seeds."""
    seed = seeds(spark, data_dir).rows
    n = seed.count()
    mass = g.incoming_mass(g.contributions(adjacency(spark, data_dir).rows, seed))
    return mass.select("node_id", g.damped(F.col("mass"), n).alias("rank"))


SEEDED_RANK_STEP_SQL = _with(ADJACENCY_CTE, SEEDS_CTE) + """
SELECT dst AS node_id, 0.85e0 * sum(p * rank) + (1 - 0.85e0) / (SELECT count(*) FROM seeds) AS rank
FROM t JOIN seeds ON src = node_id GROUP BY dst"""


# --- full runs --------------------------------------------------------------------

def _weights(trans: DataFrame) -> SourcePartitionedEdges:
    return prepare_weights(g.rank_weights(trans))


def _ranking_inputs(spark: SparkSession, data_dir: str):
    """Cached edges of the link graph and the uniform start taken from them."""
    weights = _weights(g.transitions(adjacency(spark, data_dir).rows))
    start, n = weights.uniform_start()
    return weights, start, n


def pagerank_uniform_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty damped steps from ``1/N`` on every target: ``node_id, rank``."""
    weights, start, n = _ranking_inputs(spark, data_dir)
    ranks = pagerank(weights, start, n, ITERATIONS)
    weights.unpersist()
    return ranks


def pagerank_sql(start_rank: str = "1e0 / n.n", steps: int = ITERATIONS) -> str:
    """Recursive-CTE PageRank in DuckDB over the parsed link lines."""
    return _with(ADJACENCY_CTE, recursive=True) + f""",
r(step, node_id, rank) AS (
  SELECT DISTINCT 0, dst, {start_rank} FROM e, n
  UNION ALL
  SELECT step + 1, dst, 0.85e0 * sum(p * rank) + (1 - 0.85e0) / n.n
  FROM r JOIN t ON src = node_id, n WHERE step < {steps} GROUP BY step, dst, n.n)
SELECT node_id, rank FROM r WHERE step = {steps}"""


PAGERANK_UNIFORM_START_SQL = pagerank_sql()


def pagerank_constant_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty damped steps with every target starting at 0.2: ``node_id, rank``."""
    weights, start, n = _ranking_inputs(spark, data_dir)
    ranks = pagerank(weights, start.select("node_id", F.lit(CONSTANT_START).alias("rank")), n, ITERATIONS)
    weights.unpersist()
    return ranks


PAGERANK_CONSTANT_START_SQL = pagerank_sql("0.2e0")


def pagerank_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred highest-ranked nodes: ``position, node_id, rank``."""
    ranks = pagerank_uniform_start(spark, data_dir)
    top = top_k_with_position(ranks, 100, [F.col("rank").desc(), F.col("node_id").asc()])
    return top.select(F.col("position").cast("int"), "node_id", "rank")


PAGERANK_TOP_NODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node_id) AS INTEGER) AS position, node_id, rank
FROM ({PAGERANK_UNIFORM_START_SQL}) ORDER BY rank DESC, node_id LIMIT 100"""


def pagerank_tuple_file_job(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the final uniform-start ranks as one text file of ``(id, rank)`` lines, ascending by id.

    Returns ``node_id, rank`` read back from the file. One file means that a
    single task sorts and writes all lines.
    """
    write_tuples(pagerank_uniform_start(spark, data_dir), output_path, [F.col("node_id").asc()], "node_id", "rank", single_file=True)
    return read_number_tuples(spark, output_path).toDF("node_id", "rank")


def pagerank_tuple_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty-step ranks delivered as a tuple file and read back: ``node_id, rank``."""
    return pagerank_tuple_file_job(spark, data_dir, work_path(spark, "pagerank-tuples"))


def pagerank_history_job(spark: SparkSession, data_dir: str, output_path: str, iterations: int = ITERATIONS) -> DataFrame:
    """Uniform-start PageRank writing each step's vector to ``iteration=<i>``.

    Iteration 0 holds the vector after the first step. Every folder is a
    complete Parquet table of ``node_id, rank`` that can seed another run.
    """
    weights, start, n = _ranking_inputs(spark, data_dir)
    store = RankSnapshots(spark, output_path, column="iteration", offset=-1)
    pagerank(weights, start, n, iterations, store=store)
    weights.unpersist()
    return store.steps(iterations).select("iteration", "node_id", "rank")


def pagerank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step's vector of the thirty-step uniform run: ``iteration, node_id, rank``."""
    return pagerank_history_job(spark, data_dir, work_path(spark, "pagerank-history"))


def pagerank_history_sql(start_rank: str = "1e0 / n.n", steps: int = ITERATIONS) -> str:
    return pagerank_sql(start_rank, steps).replace(
        f"SELECT node_id, rank FROM r WHERE step = {steps}",
        "SELECT CAST(step - 1 AS INTEGER) AS iteration, node_id, rank FROM r WHERE step >= 1",
    )


PAGERANK_HISTORY_SQL = pagerank_history_sql()


def pagerank_resumed_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty uniform steps run as two jobs that meet in a stored history folder.

    The first job stores fifteen steps as history; the second reads the
    vector of iteration 14 back from its folder and takes the last fifteen
    steps. The result equals the uninterrupted thirty-step run.
    """
    out = work_path(spark, "pagerank-resumed")
    half = ITERATIONS // 2
    pagerank_history_job(spark, data_dir, out, iterations=half)
    stored = spark.read.schema("node_id bigint, rank double").parquet(f"{out}/iteration={half - 1}")
    weights, _start, n = _ranking_inputs(spark, data_dir)
    ranks = pagerank(weights, stored, n, ITERATIONS - half)
    weights.unpersist()
    return ranks


def pagerank_total_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked nodes and total rank after each step: ``step, nodes, total_rank``."""
    hist = pagerank_history(spark, data_dir)
    return hist.groupBy((F.col("iteration") + 1).cast("int").alias("step")).agg(
        F.count("*").alias("nodes"), F.sum("rank").alias("total_rank")
    )


PAGERANK_TOTAL_MASS_SQL = f"""
SELECT CAST(iteration + 1 AS INTEGER) AS step, CAST(count(*) AS BIGINT) AS nodes, sum(rank) AS total_rank
FROM ({PAGERANK_HISTORY_SQL}) GROUP BY iteration"""


def rank_changes_per_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and summed absolute rank change of each step: ``step, max_change, l1_change``."""
    weights, start, n = _ranking_inputs(spark, data_dir)
    start = cut_lineage(start)
    store = RankSnapshots(spark, work_path(spark, "rank-changes"), column="step")
    pagerank(weights, start, n, ITERATIONS, store=store)
    weights.unpersist()
    vectors = store.steps(ITERATIONS).unionByName(start.withColumn("step", F.lit(0)))
    before = vectors.filter(F.col("step") < ITERATIONS).select(
        (F.col("step") + 1).alias("step"), "node_id", F.col("rank").alias("r0")
    )
    after = vectors.filter(F.col("step") >= 1).select("step", "node_id", F.col("rank").alias("r1"))
    diff = F.abs(F.coalesce("r1", F.lit(0.0)) - F.coalesce("r0", F.lit(0.0)))
    return (
        before.join(after, ["step", "node_id"], "full_outer")
        .groupBy(F.col("step").cast("int").alias("step"))
        .agg(F.max(diff).alias("max_change"), F.sum(diff).alias("l1_change"))
    )


RANK_CHANGES_PER_ITERATION_SQL = _with(ADJACENCY_CTE, recursive=True) + f""",
r(step, node_id, rank) AS (
  SELECT DISTINCT 0, dst, 1e0 / n.n FROM e, n
  UNION ALL
  SELECT step + 1, dst, 0.85e0 * sum(p * rank) + (1 - 0.85e0) / n.n
  FROM r JOIN t ON src = node_id, n WHERE step < {ITERATIONS} GROUP BY step, dst, n.n),
b AS (SELECT step + 1 AS step, node_id, rank AS r0 FROM r WHERE step < {ITERATIONS}),
a AS (SELECT step, node_id, rank AS r1 FROM r WHERE step >= 1)
SELECT CAST(step AS INTEGER) AS step, max(abs(coalesce(r1, 0) - coalesce(r0, 0))) AS max_change,
       sum(abs(coalesce(r1, 0) - coalesce(r0, 0))) AS l1_change
FROM b FULL OUTER JOIN a USING (step, node_id) GROUP BY step"""


def pagerank_restart_job(
    spark: SparkSession, data_dir: str, output_path: str, iterations: int = ITERATIONS, stop_after: int | None = None
) -> DataFrame:
    """Thirty-step uniform PageRank that resumes from the steps saved in ``output_path``."""
    weights, start, n = _ranking_inputs(spark, data_dir)
    store = RankSnapshots(spark, output_path, column="step")
    ranks = resumable_pagerank(weights, start, n, store, iterations, stop_after=stop_after)
    weights.unpersist()
    return ranks


def pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform PageRank that survives a stop; here it is stopped once after 12 steps."""
    out = work_path(spark, "pagerank-restart")
    pagerank_restart_job(spark, data_dir, out, stop_after=12)
    return pagerank_restart_job(spark, data_dir, out)


def pagerank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform-start PageRank stepped until the L1 change is below 1e-10 (at most 500 steps)."""
    weights, start, n = _ranking_inputs(spark, data_dir)
    ranks, _steps = pagerank_to_convergence(weights, start, n)
    weights.unpersist()
    return ranks


def pagerank_seeded_history_job(
    spark: SparkSession, seed_path: str, graph_path: str, output_path: str, iterations: int = ITERATIONS
) -> DataFrame:
    """PageRank from a seed rank file, writing ``Iteration<i>/`` folders of ``id<TAB>rank``.

    ``N`` is recounted from the current vector before each step. Invalid and
    repeated-id seed lines are written to ``<output_path>/rejected_seeds``.
    Returns every step's vector as ``iteration, node_id, rank``.
    """
    parsed_seeds = parse_rank_lines(read_text_lines(spark, seed_path))
    parsed_seeds.write_rejected(f"{output_path.rstrip('/')}/rejected_seeds")
    trans = g.transitions(read_adjacency_text(spark, graph_path).rows)
    return _seeded_history(spark, trans, parsed_seeds.rows, output_path, iterations)


def _seeded_history(spark: SparkSession, trans: DataFrame, seed: DataFrame, output_path: str, iterations: int) -> DataFrame:
    weights = _weights(trans)
    root = output_path.rstrip("/")

    def write_iteration(i: int, ranks: DataFrame) -> DataFrame:
        folder = f"{root}/Iteration{i}"
        write_rank_folder(ranks, folder)
        return _read_rank_folder(spark, folder)

    pagerank_from(weights, seed, iterations, on_step=write_iteration)
    weights.unpersist()
    vectors = [
        _read_rank_folder(spark, f"{root}/Iteration{i}").withColumn("iteration", F.lit(i))
        for i in range(iterations)
    ]
    out = vectors[0]
    for v in vectors[1:]:
        out = out.unionByName(v)
    return out.select("iteration", "node_id", "rank")


def _read_rank_folder(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.text(folder)
    parts = F.split(raw["value"], "\t")
    return raw.select(parts[0].cast("bigint").alias("node_id"), parts[1].cast("double").alias("rank"))


def pagerank_seeded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty seeded steps, each written as an ``Iteration<i>`` text folder."""
    out = work_path(spark, "pagerank-seeded")
    parsed_seeds = seeds(spark, data_dir)
    parsed_seeds.write_rejected(f"{out}/rejected_seeds")
    trans = g.transitions(adjacency(spark, data_dir).rows)
    return _seeded_history(spark, trans, parsed_seeds.rows, out, ITERATIONS)


PAGERANK_SEEDED_HISTORY_SQL = _with(ADJACENCY_CTE, SEEDS_CTE, recursive=True) + f""",
r(step, node_id, rank, n) AS (
  SELECT 0, node_id, rank, count(*) OVER () FROM seeds
  UNION ALL
  SELECT step, node_id, rank, count(*) OVER () FROM (
    SELECT step + 1 AS step, dst AS node_id,
           0.85e0 * sum(p * rank) + (1 - 0.85e0) / any_value(n) AS rank
    FROM r JOIN t ON src = node_id WHERE step < {ITERATIONS} GROUP BY step, dst))
SELECT CAST(step - 1 AS INTEGER) AS iteration, node_id, rank FROM r WHERE step >= 1"""
