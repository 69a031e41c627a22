"""Link-graph readers, edge weights and PageRank on small built graphs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.plans.iteration import (
    RankSnapshots,
    pagerank,
    pagerank_from,
    pagerank_to_convergence,
    prepare_weights,
    resumable_pagerank,
)
from quarry.sinks.text import read_number_tuples, write_tuples
from quarry.sources.adjacency import parse_adjacency

# Step results of the five-node graph 1->2, 2->3, 2->4, 3->4, 4->1, 4->5, 5->3
# with every node starting at 0.2 and damping 0.85: nodes (1 and 5, 2, 3, 4).
KNOWN_STEPS = {
    1: (0.115, 0.2, 0.285, 0.285),
    2: (0.151125, 0.12775, 0.21275, 0.35725),
    30: (0.155554923638305, 0.162238218152736, 0.231192162149967, 0.295459772420687),
}


def adjacency(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    return parse_adjacency(df)


def ranks_of(df):
    return {r.node_id: r.rank for r in df.collect()}


def run(spark, lines, steps, start=None):
    adj = adjacency(spark, lines).rows
    trans = g.transitions(adj)
    uniform, n = g.uniform_start(adj)
    first = uniform if start is None else uniform.select("node_id", F.lit(start).alias("rank"))
    weights = prepare_weights(g.rank_weights(trans))
    out = ranks_of(pagerank(weights, first, n, steps))
    weights.unpersist()
    return out


FIVE = ["1 2", "2 3 4", "3 4", "4 1 5", "5 3"]


@pytest.mark.parametrize("steps", sorted(KNOWN_STEPS))
def test_known_answers_of_the_five_node_graph(spark, steps):
    got = run(spark, FIVE, steps, start=0.2)
    a15, a2, a3, a4 = KNOWN_STEPS[steps]
    expected = {1: a15, 5: a15, 2: a2, 3: a3, 4: a4}
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, abs=1e-12)


def test_parse_accepts_any_whitespace_and_rejects_bad_tokens(spark):
    parsed = adjacency(spark, ["1 2 ", "", "  ", None, "3\t4\r", "5 x", "007 8", "9 99999999999999999999", "10"])
    rows = {r.line_id: (r.src, list(r.neighbors)) for r in parsed.rows.collect()}
    assert rows == {0: (1, [2]), 4: (3, [4]), 6: (7, [8]), 8: (10, [])}
    assert sorted(r.line_id for r in parsed.rejected.collect()) == [5, 7]


def test_degree_counts_repeats_and_self_loops(spark):
    trans = g.transitions(adjacency(spark, ["1 2 2 1"]).rows).collect()
    assert len(trans) == 3
    assert all(r.p == pytest.approx(1 / 3) for r in trans)


def test_source_on_two_lines_shares_one_degree(spark):
    trans = g.transitions(adjacency(spark, ["1 2", "1 3"]).rows).collect()
    assert sorted((r.dst, r.p) for r in trans) == [(2, 0.5), (3, 0.5)]


def test_transition_probabilities_sum_to_one_per_source(spark):
    trans = g.transitions(adjacency(spark, ["1 2 3", "1 3", "2 1", "3 3 3 1"]).rows)
    sums = {r.src: r.s for r in trans.groupBy("src").agg(F.sum("p").alias("s")).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_in_link_index_round_trip(spark):
    trans = g.transitions(adjacency(spark, ["1 2 2 3", "2 3", "3 1 2"]).rows)
    assert g.in_link_index(trans, spread=50).count() > g.in_link_index(trans).count()
    back = g.flatten_in_links(g.in_link_index(trans, spread=50))
    assert sorted(_edge_key(r) for r in back.collect()) == sorted(_edge_key(r) for r in trans.collect())


def _edge_key(r):
    return r.src, r.dst, round(r.p, 12)


def test_unranked_sources_drop_out_and_chains_empty(spark):
    assert set(run(spark, ["1 2", "2 3"], 1)) == {3}
    assert run(spark, ["1 2", "2 3"], 2) == {}


def test_node_without_in_links_is_never_ranked(spark):
    got = run(spark, ["1 2", "2 3", "3 2"], 3)
    assert set(got) == {2, 3}


def test_dangling_nodes_leak_rank(spark):
    got = run(spark, ["1 2", "2 1 3"], 5)
    assert sum(got.values()) < 1.0


def test_strict_contributions_name_the_unseeded_source(spark):
    seeds = spark.createDataFrame([(1, 0.5), (2, 0.5)], "node_id bigint, rank double")
    with pytest.raises(Exception, match="edge source 7 has no seed rank"):
        g.strict_contributions(adjacency(spark, ["1 2", "2 1", "7 1"]).rows, seeds)
    ok = g.strict_contributions(adjacency(spark, ["1 2", "2 1", "9"]).rows, seeds)
    assert ok.count() == 2


def test_a_step_over_an_empty_vector_is_empty(spark):
    weights = g.rank_weights(g.transitions(adjacency(spark, ["1 2"]).rows))
    empty = spark.createDataFrame([], "node_id bigint, rank double")
    assert g.rank_step(weights, empty, 0).count() == 0


def test_a_shorter_run_returns_only_its_own_steps(spark, tmp_out):
    store = RankSnapshots(spark, tmp_out, column="iteration", offset=-1)
    ranks = spark.createDataFrame([(1, 0.15)], "node_id bigint, rank double")
    for step in range(1, 5):
        store.write(step, ranks)
    assert sorted(r.iteration for r in store.steps(2).collect()) == [0, 1]


def test_a_new_run_keeps_the_steps_it_replaces(spark, tmp_out):
    store = RankSnapshots(spark, tmp_out)
    for rank in (0.5, 0.25):
        store.write(1, spark.createDataFrame([(1, rank)], "node_id bigint, rank double"))
    assert [r["rank"] for r in spark.read.parquet(tmp_out).collect()] == [0.25]
    earlier = [name for name in store.fs.list_names(tmp_out) if name.startswith("_earlier")]
    assert [r["rank"] for name in earlier for r in spark.read.parquet(f"{tmp_out}/{name}").collect()] == [0.5]


def test_number_tuples_are_written_without_quotes(spark, tmp_out):
    ranks = spark.createDataFrame([(10, 1e-9), (2, 0.15)], "node_id bigint, rank double")
    write_tuples(ranks, f"{tmp_out}/t", [F.col("node_id")], "node_id", "rank", single_file=True)
    assert [r.value for r in spark.read.text(f"{tmp_out}/t").collect()] == ["(2, 0.15)", "(10, 1.0E-9)"]
    assert [tuple(r) for r in read_number_tuples(spark, f"{tmp_out}/t").collect()] == [(2, 0.15), (10, 1e-9)]


def test_resume_after_a_stop_and_a_half_written_step(spark, tmp_out):
    adj = adjacency(spark, FIVE + ["6 1 2 3"]).rows
    trans = g.transitions(adj)
    start, n = g.uniform_start(adj)
    weights = prepare_weights(g.rank_weights(trans))
    full = ranks_of(pagerank(weights, start, n, 12))
    store = RankSnapshots(spark, f"{tmp_out}/steps", column="step")
    resumable_pagerank(weights, start, n, store, 12, stop_after=5)
    assert store.latest_complete(12) == 5
    # A step interrupted mid-write: files without the completion marker.
    spark.createDataFrame([(1, 99.0)], "node_id bigint, rank double").write.parquet(f"{tmp_out}/steps/step=6/raw")
    assert store.latest_complete(12) == 5
    resumed = ranks_of(resumable_pagerank(weights, start, n, store, 12))
    again = ranks_of(resumable_pagerank(weights, start, n, store, 12))
    weights.unpersist()
    assert resumed.keys() == full.keys() == again.keys()
    for k in full:
        assert resumed[k] == pytest.approx(full[k], abs=1e-15)
        assert again[k] == resumed[k]


def test_hub_sources_are_split_without_changing_ranks(spark):
    # One source links to most nodes; it must be spread over several salts.
    lines = ["1 " + " ".join(str(i) for i in range(2, 400)), "2 1 3", "3 1", "4 1 2 3"]
    adj = adjacency(spark, lines).rows
    trans = g.transitions(adj)
    start, n = g.uniform_start(adj)
    salted = prepare_weights(g.rank_weights(trans), partitions=8)
    assert salted.hub_count == 1
    assert salted.edges.select("salt").distinct().count() > 1
    got = ranks_of(pagerank(salted, start, n, 4))
    plain = g.rank_weights(trans)
    ranks = start
    for _ in range(4):
        ranks = g.rank_step(plain, ranks, n)
    expected = ranks_of(ranks)
    salted.unpersist()
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-12)


def test_convergence_reaches_the_fixed_point(spark):
    adj = adjacency(spark, FIVE).rows
    start, n = g.uniform_start(adj)
    weights = prepare_weights(g.rank_weights(g.transitions(adj)))
    converged, steps = pagerank_to_convergence(weights, start, n)
    limit = ranks_of(pagerank(weights, start, n, 300, checkpoint_interval=25))
    weights.unpersist()
    got = {r.node_id: r.rank for r in converged.collect()}
    assert steps < 300
    for k, v in limit.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_rank_is_conserved_on_a_closed_graph(spark):
    ring = [f"{i} {(i + 1) % 12} {(i * 5) % 12}" for i in range(12)]
    got = run(spark, ring, 10)
    assert len(got) == 12
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_steps_resumed_from_a_stored_vector_match_one_run(spark):
    adj = adjacency(spark, FIVE + ["6 1 2"]).rows
    weights = prepare_weights(g.rank_weights(g.transitions(adj)))
    seed = spark.createDataFrame([(i, 0.1 * i) for i in range(1, 7)], "node_id bigint, rank double")
    straight = ranks_of(pagerank_from(weights, seed, 7))
    first = pagerank_from(weights, seed, 3)
    resumed = ranks_of(pagerank_from(weights, first, 4))
    weights.unpersist()
    assert straight.keys() == resumed.keys()
    for k in straight:
        assert resumed[k] == pytest.approx(straight[k], abs=1e-15)


def test_repartitioning_the_input_changes_nothing(spark):
    lines = FIVE + ["6 1 2 3", "7 7 1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    one = {(r.src, r.dst, r.p) for r in g.transitions(parse_adjacency(df.coalesce(1)).rows).collect()}
    many = {(r.src, r.dst, r.p) for r in g.transitions(parse_adjacency(df.repartition(5)).rows).collect()}
    assert one == many


def test_a_stored_iteration_seeds_the_rest_of_the_run(spark, tmp_out):
    adj = adjacency(spark, FIVE + ["6 1 2"]).rows
    start, n = g.uniform_start(adj)
    weights = prepare_weights(g.rank_weights(g.transitions(adj)))
    store = RankSnapshots(spark, f"{tmp_out}/history", column="iteration", offset=-1)
    straight = ranks_of(pagerank(weights, start, n, 8, store=store))
    stored = spark.read.parquet(f"{tmp_out}/history/iteration=3")
    resumed = ranks_of(pagerank(weights, stored, n, 4))
    weights.unpersist()
    assert resumed.keys() == straight.keys()
    for k in straight:
        assert resumed[k] == pytest.approx(straight[k], abs=1e-15)
