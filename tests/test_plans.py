"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.spelling import nearest_known
from quarry.operators.text import with_normalized_tokens
from quarry.plans import graph, text, tweets
from quarry.plans.iteration import pagerank, prepare_weights
from quarry.runtime import cut_lineage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df) -> list[str]:
    """One-line descriptions of the executed plan's nodes, cached relations as leaves."""
    out = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        out.append(node.simpleString(100))
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_small):
    with conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(text.top_words_per_file(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert plan.index("Partial") > plan.index("Final")


def test_word_counts_stay_in_the_jvm_and_prune_columns(spark, sf_small):
    with conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(text.word_counts_space(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_words_of_a_line_are_normalised_once(spark):
    lines = spark.createDataFrame([(1, "Été")], "line_id long, line string")
    words = with_normalized_tokens(lines, ["line_id"])
    assert plan_of(words).count("ArrowEvalPython") == 1
    assert [tuple(r) for r in words.collect()] == [(1, ["été"])]


def test_city_lookup_is_broadcast(spark, sf_small):
    with conf(spark, **{"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(tweets.tweets_per_state(spark, sf_small))
    assert "BroadcastHashJoin" in plan


def test_rank_step_moves_ranks_not_edges(spark, sf_small):
    adj = graph.adjacency(spark, sf_small).rows
    start, n = g.uniform_start(adj)
    weights = prepare_weights(g.rank_weights(g.transitions(adj)))
    ranks = cut_lineage(start)
    with conf(spark, **{"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = plan_nodes(weights.step(ranks, n))
    weights.unpersist()
    exchanges = [line for line in nodes if line.startswith("Exchange")]
    assert len(exchanges) == 2
    assert any("dst" in line for line in exchanges)
    assert any(line.startswith("InMemoryTableScan") for line in nodes)


def test_ranks_are_joined_to_lines_not_to_edges(spark, sf_small):
    adj = graph.adjacency(spark, sf_small).rows
    plan = g.contributions(adj, g.uniform_start(adj)[0])._jdf.queryExecution().optimizedPlan().toString()
    unnested = next(i for i, line in enumerate(plan.splitlines()) if "posexplode" in line)
    joins = [i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line]
    assert len(joins) == 2 and unnested < min(joins)


def test_names_are_matched_without_a_cross_join(spark):
    names = spark.createDataFrame([("Ulm",)], "name string")
    assert "Cartesian" not in plan_of(nearest_known(names, names)) and "NestedLoop" not in plan_of(nearest_known(names, names))


def test_parsers_run_after_the_spread_of_a_single_split(spark, sf_small):
    plan = graph.adjacency(spark, sf_small).rows._jdf.queryExecution().optimizedPlan().toString()
    generate_at = plan.index("Generate")
    spread_at = plan.index("Repartition")
    assert generate_at < spread_at


def test_checkpointed_vectors_keep_plans_short(spark, sf_small):
    adj = graph.adjacency(spark, sf_small).rows
    start, n = g.uniform_start(adj)
    weights = prepare_weights(g.rank_weights(g.transitions(adj)))
    after_3 = pagerank(weights, start, n, 3)
    after_12 = pagerank(weights, start, n, 12)
    weights.unpersist()
    assert len(after_12._jdf.queryExecution().analyzed().toString()) <= 2 * len(
        after_3._jdf.queryExecution().analyzed().toString()
    )
    assert after_12.agg(F.count("*")).first()[0] > 0


def test_global_top_k_avoids_a_full_sort(spark, sf_small):
    with conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        nodes = plan_nodes(text.top_k_words_space(spark, sf_small))
    assert any(n.startswith("TakeOrderedAndProject") for n in nodes)
    assert not any("rangepartitioning" in n for n in nodes)
