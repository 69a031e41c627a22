"""Jobs without an exact statement, checked against brute-force Spark versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.text import tokens, word_counts
from quarry.plans import clustering, graph, text, tweets
from quarry.plans.iteration import pagerank


def test_heavy_hitters_meet_their_error_bounds(spark, sf_mid):
    est = {r.word: r.cnt for r in text.approx_top_words(spark, sf_mid).collect()}
    exact = {r.word: r.cnt for r in word_counts(tokens(text.corpus(spark, sf_mid), keep=())).collect()}
    total = sum(exact.values())
    c30 = sorted(exact.values(), reverse=True)[29]
    assert len(est) == 30
    for w, c in est.items():
        assert abs(c - exact[w]) <= 0.001 * total
        assert exact[w] >= c30 - 0.002 * total
    for w, c in exact.items():
        if c > c30 + 0.002 * total:
            assert w in est


def test_distinct_word_estimates_per_file(spark, sf_mid):
    est = {r.source_file: r.distinct_words for r in text.approx_distinct_words_per_file(spark, sf_mid).collect()}
    exact = {
        r.source_file: r.distinct_words
        for r in text.distinct_words_per_file(spark, sf_mid).collect()
        if r.tokens > 0
    }
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.1 * n


def test_distinct_user_estimates_per_state(spark, sf_mid):
    est = {r.state: r.users for r in tweets.approx_distinct_users_per_state(spark, sf_mid).collect()}
    joined = tweets.tweets_with_state(spark, sf_mid).filter(F.col("user").isNotNull())
    exact = {r.state: r.n for r in joined.groupBy("state").agg(F.count_distinct("user").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.1 * n


def test_length_quantiles_bracket_their_ranks(spark, sf_mid):
    got = {r.quantile: r.length for r in tweets.approx_tweet_length_quantiles(spark, sf_mid).collect()}
    rows = tweets.distinct_records(tweets.parsed_tweets(spark, sf_mid).rows).filter(F.col("tweet").isNotNull())
    lengths = [r.n for r in rows.select(F.length("tweet").alias("n")).collect()]
    total = len(lengths)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        at_most = sum(1 for n in lengths if n <= v) / total
        below = sum(1 for n in lengths if n < v) / total
        assert below - 0.01 <= q <= at_most + 0.01


def test_convergence_matches_a_long_fixed_run(spark, sf_small):
    got = {r.node_id: (r.rank, r.steps) for r in graph.pagerank_until_converged(spark, sf_small).collect()}
    weights, start, n = graph._ranking_inputs(spark, sf_small)
    limit = {r.node_id: r.rank for r in pagerank(weights, start, n, 250, checkpoint_interval=25).collect()}
    weights.unpersist()
    assert got.keys() == limit.keys()
    for k, v in limit.items():
        assert got[k][0] == pytest.approx(v, rel=1e-6)


def test_k_sweep_starts_at_the_k2_cost(spark, sf_small):
    sweep = {r.k: (r.clusters, r.wssse) for r in clustering.bisecting_k_sweep(spark, sf_small).collect()}
    cost = clustering.clustering_cost(spark, sf_small).first().wssse
    assert sorted(sweep) == [2, 3, 4, 5, 6]
    assert sweep[2][1] == pytest.approx(cost, rel=1e-9)
    assert all(1 <= c <= k for k, (c, _) in sweep.items())
    assert sweep[6][1] <= sweep[2][1]


def test_cluster_tree_is_consistent(spark, sf_small):
    tree = clustering.bisecting_cluster_tree(spark, sf_small).collect()
    points = clustering.svm_points(spark, sf_small).rows.count()
    by_node = {r.node: r for r in tree}
    root = [r for r in tree if r.parent is None]
    assert len(root) == 1 and root[0].size == points
    for r in tree:
        if not r.is_leaf:
            assert sum(by_node[c].size for c in r.children) == r.size
    assert sorted(r.cluster for r in tree if r.is_leaf) == [0, 1]


def test_strict_contributions_fail_naming_a_source(spark, sf_small):
    with pytest.raises(Exception, match=r"edge source \d+ has no seed rank"):
        graph.rank_contributions_strict(spark, sf_small).collect()
