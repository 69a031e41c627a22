"""Distances and strongly connected groups against a direct search, on small graphs."""

from __future__ import annotations

import random

import pytest

from quarry.plans.reachability import biggest_hub, distances, edges_that_keep_flowing, strong_groups


def table(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long").repartition(3)


def reached(edges, start):
    hops, front = {start: 0}, [start]
    for node in front:
        for a, b in edges:
            if a == node and b not in hops:
                hops[b] = hops[node] + 1
                front.append(b)
    return hops


def groups_of(edges):
    nodes = {n for edge in edges for n in edge}
    to = {n: set(reached(edges, n)) for n in nodes}
    groups = {n: {m for m in to[n] if n in to[m]} for n in nodes}
    return {n: min(g) for n, g in groups.items() if len(g) > 1}


@pytest.mark.parametrize("seed,n,links", [(1, 25, 30), (2, 40, 48)])
def test_random_graphs(spark, seed, n, links):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(links)]
    edges += edges[:3]
    frame = table(spark, edges)
    hub = biggest_hub(frame).first().node_id
    assert hub == min({b for _, b in edges}, key=lambda b: (-sum(d == b for _, d in edges), b))
    assert {r.node_id: r.hops for r in distances(frame, biggest_hub(frame)).collect()} == reached(edges, hub)
    assert {r.node_id: r.core_id for r in strong_groups(frame).collect()} == groups_of(edges)
    on_cycles = set(groups_of(edges)) | {a for a, b in edges if a == b}
    lasting = {b for node in on_cycles for b in reached(edges, node)}
    assert {r.dst for r in edges_that_keep_flowing(frame).collect()} == lasting


def test_a_chain_of_pairs_that_link_back(spark):
    """Every pair is a group of its own, and each leads to the next."""
    edges = [e for i in range(0, 24, 2) for e in ((i, i + 1), (i + 1, i), (i + 1, i + 2))]
    assert {r.node_id: r.core_id for r in strong_groups(table(spark, edges)).collect()} == {i: i - i % 2 for i in range(24)}
    hops = distances(table(spark, edges), spark.createDataFrame([(0,)], "node_id long"))
    assert {r.node_id: r.hops for r in hops.collect()} == {i: i for i in range(25)}


def test_graphs_without_edges(spark):
    none = table(spark, [(1, 1)]).limit(0)
    assert distances(none, biggest_hub(none)).count() == 0
    assert strong_groups(none).count() == strong_groups(table(spark, [(1, 1)])).count() == 0
