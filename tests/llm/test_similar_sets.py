"""Similarity joins against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import components
from quarry.llm.components import connected_components
from quarry.llm.minhash import near_duplicates
from quarry.llm.ngram_join import PartitionSigner, ngram_jaccard_join

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, percent, size):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        last = max(1, len(words) - size + 1)
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(last)} if words else set()
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and both and 100 * both >= percent * either:
                links[a] += 1
                links[b] += 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i], links[i]) for i in sets}


def near_copies():
    """Copies of a few texts with up to six replaced words each, exact copies, and odd texts."""
    rng = random.Random(5)
    rows = []
    for length in (3, 9, 60, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) * 3, " ".join(words), "kept"))
    rows += [(1000 + i, t, None) for i, t in enumerate([None, "", " \n\t ", "ONE", "one", rows[-1][1].upper()])]
    return rows


def test_all_links_between_near_copies_are_found(spark):
    rows = near_copies()
    got = ngram_jaccard_join(spark.createDataFrame(rows, SCHEMA), percent=85, size=4).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows, 85, 4)


def test_minhash_finds_the_same_groups(spark):
    rows = near_copies()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: x[1] for i, x in brute_force(rows, 80, 5).items()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        sign = PartitionSigner(percent)
        for n in (7, 12, 40, 300, 3000):
            for _ in range(30):
                base = rng.integers(0, 2**64, n, np.uint64)
                other = base.copy()
                changed = int(n * (100 - percent) / (100 + percent))
                other[:changed] = rng.integers(0, 2**64, changed, np.uint64)
                assert np.intersect1d(sign(np.unique(base)), sign(np.unique(other))).size


def test_similar_sets_of_different_sizes_share_a_signature():
    """Shingles are only added, as many as the similarity allows, so that pairs lie in two size bands."""
    rng = np.random.default_rng(6)
    for percent in (80, 85):
        sign = PartitionSigner(percent)
        for n in [*range(1, 120), *range(120, 2000, 37)]:
            own = rng.integers(0, 2**64, 100 * n // percent, np.uint64)
            assert np.intersect1d(sign(np.unique(own[:n])), sign(np.unique(own))).size


def test_a_set_has_fewer_signatures_than_half_its_shingles():
    rng = np.random.default_rng(7)
    sign = PartitionSigner(80)
    sizes = range(200, 1000, 10)
    signs = sum(len(sign(np.unique(rng.integers(0, 2**64, n, np.uint64)))) for n in sizes)
    assert signs < 0.45 * sum(sizes)


def test_empty_table_repeated_ids_and_null_ids(spark):
    assert ngram_jaccard_join(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d e f", None), (5, "u v w x y z", None), (2, "a b c d e f", None), (7, "u v w x y z", None), (None, "a b c d e f", None)]
    got = ngram_jaccard_join(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (5, 2), (5, 2), (7, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id", "id + 1").union(spark.createDataFrame([(900, 800)], "a long, b long"))
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(1, 201), 1) | {800: 800, 900: 800}


def test_components_that_are_stars_need_no_round(spark, monkeypatch):
    def refuse(edges):
        raise AssertionError("a round ran")

    monkeypatch.setattr(components, "_small_star", refuse)
    links = spark.createDataFrame([(5, 1), (1, 7), (9, 1), (3, 2), (2, 3), (4, 4), (None, 1)], "a long, b long")
    got = sorted((r.id, r.component_id) for r in components.connected_components(links).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1), (9, 1)]
    assert not components.connected_components(links.limit(0)).count()
