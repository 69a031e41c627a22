"""Frequent word sets, close-knit pages and predicted labels, against direct computations on made-up rows."""

from __future__ import annotations

import itertools
import random

import pytest

from quarry.operators.triangles import node_triangles
from quarry.plans import labels, tweets


@pytest.mark.parametrize("percent", [1.0, 15.0])
def test_word_sets_match_all_subsets(spark, percent):
    rng = random.Random(4)
    texts = [rng.choices("abcdefg", k=rng.randrange(7)) + [""] * rng.randrange(2) for _ in range(60)]
    held = [set(t) - {""} for t in texts if set(t) - {""}]
    needed = max(2, len(held) * percent / 100)
    expected = {}
    for size in range(1, 8):
        for words in itertools.combinations("abcdefg", size):
            n = sum(set(words) <= own for own in held)
            if n >= needed:
                expected[" ".join(words)] = (size, n)
    got = tweets.word_sets(spark.createDataFrame([(t,) for t in texts], "words array<string>"), percent=percent).collect()
    assert {r.words: (r["size"], r.cnt) for r in got} == expected and len(got) == len(expected)


def test_word_sets_of_few_texts(spark):
    frame = lambda *texts: spark.createDataFrame([(t,) for t in texts], "words array<string>")
    assert tweets.word_sets(frame()).count() == tweets.word_sets(frame(["a", "a"])).count() == tweets.word_sets(frame([""], [])).count() == 0
    assert [tuple(r) for r in tweets.word_sets(frame(["a"], ["a", "b"])).collect()] == [("a", 1, 2)]


def test_odd_words_and_texts_of_word_sets(spark):
    texts = [["b c", "a", None], ["a", "b c", "b c"], ["a b", "c"], ["c", "a b", ""], None, [None]]
    got = tweets.word_sets(spark.createDataFrame([(t,) for t in texts], "words array<string>")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, 2), ("a b", 1, 2), ("a b c", 2, 2), ("a b c", 2, 2), ("b c", 1, 2), ("c", 1, 2)]


def test_larger_word_sets_are_searched_in_texts_that_can_hold_them(spark, monkeypatch):
    """Only three texts hold three words that are frequent pairs with each other."""
    searched = []

    class Search(tweets.FPGrowth):
        def fit(self, dataset):
            searched.extend(sorted(row["items"]) for row in dataset.collect())
            return super().fit(dataset)

    monkeypatch.setattr(tweets, "FPGrowth", Search)
    texts = [list("abcx"), list("abcy"), list("abcx"), list("ab"), list("dey"), list("de"), ["z"]]
    got = {r.words: r.cnt for r in tweets.word_sets(spark.createDataFrame([(t,) for t in texts], "words array<string>")).collect()}
    assert searched == [list("abcx"), list("abc"), list("abcx")]
    assert got["a b c"] == 3 and got["a b c x"] == 2 and got["a b"] == 4 and got["d e"] == 2


def test_word_sets_of_a_feed(spark, odd_dir):
    rows = tweets.tweet_word_sets(spark, odd_dir).collect()
    sets = {frozenset(r.words.split(" ")): r.tweets for r in rows}
    assert len(sets) == len(rows) > 0
    assert all(sets[own - {w}] >= n for own, n in sets.items() if len(own) > 1 for w in own)


@pytest.mark.parametrize("seed", [1, 2])
def test_triangles_match_all_pairs_of_neighbours(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(70)] + [(0, i) for i in range(20)]
    near = {n: {b for a, b in edges + [(b, a) for a, b in edges] if a == n} - {n} for n in range(20)}
    expected = {n: (len(own), sum(b in near[a] for a, b in itertools.combinations(own, 2))) for n, own in near.items() if own}
    for rows in (edges, [(b, a) for a, b in edges]):
        got = node_triangles(spark.createDataFrame(rows, "src long, dst long").repartition(3)).collect()
        assert {r.node_id: (r.neighbours, r.triangles) for r in got} == expected and len(got) == len(expected)
    assert node_triangles(spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0


def points(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, label double, features array<double>")


def test_labels_are_learned_from_other_points(spark):
    rng = random.Random(5)
    centres = {-3.0: (0, 0), 7.5: (9, 0), 100.0: (0, 9)}
    rows = [(label, [rng.gauss(m, 0.5) for m in centres[label]] + [1.0]) for label in sorted(centres) for _ in range(30)]
    rows += [rows[0], rows[0]]
    got = {r.line_id: r.predicted for r in labels.cross_predicted(points(spark, rows)).collect()}
    assert got == {i: r[0] for i, r in enumerate(rows)}
    # Other labels for one point and its equals change nothing about their own prediction.
    changed = [(55.0, f) if f == rows[0][1] else (label, f) for label, f in rows]
    again = {r.line_id: r.predicted for r in labels.cross_predicted(points(spark, changed)).collect()}
    assert [again[i] for i in (0, 90, 91)] == [-3.0] * 3


def test_labels_of_few_points(spark):
    predicted = lambda *rows: [r.predicted for r in labels.cross_predicted(points(spark, rows)).orderBy("line_id").collect()]
    assert predicted() == []
    assert predicted((1.0, [2.0]), (2.0, [2.0])) == [None, None]
    assert predicted((1.0, [2.0]), (2.0, [3.0])) == [2.0, 1.0]


def test_labels_of_stored_points(spark, sf_small):
    rows = labels.label_prediction(spark, sf_small).collect()
    assert rows and sum(r.label == r.predicted for r in rows) >= 0.99 * len(rows)
