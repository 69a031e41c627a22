"""MinHash deduplication against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm.near_dedup import BLOCK, HASHES, _blocks_of_mixed_groups, near_duplicate_groups, signature
from tests.llm.test_similar_sets import SCHEMA, brute_force, near_copies


def groups(spark, rows, **how):
    return near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), **how).collect()


def test_groups_equal_brute_force(spark):
    rows = near_copies()
    got = groups(spark, rows, percent=85, size=5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: x[:2] for i, x in brute_force(rows, 85, 5).items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_links_between_copies_that_differ_from_the_first(spark):
    """Document 0 meets both families in its buckets but is linked to neither."""
    rng = random.Random(2)
    base = [f"w{i}" for i in range(100)]
    rows = [(0, " ".join(base), None)]
    for family in range(2):
        changed = [f"f{family}x{i}" if rng.random() < 0.05 else w for i, w in enumerate(base)]
        for copy in range(12):
            rows.append((len(rows), " ".join([*changed[:-1], f"end{copy}"]), None))
    got = {r.doc_id: r.component_id for r in groups(spark, rows, percent=85, size=5)}
    assert got == {i: x[1] for i, x in brute_force(rows, 85, 5).items()}
    assert len(set(got.values())) == 3


def test_estimates_come_close_to_the_similarity():
    rng = np.random.default_rng(4)
    for n in (20, 400, 60_000):
        both = rng.integers(0, 2**64, n, np.uint64)
        a, b = (signature(np.concatenate([both, rng.integers(0, 2**64, n // 8, np.uint64)])) for _ in range(2))
        assert abs((a == b).mean() - n / (n + 2 * (n // 8))) < 5 * (0.8 * 0.2 / HASHES) ** 0.5


def test_members_of_one_component_are_not_compared_again(spark):
    members = spark.range(5 * BLOCK).selectExpr("7 as key", "id", "if(id < 3, id, 3) as component", "3L as main", "0 as size")
    dealt = _blocks_of_mixed_groups(members).groupBy("id").count().collect()
    assert len(dealt) == 5 * BLOCK
    assert all((r["count"] == 1) == (r.id >= 3) for r in dealt)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (4, None, None), (5, "", None), (6, " \n", None), (7, "One two", "x"), (3, "one TWO", None), (3, "six seven", None),
        (9, "six  seven", None), (None, "one two", None), (11, long_text, None), (12, long_text + " end", None), (12, "z", None), (12, "z", None),
    ]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in groups(spark, rows))
    assert got == [
        (0, 1, 0, True), (3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (7, 1, 3, False),
        (9, 1, 3, False), (11, 299_996, 11, True), (12, 1, 11, False), (12, 1, 11, False), (12, 299_997, 11, False),
    ]
    assert groups(spark, []) == []
