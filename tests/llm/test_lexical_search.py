"""Lexical search against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm import lexical_search
from quarry.llm.lexical_search import matched_masks, search_documents

DOCUMENTS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, doc_id long"


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, top=10):
    held = [(doc_id, Counter(words(text))) for doc_id, text, _ in documents]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    terms = defaultdict(set)
    for item_id, text, _ in items:
        terms[item_id].update(words(text))
    rows = []
    for item_id, own in terms.items():
        scored = []
        for doc_id, count in held:
            length = 10 + 90 * count.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * length))
                for t in own & count.keys()
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return rows


def test_ranking_equals_brute_force(spark, monkeypatch):
    """Several passes over the documents, items of more than 64 terms, ties, nulls and repeats."""
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "GROUPS_AT_ONCE", 2)
    rng = random.Random(8)
    vocabulary = [f"Wörd{i}" for i in range(300)]

    def text(n):
        return ", ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=n))

    documents = [(i, text(rng.randrange(1, 60)), "x") for i in range(400)]
    documents += [(1000 + i, documents[i][1].upper().replace("Ö", "ö"), None) for i in range(60)]
    documents += [(2000, None, None), (2001, "", None), (2002, "?!", None), (None, documents[5][1], None), (2003, text(100_000), None)]
    items = [(i, text(12), 0) for i in range(20)] + [(20, " ".join(vocabulary[:150]), 0)]
    items += [(3, "Wörd299", 0), (None, "wörd250 wörd1", 0), (30, None, 0), (31, "?", 0), (32, "unknown", 0)]
    frame = spark.createDataFrame(documents, DOCUMENTS).repartition(5)
    got = search_documents(frame, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute_force(documents, items), key=repr)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert search_documents(none, items).count() == 0
    assert search_documents(spark.createDataFrame([(1, "a", "x")], DOCUMENTS), items.limit(0)).count() == 0
    assert search_documents(spark.createDataFrame([(1, None, "x")], DOCUMENTS), items).count() == 0


def test_masks_say_which_terms_match():
    holders = [np.array([0, 2]), *[np.array([3])] * 70, np.array([2, 4])]
    matching, group, bits = matched_masks(holders, 6)
    assert matching.tolist() == [0, 2, 3, 4]
    assert [np.flatnonzero(bits[g]).tolist() for g in group] == [[0], [0, 71], list(range(1, 71)), [71]]
