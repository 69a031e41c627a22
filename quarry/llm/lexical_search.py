"""Ranked lexical search for a set of query items, by masks of matched terms.

Each item gives every document a mask with one bit per term that the document
holds. Documents with the same mask form a group, and a group's highest possible
score follows from its mask. Groups are evaluated by falling highest score until no
other can reach the item's list, so most documents are never scored.

Documents are searched where they lie: every task returns at most the ``top`` best
documents of each item, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.word_hashes import PUNCTUATION, WordHasher
from quarry.runtime import read_table, ship_package, work_path

TOP = 10
#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 1000
#: Groups whose documents are scored before the list is looked at again.
GROUPS_AT_ONCE = 16
_NO_ID = np.iinfo(np.int64).max


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count each document's terms, and those of the vocabulary one by one."""
    hasher = WordHasher(PUNCTUATION)
    for batch in batches:
        sizes, ends, terms, counts = [], [0], [], []
        for text in batch.column(1).to_pylist():
            words = hasher.words(text)
            place = np.searchsorted(vocabulary, words)
            place[place == len(vocabulary)] = 0
            term, count = np.unique(place[vocabulary[place] == words], return_counts=True)
            sizes.append(len(words))
            ends.append(ends[-1] + len(term))
            terms.append(term)
            counts.append(count)
        flat = [np.concatenate([*parts, np.empty(0, np.int64)]) for parts in (terms, counts)]
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part, pa.int64())) for part in flat]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])


@dataclass
class _Search:
    """Items as places of their terms in the vocabulary, and the weights of these terms."""

    items: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int
    top: int

    def length_factor(self, n: np.ndarray) -> np.ndarray:
        return 10 + 90 * n * self.documents // self.words

    def score(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))


class _Postings:
    """A batch's scores, by term and then by document."""

    def __init__(self, batch: pa.RecordBatch, search: _Search):
        self.ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        lists = batch.column(2)
        document = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))
        term, count = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        length = search.length_factor(batch.column(1).to_numpy())
        order = np.argsort(term, kind="stable")
        self._document = document[order]
        self._score = search.score(term, count, length[document])[order]
        self._starts = np.searchsorted(term[order], np.arange(len(search.weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents holding a term, ascending, and the term's score in each."""
        own = slice(self._starts[term], self._starts[term + 1])
        return self._document[own], self._score[own]


def matched_masks(holders: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group documents by the terms that they match.

    ``holders`` lists for each term the documents (0 to n - 1) that hold it.
    Returns the documents that match any term, each one's group, and for each
    group a row that says which terms it matches.
    """
    masks = np.zeros((n, -(-len(holders) // 64)), np.uint64)
    for bit, rows in enumerate(holders):
        masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
    matching = np.flatnonzero(masks.any(axis=1))
    distinct, group = np.unique(masks[matching], axis=0, return_inverse=True)
    bits = np.unpackbits(distinct.astype("<u8").view(np.uint8), axis=1, bitorder="little")
    return matching, group.reshape(-1), bits[:, : len(holders)].astype(bool)


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The first rows (score, doc_id) by falling score and rising id."""
    return found[np.lexsort((found[:, 1], -found[:, 0]))[:top]]


def _search_batch(postings: _Postings, item: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """Merge a batch's documents into an item's list of the best."""
    held = [(rows, scores) for rows, scores in map(postings.of, item) if len(rows)]
    if not held:
        return best
    matching, group, bits = matched_masks([rows for rows, _ in held], len(postings.ids))
    highest = bits @ np.array([scores.max() for _, scores in held])
    by_highest = np.argsort(-highest)
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(highest) + 1))
    for at in range(0, len(by_highest), GROUPS_AT_ONCE):
        # A group that can only draw level may still hold a smaller id.
        if len(best) == top and highest[by_highest[at]] < best[-1, 0]:
            break
        chosen = by_highest[at : at + GROUPS_AT_ONCE]
        documents = matching[np.sort(np.concatenate([members[starts[g] : starts[g + 1]] for g in chosen]))]
        total = np.zeros(len(documents), np.int64)
        for rows, scores in held:
            place = np.minimum(np.searchsorted(rows, documents), len(rows) - 1)
            total += np.where(rows[place] == documents, scores[place], 0)
        found = np.stack([total, postings.ids[documents]], axis=1)[total > 0]
        best = _best(np.concatenate([best, found]), top)
    return best


def _search_part(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    best = [np.empty((0, 2), np.int64) for _ in search.items]
    for batch in batches:
        postings = _Postings(batch, search)
        best = [_search_batch(postings, item, own, search.top) for item, own in zip(search.items, best, strict=True)]
    rows = np.concatenate([*best, np.empty((0, 2), np.int64)])
    item = np.repeat(np.arange(len(best)), [len(own) for own in best])
    ids = pa.array(rows[:, 1], mask=rows[:, 1] == _NO_ID)
    yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(rows[:, 0])], ["item", "doc_id", "score"])


def _search_items(documents: DataFrame, items: list[tuple[int | None, np.ndarray]], top: int) -> DataFrame:
    """Search for items, given as id and term hashes, in one pass over the documents."""
    spark = documents.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    path = work_path(spark, "postings")
    documents.mapInArrow(
        partial(_postings, vocabulary=vocabulary), "doc_id long, n long, terms array<long>, counts array<long>"
    ).write.parquet(path)
    postings = spark.read.parquet(path)

    n, total = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64)
    places = [np.searchsorted(vocabulary, terms) for _, terms in items]
    found = postings.mapInArrow(
        partial(_search_part, search=_Search(places, weights, n, max(total, 1), top)), "item long, doc_id long, score long"
    )
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Rank documents for each query item: item_id, rank (from 1), doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text. Terms are runs
    of letters and digits, any character beyond ASCII counting as a letter and A-Z
    as a-z. A term scores by how few documents hold it, how often the document
    repeats it and how short the document is. Documents of one score come by
    rising doc_id, those without an id last.

    Null texts have no terms. Rows that repeat an item_id, null included, are one
    item with the terms of all. Items without terms, and those whose terms no
    document holds, have no rows. Repeated documents count and rank each. Other
    columns are not looked at. Items are read in blocks of ITEMS_AT_ONCE, and each
    block is searched for in one pass over the documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    hasher, block, results = WordHasher(PUNCTUATION), [], []

    def search() -> None:
        if block:
            path = work_path(spark, "search-results")
            _search_items(documents, block, top).write.parquet(path)
            results.append(path)
            block.clear()

    for item_id, repeats in groupby(rows.sort("item_id").toLocalIterator(), key=lambda row: row.item_id):
        terms = np.unique(np.concatenate([hasher.words(row.text) for row in repeats]))
        if len(terms):
            block.append((item_id, terms))
        if len(block) == ITEMS_AT_ONCE:
            search()
    search()
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return spark.read.parquet(*results)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
