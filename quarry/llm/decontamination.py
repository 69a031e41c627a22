"""Search for benchmark passages in training documents by spaced seeds.

A mask names the word positions of a window that count; the others may hold any
word. Windows of a document and of a benchmark item that agree under one of the
masks are a hit. Around a hit both texts are compared word by word, and the
stretch with the best balance of equal and differing words is reported if it has
enough equal words. So a passage is found though some of its words were replaced.

An item too short for the masks is searched for as a whole, by all its words. In
scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import one_by_one
from quarry.llm.word_hashes import PUNCTUATION, WordHasher, mix
from quarry.runtime import read_table, ship_package

#: Word positions that count (1) in a window: one plain run and three that skip words.
MASKS = ("111111", "1101100101", "1010011011", "11100010011")
#: Equal words that a passage needs (all, for shorter benchmark items), and the cost of a differing one.
LEAST_EQUAL, DIFFERING = 10, 2
#: Masks of items that have fewer words than any of MASKS: all their words count.
WHOLE_MASKS = tuple("1" * n for n in range(1, len(MASKS[0])))
#: Characters of benchmark text sent to the executors at a time.
BLOCK_CHARS = 16_000_000

HIT = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, n_equal: bigint>>"
_FIELDS = ["item_id", "first_word", "n_words", "n_equal"]
_FILTER_BITS = 22

#: Characters of scripts without spaces (Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese), and their punctuation.
_UNSPACED = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
    "|[\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def text_words(hasher: WordHasher, text: str | None) -> np.ndarray:
    """Hashes of a text's words; characters of scripts without spaces are words of their own."""
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return hasher.words(text)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hashes of all windows of ``words`` under a mask."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    factor = 0x9E3779B97F4A7C15
    for at, counts in enumerate(mask):
        if counts == "1":
            total += words[at : at + n] * np.uint64(factor)
            factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return mix(total)


class SeedIndex:
    """Seeds of a block of benchmark items, as sorted arrays behind a bit filter."""

    def __init__(self, items: list[tuple[int, str | None]]):
        hasher = WordHasher(PUNCTUATION)
        self._items = [(i, text_words(hasher, text)) for i, text in items]
        whole = {len(mask): mask for mask in WHOLE_MASKS}
        masks = [(whole[len(words)],) if len(words) in whole else MASKS for _, words in self._items]
        self._masks = sorted({mask for own in masks for mask in own})
        parts = [
            (found, np.full(len(found), k), np.arange(len(found)))
            for k, (_, words) in enumerate(self._items)
            for found in (seeds(words, mask) for mask in masks[k])
        ]
        hashes, owners, places = (np.concatenate([p[i] for p in parts] or [np.empty(0, np.int64)]) for i in range(3))
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._owners, self._places = hashes[order].astype(np.uint64), owners[order], places[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: np.ndarray) -> list[dict]:
        """The best passage of each benchmark item that a document's words hold."""
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for mask in self._masks:
            own = seeds(words, mask)
            places = np.flatnonzero(self._filter[own >> np.uint64(64 - _FILTER_BITS)])
            if mask in WHOLE_MASKS:  # the first place of each says all
                places = places[np.unique(own[places], return_index=True)[1]]
            for at in places.tolist():
                low, high = np.searchsorted(self._hashes, own[at], "left"), np.searchsorted(self._hashes, own[at], "right")
                for k in range(low, high):
                    owner, shift = int(self._owners[k]), at - int(self._places[k])
                    if (owner, shift) not in tried:
                        tried.add((owner, shift))
                        passage = self._overlap(words, owner, shift)
                        if passage and passage[2] > best.get(owner, (0, 0, 0))[2]:
                            best[owner] = passage
        return [dict(zip(_FIELDS, (self._items[k][0], *best[k]), strict=True)) for k in sorted(best)]

    def _overlap(self, words: np.ndarray, owner: int, shift: int) -> tuple[int, int, int] | None:
        """First word, length and equal words of the best stretch when the item starts at ``shift``."""
        item = self._items[owner][1]
        start = max(0, shift)
        end = min(len(words), shift + len(item))
        equal = words[start:end] == item[start - shift : end - shift]
        balance = np.concatenate([[0], np.cumsum(np.where(equal, 1, -DIFFERING))])
        gain = balance - np.minimum.accumulate(balance)
        stop = int(gain.argmax())
        first = stop - int(balance[stop::-1].argmin()) if stop else 0
        n_equal = int(equal[first:stop].sum())
        return (start + first, stop - first, n_equal) if n_equal >= min(LEAST_EQUAL, len(item)) else None


def _finder(index) -> Column:
    @F.arrow_udf(HIT)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(PUNCTUATION)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS]))
        for part in texts:
            yield pa.array([index.value.find(text_words(hasher, t)) for t in one_by_one(part)], kind)

    return find.asNondeterministic()(F.col("text").cast("string"))


def passage_finders(benchmark: DataFrame) -> Iterator[Column]:
    """Column expressions over ``text`` that list the benchmark passages in it, one for each block of items.

    ``benchmark`` has item_id and text. It is read in blocks of bounded size, so
    each expression carries a bounded index; usually there is one block.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield _finder(spark.sparkContext.broadcast(SeedIndex(sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])))))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the benchmark passages in ``documents``, one row per document and item.

    Returns doc_id, item_id, first_word (of the passage, words of the document
    from 0), n_words and n_equal. Documents and items without words have no rows;
    repeated documents have theirs each. An item of fewer than LEAST_EQUAL words
    is found only where all of them stand, a single word wherever it stands.
    Items without an id are searched for like others and have a null item_id.
    """
    found = None
    for finder in passage_finders(benchmark):
        hits = documents.select("doc_id", finder.alias("hits")).select("doc_id", F.inline("hits"))
        found = hits if found is None else found.union(hits)
    return found


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a passage of two words or more of the benchmark.

    A benchmark item of one word occurs in too many clean texts to tell anything.
    """
    for finder in passage_finders(benchmark):
        # Packed, so that no column of the documents can have the name of the passages.
        found = documents.select(F.struct("*").alias("doc"), finder.alias("passages"))
        documents = found.where(~F.exists("passages", lambda p: p["n_words"] > 1)).select("doc.*")
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
