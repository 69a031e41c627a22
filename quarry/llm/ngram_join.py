"""Jaccard join of word n-gram sets by partition-enumeration signatures.

Two sets whose similarity reaches the threshold differ in at most k shingles, k
following from their sizes. Sizes fall into bands, each as wide as two steps of the
threshold, so similar sets lie in one band or in neighbouring ones. Each set is signed
for its own band, and for the next one if that can hold a similar set. For a band, the
space of shingle hashes is cut into n parts, n being larger than k. A difference spoils
one part at most, so n - k parts or more hold the same shingles in both sets, and each
of them gives both the same signature.

Parts with few shingles would be alike in many sets that merely share a phrase.
Each set therefore signs its k + 1 fullest parts only; of equally full ones, those
that come later. Parts that two sets have in common are in the same order for both. The
set whose signed parts begin later in this order leaves out fewer than n - k parts, so it
signs a common one, which the other signs as well. So no similar pair is lost.

The enumeration is that of single parts: enumerating subsets of several makes more
signatures and, as every candidate is verified, the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.similar_sets import similar_documents
from quarry.llm.word_hashes import SPACES, mix
from quarry.runtime import read_table


class PartitionSigner:
    """Signs sorted arrays of distinct shingle hashes for a similarity of ``percent`` or more."""

    def __init__(self, percent: int):
        self._percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, 100 * (100 * bounds[-1] // percent) // percent))
        self._bounds = np.array(bounds)

    def differences(self, smaller: int, larger: int) -> int:
        """Most shingles in which two similar sets of these sizes differ."""
        return (100 - self._percent) * (smaller + larger) // (100 + self._percent)

    def __call__(self, own: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own), dtype=np.uint64)])
        band = int(np.searchsorted(self._bounds, len(own)))
        most = 100 * len(own) // self._percent
        out = []
        for b in (band, band + 1) if most > self._bounds[band] else (band,):
            largest = int(self._bounds[b])
            n = 2 + 7 * self.differences(largest, largest) // 5
            cuts = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
            ends = np.concatenate([[0], np.searchsorted(own, cuts), [len(own)]])
            signs = 1 + self.differences(len(own), min(largest, most))
            held = np.diff(ends)
            fullest = np.argsort(held, kind="stable")[n - signs :]
            signed = fullest[held[fullest] > 0]
            part = sums[ends[signed + 1]] - sums[ends[signed]]
            out.append(mix(part + mix(signed.astype(np.uint64) + np.uint64(b << 40))))
            if len(signed) < signs:  # all common parts may be empty
                out.append(mix(np.array([(b << 40) + (1 << 39)], np.uint64)))
        return np.concatenate(out)


def ngram_jaccard_join(documents: DataFrame, percent: int = 80, size: int = 5, separators: bytes = SPACES) -> DataFrame:
    """Link documents whose word ``size``-gram sets have a Jaccard similarity of ``percent`` % or more.

    Returns doc_id, n_shingles, component_id and n_links for every row of
    ``documents``; see :func:`quarry.llm.similar_sets.similar_documents` for
    nulls, empty texts and repeated rows.
    """
    found = similar_documents(documents, PartitionSigner(percent), percent, size, separators)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies in ``documents``: sets of four-word shingles with a similarity of 85 % or more."""
    return ngram_jaccard_join(read_table(spark, data_dir, "documents"), percent=85, size=4)
