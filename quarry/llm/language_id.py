"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams (one to four letters)
that both hold, whatever their counts: the blended-spectrum presence kernel. The
Nystrom method describes a text by its kernel values with a few landmark texts,
and ridge regression on these learns one language against the rest. Kernel and
regression are linear in the n-grams, so landmarks and coefficients multiply out
to one weight matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.runtime import read_table, ship_package

#: Hashed n-gram space; n-gram lengths.
FEATURES, LONGEST = 1 << 14, 4
#: Texts per language that are learned from, and how many of them are landmarks.
SAMPLE, LANDMARKS = 400, 60
RIDGE = 1e-3
UNKNOWN = "und"
#: Sharpness of the logistic scale that turns regression values to shares.
SCALE = 6.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of every letter; 0 for all other characters."""
    codes = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            codes[ord(c)] = ord(c.lower()[0])
    return codes


def presence(text: str | None, out: np.ndarray) -> bool:
    """Mark the n-grams of a whole text in ``out``; false if it has no letter."""
    if not text:
        return False
    letters, found = _letters(), False
    for at in range(0, len(text), 1 << 20):
        part = text[max(0, at - LONGEST) : at + (1 << 20)]
        codes = letters[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]  # one gap between words
        found |= bool(codes.any())
        total = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            total = total[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[mixed >> np.uint32(32 - 14)] = 1
    return found


def fit(rows: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Languages and the n-gram weights for each, learned from presence rows."""
    languages = sorted(set(labels))
    unit = rows / np.sqrt(rows.sum(axis=1, keepdims=True))
    marks = np.concatenate([np.flatnonzero(labels == x)[:LANDMARKS] for x in languages])
    landmarks = unit[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    described = (unit @ landmarks.T) @ whiten
    described = np.hstack([described, np.ones((len(rows), 1))])
    target = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    balance = (1 / (labels[:, None] == np.array(languages)).sum(axis=0))[np.searchsorted(languages, labels)][:, None]
    normal = described.T @ (balance * described) + RIDGE * np.eye(described.shape[1])
    coefficients = np.linalg.solve(normal, described.T @ (balance * target))
    weights = landmarks.T @ (whiten @ coefficients[:-1])
    return languages, np.vstack([weights, coefficients[-1:]]).astype(np.float32)


def score(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of the languages (columns) for a batch of presence rows."""
    values = (rows @ weights[:-1]) / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)) + weights[-1]
    odds = np.exp(SCALE * (values - values.max(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def _packed(texts: pa.Array) -> pa.Array:
    rows = np.zeros((len(texts), FEATURES), np.uint8)
    found = [presence(t, row) for t, row in zip(texts.to_pylist(), rows, strict=True)]
    return pa.array([np.packbits(row).tobytes() if f else None for f, row in zip(found, rows, strict=True)], pa.binary())


def _drawn(labelled: DataFrame) -> DataFrame:
    """Draw SAMPLE different rows of each language, or all if there are fewer: lang and text."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    # Twice as many as needed pass, as the count is an estimate and the draw varies.
    parts = rows.groupBy("lang").agg((2.0 * SAMPLE / F.approx_count_distinct("hash")).alias("part"))
    draw = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    passed = rows.join(F.broadcast(parts), "lang").where(draw < F.col("part")).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return passed.withColumn("place", place).where(F.col("place") <= SAMPLE).select("lang", "text")


def language_model(labelled: DataFrame) -> Column:
    """Learn from ``labelled`` (doc_id, text, lang) and return a column expression over ``text``.

    It gives a struct of lang_pred and score: the most likely language and its
    share from 0 to 1, or ``und`` and 0 for a text that is null or has no letter,
    and for every text if nothing was learned. At most SAMPLE texts of each
    language are drawn by a hash of doc_id and text, whatever ids are null or
    repeated; only their packed n-gram bits reach the driver.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    drawn = _drawn(labelled).select("lang", F.arrow_udf(_packed, "binary")("text").alias("bits"))
    rows = [r for r in drawn.collect() if r["bits"]]
    model = None
    if rows:
        rows.sort(key=lambda r: (r["lang"], r["bits"]))
        bits = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
        model = fit(bits.astype(np.float32), np.array([r["lang"] for r in rows]))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            names, shares = [], []
            for low in range(0, len(part), 256):
                own = part[low : low + 256].to_pylist()
                rows = np.zeros((len(own), FEATURES), np.float32)
                known = np.array([presence(t, row) for t, row in zip(own, rows, strict=True)], bool)
                if shared.value is None:
                    known[:] = False
                else:
                    languages, weights = shared.value
                    found = score(rows, weights)
                    best = found.argmax(axis=1)
                names += [languages[best[i]] if k else UNKNOWN for i, k in enumerate(known)]
                shares += [float(found[i, best[i]]) if k else 0.0 for i, k in enumerate(known)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(F.col("text").cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that is never learned from."""
    share = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4
    return F.coalesce(share == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents`` by a model that knows three quarters of their labels."""
    documents = read_table(spark, data_dir, "documents")
    predict = language_model(documents.where(~held_out() & F.col("doc_id").isNotNull()))
    return documents.select("doc_id", held_out().alias("held_out"), predict.alias("p")).select("doc_id", "held_out", "p.*")
