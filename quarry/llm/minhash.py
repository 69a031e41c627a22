"""MinHash fingerprints of documents.

A fingerprint keeps, for each of HASHES universal hash functions, sixteen bits of
the smallest value over the text's five-word shingles, as four hex digits. The
share of equal places in two fingerprints estimates the Jaccard similarity of the
texts' shingle sets (standard error 0.044 at most).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.similar_sets import MARKS, set_marks, similar_documents
from quarry.llm.word_hashes import PUNCTUATION, WordHasher, mix, shingles
from quarry.operators.relational import bounded_broadcast
from quarry.runtime import cut_lineage, read_table, ship_package, work_path

HASHES, BANDS, WORDS = 128, 32, 5
#: Texts of PUNCTUATION alone.
_WORDLESS = r"\A[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z"
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))
#: Shingles hashed at once: their values for all functions fit in a core's cache.
_AT_ONCE = 512


def smallest_hashes(own: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over one or more shingles."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), _AT_ONCE):
        values = own[at : at + _AT_ONCE] * _FACTORS[:, None]
        values += _SHIFTS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


class Fingerprinter:
    """Fingerprints whole texts; letter case and punctuation between words don't count."""

    def __init__(self):
        self._hasher = WordHasher(PUNCTUATION)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's shingles and its fingerprint."""
        own = hashed = shingles(self._hasher.words(text), WORDS)
        if not len(own):  # a text without words is its own only shingle
            hashed = np.frombuffer(hashlib.sha256(text.encode("utf-8", "replace")).digest()[:8], np.uint64)
        return own, mix(smallest_hashes(hashed)).astype(">u2")


def sign_bands(own: np.ndarray) -> np.ndarray:
    """One signature per band of smallest hashes."""
    rows = mix(smallest_hashes(own)).reshape(BANDS, -1)
    return mix((rows * _FACTORS[: rows.shape[1]]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def near_duplicates(documents: DataFrame, percent: int = 80, signed: DataFrame | None = None) -> DataFrame:
    """Group documents whose five-word shingle sets have a similarity of ``percent`` % or more.

    Documents that agree in a whole band are candidates; each is verified by its
    exact similarity. At 80 % a pair is missed with a probability below 1e-7.
    For columns, nulls, repeated rows and ``signed`` see
    :func:`quarry.llm.similar_sets.similar_documents`.
    """
    return similar_documents(documents, sign_bands, percent, WORDS, PUNCTUATION, signed)


def edit(text: str, following: str) -> str:
    """Replace the last half of a text, rounded down, by as much of the following text's start."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_ROW = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)
_MARKED_ROW = f"{_ROW}, {MARKS}"
#: Signatures of the bands of a fingerprint, which has enough bits of each band.
_BAND_BYTES = 2 * HASHES // BANDS
_SIGNATURES = f"transform(sequence(0, {BANDS - 1}), band -> xxhash64(band, substring(fingerprint, {_BAND_BYTES} * band + 1, {_BAND_BYTES})))"
_PLACED = f"{_MARKED_ROW}, part long, place string, text string"
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _KINDS[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _row(
    doc_id: int | None, text: str, hashed: tuple[np.ndarray, np.ndarray], following: str, after: np.ndarray, fingerprint: Fingerprinter
) -> dict:
    edited = edit(text, following)
    _, changed = fingerprint(edited)
    words, own = hashed
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).digest(),
        "fingerprint": own.tobytes(),
        "edited_fingerprint": changed.tobytes(),
        "near_edited": float((own == changed).mean()),
        "near_next": float((own == after).mean()),
        **dict(zip(_names(MARKS), set_marks(np.unique(words)), strict=True)),
    }


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish all rows of a sorted part but its last, which needs the next part's first."""
    fingerprint, part, before, schema = Fingerprinter(), TaskContext.get().partitionId(), None, _schema(_PLACED)
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            own = fingerprint(text)
            if before is None:
                rows.append({"part": part, "place": "first", "doc_id": doc_id, "text": text})
            else:
                rows.append(_row(*before, text, own[1], fingerprint))
            before = (doc_id, text, own)
        yield pa.RecordBatch.from_pylist(rows, schema)
    if before:
        yield pa.RecordBatch.from_pylist([{"part": part, "place": "last", "doc_id": before[0], "text": before[1]}], schema)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fingerprint = Fingerprinter()
    for batch in batches:
        rows = [
            _row(doc_id, text, fingerprint(text), following, fingerprint(following)[1], fingerprint)
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        yield pa.RecordBatch.from_pylist(rows, _schema(_MARKED_ROW))


def fingerprint_documents(documents: DataFrame, signed: bool = False) -> DataFrame:
    """Fingerprint each text, and the text that results from joining it to the next document.

    The next document is the one with the next larger doc_id, the first one after
    the last; the edited text is that of :func:`edit`. Returns doc_id, n_chars
    (code points), edited_sha256, fingerprint, edited_fingerprint, and as
    near_edited and near_next how alike the fingerprint is to the edited text's
    and to the next document's. Null texts are empty, a null doc_id comes first,
    and rows that repeat a doc_id follow each other by their text's hash. With
    ``signed``, the columns that :func:`with_likeness` would hash the texts for
    again are added.

    Texts are shuffled once, into sorted parts. Only the first and last row of
    each part meet those of its neighbours.
    """
    spark = documents.sparkSession
    ship_package(spark)
    order = ["doc_id", F.xxhash64("text")]
    path = work_path(spark, "fingerprints")
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_neighbours, _PLACED)
        .write.parquet(path)
    )
    rows = spark.read.parquet(path)
    firsts, lasts = rows.where("place = 'first'"), rows.where("place = 'last'")
    # One number per part.
    by_part = Window.orderBy("part")
    following = F.coalesce(F.lead("part").over(by_part), F.min("part").over(Window.partitionBy()))
    parts = firsts.select("part").select("part", following.alias("next_part"))
    seams = (
        lasts.select("part", "doc_id", "text")
        .join(parts, "part")
        .join(firsts.select(F.col("part").alias("next_part"), F.col("text").alias("following")), "next_part")
        .select("doc_id", "text", "following")
        .mapInArrow(_finish, _MARKED_ROW)
    )
    finished = rows.where("place is null").select(_names(_MARKED_ROW)).union(cut_lineage(seams) if signed else seams)
    columns = [c.split() for c in _ROW.split(", ")]
    extra = [*_names(MARKS), F.expr(_SIGNATURES).alias("signatures")] if signed else []
    return finished.select(*[F.lower(F.hex(name)).alias(name) if kind == "binary" else name for name, kind in columns], *extra)


def with_likeness(fingerprints: DataFrame, documents: DataFrame) -> DataFrame:
    """Add to each fingerprint the near duplicates of its document, as :func:`near_duplicates` finds them.

    The columns are component_id (smallest doc_id that links reach), n_links (near
    duplicates of the document itself), like_id (the most similar earlier one) and
    similarity (the exact one of the shingle sets). Texts without words have no
    shingles and no links, but like_id leads to the first equal text, with a
    similarity of 1. Without an earlier near duplicate both are null. Rows that
    repeat a doc_id stand for one document; a null doc_id is like nothing.
    Signed fingerprints save hashing the texts again; the columns for it are left out.
    """
    signed = None
    if "signatures" in fingerprints.columns:
        extra = [*_names(MARKS), "signatures"]
        signed = fingerprints.select("doc_id", *extra)
        fingerprints = fingerprints.drop(*extra)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = documents.where("doc_id is not null").where(text.rlike(_WORDLESS))
    plain = plain.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("digest"))
    first = plain.groupBy("digest").agg(F.min("doc_id").alias("like_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    equal = plain.join(bounded_broadcast(cut_lineage(first)), "digest").where("doc_id != like_id")
    equal = equal.select("doc_id", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"), "like_id", F.lit(1.0).alias("similarity"))
    near = near_duplicates(documents, signed=signed).where("n_links > 0 and doc_id is not null").select(equal.columns)
    most_alike = F.max(F.struct("similarity", (-F.col("like_id")).alias("before"))).alias("like")
    found = near.union(equal).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.max("n_links").alias("n_links"), most_alike)
    return fingerprints.join(bounded_broadcast(cut_lineage(found)), "doc_id", "left").select(
        *fingerprints.columns,
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (-F.col("like.before")).alias("like_id"),
        F.col("like.similarity").alias("similarity"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, each with its near duplicates."""
    documents = read_table(spark, data_dir, "documents")
    return with_likeness(fingerprint_documents(documents, signed=True), documents)
