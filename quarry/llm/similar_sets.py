"""Similarity join of documents seen as sets of word shingles.

Signatures say which documents may be similar; this module does the rest. The
documents under one signature are chained to the first of them, never paired
with each other, and the chains' components are groups outside which no link can
exist. Inside a group, the distinct sets are compared block by block with matrix
products, and a block comparison returns one row per set, not one per pair. So a
group of any size is spread over tasks of bounded size, no link is lost, and
exact copies are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import one_by_one
from quarry.llm.components import connected_components
from quarry.llm.word_hashes import WordHasher, mix, shingles
from quarry.operators.relational import bounded_broadcast
from quarry.runtime import cut_lineage, ship_package, work_path

#: Distinct sets, and shingles, that one block of a group holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1_000_000

#: What :func:`set_marks` returns.
MARKS = "n_shingles long, set_sum long, set_xor long"

Signer = Callable[[np.ndarray], np.ndarray]


def shingle_set(hasher: WordHasher, text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingles(hasher.words(text), size))


def set_marks(own: np.ndarray) -> tuple[int, int, int]:
    """Size, sum and combined hash of a shingle set; sets that agree in all three count as equal."""
    total, combined = np.array([np.add.reduce(own), np.bitwise_xor.reduce(mix(own))], np.uint64).view(np.int64).tolist()
    return len(own), total, combined


def _sign(batches: Iterator[pa.RecordBatch], separators: bytes, size: int, signer: Signer) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(separators)
    for batch in batches:
        marks, signs = [], []
        for text in one_by_one(batch.column(1)):
            own = shingle_set(hasher, text, size)
            marks.append(set_marks(own))
            signs.append(signer(own) if len(own) else own)
        ends = np.cumsum([0, *map(len, signs)], dtype=np.int32)
        flat = np.concatenate([*signs, np.empty(0, np.uint64)]).view(np.int64)
        columns = np.array(marks, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(column) for column in columns], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "signatures"],
        )


def similarities(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Jaccard similarity of every two sets; 0 where it is below ``percent`` %.

    ``side`` is 0 or 1; if both occur, only sets of different sides are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], (np.cumsum(count > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((n, n), np.float32)
    columns = 4096
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        a, b = np.searchsorted(code, [low, low + columns])
        has = np.zeros((n, min(columns, int(code[-1]) + 1 - low)), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    np.fill_diagonal(linked, False)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    return np.where(linked, common / np.maximum(union, 1), 0)


def label_groups(linked: np.ndarray) -> np.ndarray:
    """The component of each place in a matrix of links, as the place of its first member."""
    n = len(linked)
    label = np.full(n, -1)
    for start in range(n):
        if label[start] < 0:
            label[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
                label[front] = start
    return label


def compare_sets(sets: list[np.ndarray], side: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Link sets whose Jaccard similarity is ``percent`` or more.

    Returns each set's component within this comparison (the position of its
    first member) and the summed ``weight`` of the sets linked to it. For
    ``side`` see :func:`similarities`.
    """
    linked = similarities(sets, side, percent) > 0
    return label_groups(linked), linked @ weight


_LINKS = pa.schema(
    [("doc_id", pa.int64()), ("near_id", pa.int64()), ("degree", pa.int64()), ("like_id", pa.int64()), ("similarity", pa.float64())]
)


def _compare(batches: Iterator[pa.RecordBatch], separators: bytes, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare runs of rows with one key; rows arrive sorted by group and block pair."""
    hasher = WordHasher(separators)
    key, ids, sets, sides, weights = None, [], [], [], []
    found: list[tuple[int, int, int, int | None, float]] = []

    def close() -> None:
        if len(ids) > 1:
            alike, own = similarities(sets, np.array(sides), percent), np.array(ids)
            label, degree = label_groups(alike > 0), (alike > 0) @ np.array(weights)
            earlier = np.where(own[None, :] < own[:, None], alike, 0)
            best = earlier.max(axis=1)
            for i in np.flatnonzero(degree):
                like = int(own[earlier[i] == best[i]].min()) if best[i] else None
                found.append((ids[i], ids[label[i]], int(degree[i]), like, float(best[i])))
        for part in (ids, sets, sides, weights):
            part.clear()

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 5
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _LINKS, strict=True)], schema=_LINKS)

    for batch in batches:
        for group, i, j, block, doc_id, weight, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (group, i, j) != key:
                close()
                key = (group, i, j)
            ids.append(doc_id)
            sets.append(shingle_set(hasher, text, size))
            sides.append(int(block != i))
            weights.append(weight)
        yield flush()
    close()
    yield flush()


def similar_documents(
    documents: DataFrame, signer: Signer, percent: int, size: int, separators: bytes, signed: DataFrame | None = None
) -> DataFrame:
    """Group documents by links between similar shingle sets.

    ``signer`` maps a sorted array of distinct shingle hashes to signatures; two
    sets that share none are taken as not similar. Returns one row per row of
    ``documents``: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id that links reach, itself included), n_links (other documents linked
    to it directly, copies included), like_id (of the linked documents with a
    smaller doc_id the most similar one, the first of several) and similarity
    (that document's; both are null if there is none).

    Null and empty texts have no shingles and no links. Rows that repeat a
    doc_id stand for one document with several texts. A null doc_id links with
    nothing and has a null component_id.

    ``signed`` has doc_id, the columns MARKS and the array signatures for every row of
    ``documents``, if the caller has hashed the texts already; otherwise it is made here.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if signed is None:
        path = work_path(spark, "shingle-sets")
        sign = partial(_sign, separators=separators, size=size, signer=signer)
        texts.mapInArrow(sign, f"doc_id long, {MARKS}, signatures array<long>").write.parquet(path)
        signed = spark.read.parquet(path)

    # One document stands for each distinct set; only its signatures are looked at.
    same = ["n_shingles", "set_sum", "set_xor"]
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(sets.groupBy(*same).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    copies = cut_lineage(sets.select("doc_id", *same).join(classes.where("copies > 1"), same).where("doc_id != id").select("doc_id", "id", *same))
    standing = sets.join(bounded_broadcast(copies.drop("id")), ["doc_id", *same], "left_anti")
    signature = standing.select(F.col("doc_id").alias("id"), F.explode("signatures").alias("signature"))
    # Signatures are most of what is moved, so they are moved once.
    first = F.min("id").over(Window.partitionBy("signature"))
    chains = signature.select("id", first.alias("first_id")).where("id != first_id").distinct()
    groups = connected_components(chains).withColumnRenamed("component_id", "group_id")

    members = cut_lineage(classes.join(groups, "id"))
    grouped = texts.join(bounded_broadcast(members.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi")
    blocks = members.groupBy("group_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = blocks.where("n > 1").select(
        "group_id", F.expr(f"1 + cast(greatest(n / {BLOCK_SETS}, total / {BLOCK_SHINGLES}) as int)").alias("blocks")
    )
    block = F.expr("cast(pmod(xxhash64(id), blocks) as int)")
    compared = (
        members.join(blocks, "group_id")
        .select("group_id", F.col("id").alias("doc_id"), "copies", "blocks", block.alias("block"))
        .join(grouped, "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("group_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "copies", "text")
        .repartition("group_id", "i", "j")
        .sortWithinPartitions("group_id", "i", "j")
        .mapInArrow(partial(_compare, separators=separators, size=size, percent=percent), "doc_id long, near_id long, degree long, like_id long, similarity double")
    )
    path = work_path(spark, "set-links")
    compared.write.parquet(path)
    links = spark.read.parquet(path)

    component = connected_components(links.select("doc_id", "near_id").union(copies.select("doc_id", "id")))
    most_alike = F.max(F.when(F.col("like_id").isNotNull(), F.struct("similarity", (-F.col("like_id")).alias("before"))))
    degrees = links.groupBy(F.col("doc_id").alias("id")).agg(F.sum("degree").alias("degree"), most_alike.alias("like"))
    counted = classes.join(degrees, "id", "left").where("copies > 1 or degree is not null")
    n_links = F.coalesce("degree", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    copied, first = F.col("doc_id") != F.col("id"), F.col("doc_id") == F.col("id")
    return (
        signed.drop("signatures")
        .join(counted, same, "left")
        .withColumn("like_id", F.when(copied, F.col("id")).when(first, -F.col("like.before")))
        .withColumn("similarity", F.when(copied, 1.0).when(first, F.col("like.similarity")))
        .drop("id")
        .join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), n_links.alias("n_links"), "like_id", "similarity")
    )
