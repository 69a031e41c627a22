"""Near-duplicate removal with MinHash signatures, bands and connected components.

A document is the set of its distinct word shingles. Its signature holds, for each
of HASHES universal hash functions, the smallest value over the set; two sets agree
in such a value with a probability equal to their Jaccard similarity. Signatures
are cut into bands, and documents that agree in a whole band share a bucket.

Buckets are worked off without comparing all their members with each other:

1. every member is compared with the bucket's first document, which joins large
   groups of copies at a cost that grows with their size;
2. only buckets whose members still lie in different components are looked at
   again. Members outside the first document's component are compared with all
   others by signature, and groups of alike ones by their full sets. Both run
   block by block, in tasks of bounded size that return groups, not pairs.

Every link is confirmed on full sets. A pair at a similarity of 85 % shares no bucket with a probability of 2e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.similar_sets import compare_sets
from quarry.llm.word_hashes import SPACES, WordHasher, mix, shingles
from quarry.runtime import cut_lineage, read_table, ship_package, work_path

BANDS, ROWS = 28, 6
HASHES = BANDS * ROWS
#: How far below the threshold an estimated similarity may lie: five standard errors.
MARGIN = 0.14
#: Members, and shingles, that one block holds on average.
BLOCK, BLOCK_SHINGLES = 512, 1_000_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:HASHES, None] | np.uint32(1), _SEEDS[HASHES:, None]
_PLACES = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
#: Shingles hashed at once, so that their values stay in a core's cache.
_AT_ONCE = 1024


def signature(own: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    keys = (own >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(keys), _AT_ONCE):
        np.minimum(low, (keys[at : at + _AT_ONCE] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def bands(low: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature; different bands never share one on purpose."""
    rows = low.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _PLACES).sum(axis=1, dtype=np.uint64) + mix(np.arange(BANDS, dtype=np.uint64)))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(SPACES)
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = np.unique(shingles(hasher.words(text), size))
            row = {"doc_id": doc_id, "n_shingles": len(own)}
            if len(own):
                low = signature(own)
                row["set_sum"] = int(own.sum(dtype=np.uint64).astype(np.int64))
                row["set_xor"] = int(np.bitwise_xor.reduce(mix(own)).astype(np.int64))
                # Sixteen bits are enough to tell whether two smallest values are the same.
                row["signature"] = low.astype(np.uint16).tobytes()
                row["bands"] = bands(low).view(np.int64)
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, _SIGNED)


_SIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_sum", pa.int64()),
        ("set_xor", pa.int64()),
        ("signature", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in a share of ``least`` or more."""
    for batch in batches:
        same = (_signatures(batch.column(2)) == _signatures(batch.column(3))).mean(axis=1)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(same >= least))


def alike_signatures(values: list[bytes], percent: int) -> np.ndarray:
    """Label signatures that may belong to linked sets, directly or by others, with the place of the first."""
    own = np.frombuffer(b"".join(values), np.uint16).reshape(-1, HASHES)
    label = np.full(len(own), -1)
    for start in range(len(own)):
        if label[start] < 0:
            label[start], front = start, [start]
            while front:
                left = np.flatnonzero(label < 0)
                near = left[(own[left] == own[front.pop()]).mean(axis=1) >= percent / 100 - MARGIN]
                label[near] = start
                front.extend(near)
    return label


def _group_blocks(batches: Iterator[pa.RecordBatch], label: Callable[[list, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compare the members of two blocks; rows arrive sorted by key and blocks.

    ``label`` gets the members' values and the sides they are on, and gives
    each the place of the first member of its group. Returns one pair (a, b) for
    each member that isn't the first, so never all pairs of a group.
    """
    key, ids, values, sides, found = None, [], [], [], []

    def close() -> None:
        if len(ids) > 1:
            found.extend((ids[first], ids[i]) for i, first in enumerate(label(values, np.array(sides))) if first != i)
        for part in (ids, values, sides):
            part.clear()

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [(), ()]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    for batch in batches:
        for band, i, j, own, doc_id, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (band, i, j) != key:
                close()
                key = (band, i, j)
            ids.append(doc_id)
            values.append(value)
            sides.append(int(own != i))
        yield flush()
    close()
    yield flush()


def _label_signatures(values: list[bytes], sides: np.ndarray, percent: int) -> np.ndarray:
    return alike_signatures(values, percent)


def _label_texts(values: list[str], sides: np.ndarray, percent: int, size: int) -> np.ndarray:
    hasher = WordHasher(SPACES)
    sets = [np.unique(shingles(hasher.words(text), size)) for text in values]
    return compare_sets(sets, sides, np.ones(len(sets), np.int64), percent)[0]


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets have a Jaccard similarity of ``percent`` or more."""
    hasher = WordHasher(SPACES)
    last, first_set = None, None
    for batch in batches:
        keep = []
        for a, first, second in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)), strict=True):
            if (a, first) != last:
                last, first_set = (a, first), np.unique(shingles(hasher.words(first), size))
            second_set = np.unique(shingles(hasher.words(second), size))
            common = len(np.intersect1d(first_set, second_set, assume_unique=True))
            keep.append(100 * common >= percent * (len(first_set) + len(second_set) - common))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) that are links, stored; checked first by signature, then by the texts' full sets."""

    def joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(values.toDF(side, f"{side}_value"), side)
        return pairs.select("a", "b", "a_value", "b_value")

    alike = joined(pairs, signatures).mapInArrow(partial(_alike, least=percent / 100 - MARGIN), "a long, b long")
    compared = joined(alike, texts).sortWithinPartitions("a")
    path = work_path(pairs.sparkSession, "links-to-first")
    compared.mapInArrow(partial(_confirm, size=size, percent=percent), "a long, b long").write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def _with_component(members: DataFrame, column: str, known: DataFrame, name: str) -> DataFrame:
    """Add the component of the ids in ``column``; ids without links are their own."""
    own = known.select(F.col("id").alias(column), F.col("component_id").alias("found"))
    return members.join(own, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")


def _blocks_of_mixed_groups(members: DataFrame) -> DataFrame:
    """Deal members to pairs of blocks: key, i, j, own (the member's block), id.

    ``members`` has key, id, component, main (the component that most or many
    members of the key are in) and size (shingles that a comparison reads).
    Members of the main component meet only the others, never each other, so a
    key with one component has no rows.
    """
    outside = F.col("component") != F.col("main")

    def blocks(which: Column, name: str) -> Column:
        share = F.greatest(F.count_if(which) / BLOCK, F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES)
        return F.ceil(share).cast("int").alias(name)

    counts = members.groupBy("key").agg(blocks(outside, "strays"), blocks(~outside, "joined")).where("strays > 0")
    place = F.when(outside, F.expr("pmod(xxhash64(id), strays)")).otherwise(F.expr("strays + pmod(xxhash64(id), joined)"))
    last = F.when(outside, F.col("strays") + F.col("joined")).otherwise(F.col("strays")) - 1
    dealt = members.join(counts, "key").withColumn("own", place.cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id"
    )


def _compared(blocks: DataFrame, values: DataFrame, label: Callable[[list, np.ndarray], np.ndarray], name: str) -> DataFrame:
    """Pairs that ``label`` finds in each pair of blocks, stored; ``values`` has id and what is compared."""
    path = work_path(blocks.sparkSession, name)
    blocks.join(values, "id").select("key", "i", "j", "own", "id", values.columns[1]).repartition("key", "i", "j").sortWithinPartitions(
        "key", "i", "j"
    ).mapInArrow(partial(_group_blocks, label=label), "a long, b long").write.parquet(path)
    return blocks.sparkSession.read.parquet(path)


def near_duplicate_groups(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents linked by word ``size``-gram sets with a Jaccard similarity of ``percent`` % or more.

    Letters A-Z count as a-z; words stand between ASCII white space. Returns for
    each row of ``documents``: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id that links reach, itself included) and kept
    (whether the document is that one).

    Null and empty texts and those without words have no shingles and no links.
    A text of fewer words than ``size`` has one shingle, all its words. Rows that
    repeat a doc_id stand for one document with several texts. A row without a
    doc_id links with nothing: its component_id is null and it is kept. Other
    columns of ``documents`` are not looked at.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = work_path(spark, "minhash-signatures")
    texts.mapInArrow(
        partial(_sign, size=size),
        "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary, bands array<long>",
    ).write.parquet(path)
    signed = spark.read.parquet(path)

    # One row per distinct set; its copies are linked to it without any comparison.
    same = ["n_shingles", "set_sum", "set_xor"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(filled.groupBy(*same).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    held = filled.withColumnRenamed("doc_id", "id").join(classes, [*same, "id"], "left_semi")
    sets = held.dropDuplicates(["id", *same])
    copies = filled.join(classes.where("copies > 1"), same).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))

    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = cut_lineage(banded.join(shared.drop("n"), "band"))

    # Only texts that share a bucket are compared, so only they are moved.
    path = work_path(spark, "texts-in-buckets")
    texts.withColumnRenamed("doc_id", "id").join(buckets.select("id").distinct(), "id", "left_semi").write.parquet(path)
    held_texts, signatures = spark.read.parquet(path), sets.select("id", "signature")
    with_first = buckets.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(with_first, signatures, held_texts, percent, size)

    # Members of a bucket that are not yet together: first by signature, then, within groups of alike ones, by set.
    known = connected_components(links)
    met = _with_component(_with_component(buckets, "id", known, "component"), "first", known, "main")
    met = _blocks_of_mixed_groups(met.select(F.col("band").alias("key"), "id", "component", "main", F.lit(0).alias("size")))
    alike = _compared(met, signatures, partial(_label_signatures, percent=percent), "alike-signatures")
    groups = connected_components(alike).withColumnRenamed("component_id", "key")
    members = _with_component(groups, "id", known, "component").join(sets.groupBy("id").agg(F.sum("n_shingles").alias("size")), "id")
    main = members.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", "count").alias("main"))
    apart = _blocks_of_mixed_groups(members.join(main, "key"))
    compared = _compared(apart, held_texts, partial(_label_texts, percent=percent, size=size), "links-between-components")
    links = links.union(compared).union(copies)
    component = connected_components(links).withColumnRenamed("id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles")
        .join(component, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among ``documents``: sets of five-word shingles with a similarity of 85 % or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85, size=5)
