"""Whitening of embedding vectors with distributed block matrices.

Centred rows are numbered and cut into the blocks of a BlockMatrix. Its transpose
multiplied by itself gives the scatter matrix, whose size depends on the number of
dimensions alone; its eigenvectors are found on the driver. A second product of
block matrices projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.runtime import read_table, work_path

COMPONENTS = 8
#: Rows, and at most columns, of a block.
BLOCK = 1024
#: Blocks that one task of the scatter product multiplies and adds up.
BLOCKS_A_TASK = 64
#: Entries are counted in steps of 1 / SCALE, above OFFSET.
SCALE, OFFSET = 1024, 100_000


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors without null or non-finite entries as whole numbers: vec_id, x.

    Vectors of fewer entries than the table's longest lack some and are left out as well.
    """
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(SCALE * c) + OFFSET)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    longest = embeddings.agg(F.max(F.size("embedding"))).scalar()
    valid = embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") == longest) & (longest > 0))
    return valid.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("x"))


def _numbered(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Store the vectors with consecutive numbers from 0 as ``index``."""
    path = work_path(spark, "vectors")
    # A row's number holds its partition in the upper bits, its place there in the lower 33.
    vectors.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright("row", 33).alias("part")
    # One row per partition.
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored.groupBy(part).agg(F.count("*").alias("rows")).select("part", before.alias("before"))
    index = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    return stored.select("*", part).join(F.broadcast(parts), "part").select(index.alias("index"), "vec_id", "x")


def _block_matrix(rows: DataFrame, n_rows: int, n_columns: int) -> BlockMatrix:
    """A block matrix of the rows ``index, vector array<double>``."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, n_columns)
    return matrix.toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix, the rows being dealt to several tasks for each block of the result."""
    splits = -(-matrix.numRowBlocks // BLOCKS_A_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _largest_deviation_from_identity(whitened: DataFrame, k: int) -> float:
    """Largest absolute entry of the covariance of the array ``values`` minus the identity."""
    entries = [
        F.abs(F.covar_pop(F.col("values")[i], F.col("values")[j]) - float(i == j)) for i in range(k) for j in range(i, k)
    ]
    return max(whitened.agg(*entries).first())


def _squared_deviation(n: int, sums: list[int]) -> Column:
    """Sum of (n * x - S)² over all dimensions, exact; null if it exceeds 64 bits."""
    wide = "decimal(38,0)"
    difference = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    total = F.aggregate(difference, F.lit(0).cast(wide), lambda total, d: (total + d * d).cast(wide))
    return total.try_cast("long")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their main components, scaled to unit variance.

    ``embeddings`` has vec_id and embedding (an array of numbers). Each entry c
    counts as the whole number x = floor(1024 * c) + 100000. Returns for each
    vector and component: vec_id, component (from 1, by falling variance), n
    (number of vectors), deviation (n² times the squared distance from the mean,
    exact; null beyond 64 bits), whitened, explained (the component's share of
    the variance) and identity_error (how far the covariance of all whitened
    values is from the identity matrix).

    Vectors that are null, empty, shorter than others or hold null or non-finite
    entries are left out. Repeated rows count each and a null vec_id is kept.
    Components without any variance can't be scaled and have no rows; without
    vectors, or if all are the same, the result is empty.
    """
    spark = embeddings.sparkSession
    vectors = _numbered(spark, whole_vectors(embeddings))
    empty = spark.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    n, size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return empty
    sums = list(vectors.agg(*[F.sum(F.col("x")[i]) for i in range(size)]).first())
    means = F.array(*[F.lit(s / n) for s in sums])
    centred = vectors.select("index", F.zip_with("x", means, lambda x, mean: x - mean).alias("vector"))
    matrix = _block_matrix(centred, n, size)

    covariance = _scatter(matrix) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * size * np.finfo(float).eps]
    if not values.max() > 0 or not len(order):
        return empty
    scaled = directions[:, order] / np.sqrt(values[order])
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(scaled)], "index long, vector array<double>")
    product = matrix.multiply(_block_matrix(rows, size, len(order))).toIndexedRowMatrix()
    path = work_path(spark, "whitened")
    projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    projected.select("index", vector_to_array("vector").alias("values")).write.parquet(path)

    whitened = spark.read.parquet(path)
    error = _largest_deviation_from_identity(whitened, len(order))
    shares = F.array(*[F.lit(float(v)) for v in values[order] / np.trace(covariance)])
    described = vectors.select("index", "vec_id", _squared_deviation(n, sums).alias("deviation")).join(whitened, "index")
    return described.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of all ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings"))
