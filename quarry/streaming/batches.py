"""Results of successive batches, one folder each, that count once whatever is repeated.

A batch is written under a name that readers skip and then renamed to
``batch_id=<id>`` unless that folder exists. So a batch that is delivered again, or
redone after a stop, changes nothing, and readers never see half of one. Each folder
holds aggregated rows; readers aggregate once more over all folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.runtime import FileSystem


def add_batch(rows: DataFrame, root: str, batch_id: int | str) -> bool:
    """Store a batch's rows under ``root``; False if the batch is there already."""
    fs = FileSystem(rows.sparkSession, root)
    folder = f"{root}/batch_id={batch_id}"
    if fs.exists(folder):
        return False
    written = f"{root}/_writing-{uuid.uuid4().hex}"
    rows.write.parquet(written)
    fs.rename(written, folder)
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all batches under ``root``, in the columns of ``schema``."""
    if not any(name.startswith("batch_id=") for name in FileSystem(spark, root).list_names(root)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id string").parquet(root).drop("batch_id")
