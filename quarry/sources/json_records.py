"""JSON record files: one object per line, or a JSON array spread over lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read JSON records; pass ``schema`` to skip the inference pass over the files.

    ``multi_line`` reads files that hold one (possibly pretty-printed) JSON
    document each, such as a top-level array of objects; each file is then read
    by one task, so keep such files small and many.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
