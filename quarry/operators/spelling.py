"""Matching of misspelt names to a list of known ones, without comparing all pairs.

Two names are at most one insertion, deletion or replacement apart only if they
share a variant: the name itself or the name less one character. A join on variants
finds every such pair, and the edit distance confirms it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import bounded_broadcast
from quarry.runtime import ship_package


def _fold(name: str) -> str:
    return unicodedata.normalize("NFC", name).lower().strip(" ")


@F.pandas_udf(T.StringType())
def fold_names(names: pd.Series) -> pd.Series:
    """NFC form, lower case by full Unicode mapping, no spaces at either end."""
    return names.map(_fold, na_action="ignore")


def _variants(names: DataFrame) -> DataFrame:
    """Add ``variant``: each folded name and what is left of it without one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("folded")),
        lambda i: F.concat(F.substring("folded", F.lit(1), i - 1), F.substring("folded", i + 1, F.length("folded"))),
    )
    return names.select("*", F.explode(F.array_distinct(F.array_append(shorter, F.col("folded")))).alias("variant"))


def nearest_known(names: DataFrame, known: DataFrame) -> DataFrame:
    """The known name closest to each name, at most one change away: ``name, match, changes``.

    Both tables have one column. Names are compared folded (see
    :func:`fold_names`); the match is returned as it is written in ``known``, of
    several at the same distance the smallest. Names without a match, null or
    empty ones included, have no row.
    """
    ship_package(names.sparkSession)
    known = known.toDF("match").dropna().distinct().withColumn("folded", fold_names("match")).where("folded != ''")
    longest = known.agg(F.max(F.length("folded"))).scalar()
    folded = names.toDF("name").dropna().distinct().withColumn("folded", fold_names("name")).where("folded != ''")
    # Longer names can't match, and would have many long variants.
    near = _variants(folded.where(F.length("folded") <= longest + 1)).join(
        bounded_broadcast(_variants(known).withColumnRenamed("folded", "known")), "variant"
    )
    changes = F.levenshtein("folded", "known")
    best = near.where(changes <= 1).groupBy("name").agg(F.min(F.struct(changes.alias("changes"), "match")).alias("best"))
    return best.select("name", "best.match", "best.changes")
