"""LIBSVM reader: ``label idx:value ...`` lines to dense feature arrays.

Tokens are separated by runs of space, tab and CR. Lines without a token and
``#`` comment lines are skipped. A line is valid when its label is a decimal
number and every further token is ``index:value`` with a positive index, indices
strictly ascending and a finite decimal value. File indices are 1-based; the
dense array is 0-based, with 0 where an index is absent.

Well-formed ``index:value`` tokens are pulled out with one flat pattern and
counted against the line's tokens; indices and values are then checked with
native array functions, so no per-token lambda runs and no pattern's matching
depth grows with the number of tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_value
from quarry.functions.text import token_runs
from quarry.runtime import with_fields_once

# Separators of LIBSVM tokens: space, tab, CR.
SVM_SEPARATORS = " \t\r"

_DEC = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# One whole index:value token; 18 digits always fit a 64-bit index.
_PAIR = rf"(?<![^ \t\r])0*([0-9]{{1,18}}):({_DEC})(?![^ \t\r])"


class ParsedPoints(NamedTuple):
    rows: DataFrame
    rejected: DataFrame
    dimension: int


def _classify(lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    base = lines.select(F.col(id_col).alias("line_id"), F.col(text_col).alias("line"))
    line = F.col("line")
    staged = with_fields_once(base, {"t": token_runs(line, SVM_SEPARATORS)}).filter(
        (F.size("t") > 0) & ~F.get("t", 0).startswith("#")
    )
    parts = with_fields_once(
        staged.select("line_id", "line", "t"),
        {
            "n_tokens": F.size("t"),
            "label": decimal_value(F.get("t", 0)),
            "idx": F.regexp_extract_all(line, F.lit(_PAIR), 1).cast("array<bigint>"),
            "val": F.regexp_extract_all(line, F.lit(_PAIR), 2).cast("array<double>"),
        },
    ).drop("t")
    inf = float("inf")
    valid = (
        (F.size("idx") == F.col("n_tokens") - 1)
        & F.col("label").isNotNull()
        & F.coalesce(F.array_min("idx") > 0, F.lit(True))
        & (F.sort_array("idx") == F.col("idx"))
        & (F.size(F.array_distinct("idx")) == F.size("idx"))
        & ~F.array_contains("val", inf)
        & ~F.array_contains("val", -inf)
    )
    return parts.withColumn("valid", valid)


def parse_libsvm(
    lines: DataFrame,
    num_features: int | None = None,
    id_col: str = "line_id",
    text_col: str = "line",
) -> ParsedPoints:
    """Parse LIBSVM lines into ``line_id, label, features array<double>``.

    The dimension is ``num_features`` when given (lines with a larger index are
    then rejected), else the largest index on any valid line, which costs one
    small aggregate.
    """
    classified = _classify(lines, id_col, text_col)
    if num_features is None:
        top = classified.filter("valid").agg(F.max(F.array_max("idx"))).first()[0]
        dimension = int(top or 0)
        within = F.lit(True)
    else:
        dimension = int(num_features)
        within = F.coalesce(F.array_max("idx"), F.lit(0)) <= dimension
    keep = F.col("valid") & within
    if dimension > 0:
        zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
        before = lambda i: F.coalesce(F.get("idx", i - 1), F.lit(0))
        filled = F.transform("idx", lambda x, i: F.concat(zeros(x - before(i) - 1), F.array(F.get("val", i))))
        rest = zeros(F.lit(dimension) - F.coalesce(F.array_max("idx"), F.lit(0)))
        dense = F.flatten(F.concat(filled, F.array(rest)))
    else:
        dense = F.array().cast("array<double>")
    rows = classified.filter(keep).select("line_id", "label", dense.alias("features"))
    rejected = classified.filter(~keep).select("line_id", "line")
    return ParsedPoints(rows, rejected, dimension)
