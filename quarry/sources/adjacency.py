"""Adjacency-list reader: ``src dst1 dst2 ...`` lines to typed rows.

Tokens are separated by runs of space, tab, CR, LF, form feed and vertical tab.
Null lines and lines without a token are skipped. A line is invalid when any
token is not a run of ASCII digits fitting a signed 64-bit integer; invalid
lines are set aside with their id and text. Repeated targets and self-loops are
kept, and a line may list only its source.

Validation uses flat patterns (a character class, a digit-run length) plus an
array cast, so parsing stays in generated code with no per-token lambda and no
pattern whose matching depth grows with the number of tokens on a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import token_runs
from quarry.runtime import with_fields_once
from quarry.sources.common import Parsed, read_text_lines

# Separators of adjacency tokens: space, tab, CR, LF, form feed, vertical tab.
ADJACENCY_SEPARATORS = " \t\r\n\f\x0b"

# A character that is neither an ASCII digit nor a separator.
_BAD_CHAR = r"[^0-9 \t\r\n\f\x0B]"
# A token with more than 19 significant digits (leading zeros do not count).
_TOO_LONG = r"(?<![^ \t\r\n\f\x0B])0*[1-9][0-9]{19}"
_INT64_MAX = 9223372036854775807


def parse_adjacency(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> Parsed:
    """Parse adjacency lines into ``line_id, src, neighbors array<bigint>``."""
    base = lines.select(F.col(id_col).alias("line_id"), F.col(text_col).alias("line"))
    line = F.col("line")
    tokens = token_runs(line, ADJACENCY_SEPARATORS)
    fits = F.array_max(tokens.cast("array<decimal(20,0)>")) <= F.lit(_INT64_MAX).cast("decimal(20,0)")
    checked = with_fields_once(
        base, {"tokens": tokens, "valid": ~line.rlike(_BAD_CHAR) & ~line.rlike(_TOO_LONG) & fits}
    ).filter(F.size("tokens") > 0)
    ids = F.col("tokens").cast("array<bigint>")
    rows = checked.filter("valid").select(
        "line_id",
        F.get(ids, 0).alias("src"),
        F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0))).alias("neighbors"),
    )
    rejected = checked.filter(~F.col("valid")).select("line_id", "line")
    flagged = checked.select(
        "line_id",
        "valid",
        F.when(F.col("valid"), F.get(ids, 0)).alias("src"),
        F.when(F.col("valid"), F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))).alias("neighbors"),
    )
    return Parsed(rows, rejected, flagged)


def read_adjacency_text(spark: SparkSession, path: str) -> Parsed:
    """Read adjacency-list text files and parse them."""
    return parse_adjacency(read_text_lines(spark, path))
