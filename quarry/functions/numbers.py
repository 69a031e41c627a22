"""Strict checks for numbers written as text.

Casting is lenient about forms the readers must reject (``+5``, ``1.``, ``0x1``,
surrounding spaces), so every cast is guarded by a pattern that fixes the
accepted syntax first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A node id: ASCII digits only; leading zeros allowed; must fit a signed 64-bit integer.
INT64_PATTERN = r"^[0-9]+$"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int64_value(c: Column | str) -> Column:
    """The token as a bigint, or null unless it is a run of digits that fits."""
    c = _col(c)
    return F.when(c.rlike(INT64_PATTERN), c.try_cast("bigint"))


def decimal_value(c: Column | str) -> Column:
    """The token as the nearest double, or null unless it is a finite decimal."""
    c = _col(c)
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
