"""Column expressions shared by the readers and operators (all JVM-side)."""

from quarry.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_value,
    int64_value,
)
from quarry.functions.text import (
    TEXT_SEPARATORS,
    blank_line,
    hashtags,
    space_tokens,
    strip_one_trailing_cr,
    token_runs,
    whitespace_tokens,
)

__all__ = [
    "DECIMAL_PATTERN",
    "TEXT_SEPARATORS",
    "blank_line",
    "decimal_value",
    "hashtags",
    "int64_value",
    "space_tokens",
    "strip_one_trailing_cr",
    "token_runs",
    "whitespace_tokens",
]
