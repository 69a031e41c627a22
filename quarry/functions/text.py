"""Tokenisers for text lines.

Two tokenisers exist because the word-count jobs differ on purpose:

* whitespace tokens are maximal runs of characters other than space, tab, LF, CR
  and form feed. Vertical tab and no-break space are ordinary characters, which is
  why the pattern spells out its class instead of using ``\\s``;
* space tokens cut a line at every single space and keep the empty pieces, so
  ``" a  b "`` gives ``'', 'a', '', 'b', ''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
TEXT_SEPARATORS = " \t\n\r\f"


def token_runs(col: Column | str, separators: str) -> Column:
    """Array of the maximal runs of characters not in ``separators``.

    Null input gives null, which ``explode`` turns into no rows.
    """
    escaped = "".join(_regex_escape(c) for c in separators)
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(f"[^{escaped}]+"), 0)


def whitespace_tokens(col: Column | str) -> Column:
    """Tokens split at runs of space, tab, LF, CR and form feed; never empty."""
    return token_runs(col, TEXT_SEPARATORS)


def strip_one_trailing_cr(col: Column | str) -> Column:
    """Drop one CR at the very end of a line (the rest of a CRLF ending)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit("\\r\\z"), F.lit(""))


def space_tokens(col: Column | str) -> Column:
    """Pieces of a line cut at every single space, empty pieces kept.

    One trailing CR is removed first. An empty line gives one empty token and a
    null line gives null (no tokens).
    """
    return F.split(strip_one_trailing_cr(col), " ", -1)


def blank_line(col: Column | str) -> Column:
    """True for a non-null line made only of whitespace separators (or empty)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.size(whitespace_tokens(c)) == 0)


def hashtags(tokens: Column) -> Column:
    """The tokens that start with ``#`` and have at least one more character."""
    return F.filter(tokens, lambda t: t.startswith("#") & (F.length(t) > 1))


def _regex_escape(ch: str) -> str:
    named = {" ": " ", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\f": "\\f", "\x0b": "\\x0B"}
    if ch in named:
        return named[ch]
    if ch in "\\^]-[":
        return "\\" + ch
    return ch
