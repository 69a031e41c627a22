"""Text operators: token tables, word counts and rankings over text lines.

Counting runs as a partial aggregation in every map task followed by a final
sum after the shuffle, so a very frequent word (or a file holding a tenth of the
corpus) costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import space_tokens, whitespace_tokens
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.runtime import ship_package, with_fields_once

WHITESPACE = "whitespace"
SPACE = "space"


def tokens(
    lines: DataFrame,
    text_col: str = "line",
    keep: Sequence[str] = ("line_id",),
    mode: str = WHITESPACE,
) -> DataFrame:
    """One row per token occurrence: ``keep..., pos, word``.

    ``mode="whitespace"`` splits at runs of space, tab, LF, CR and form feed and
    never yields an empty token. ``mode="space"`` removes one trailing CR, then
    cuts at every single space and keeps empty pieces. Null lines give no rows.
    """
    if mode == WHITESPACE:
        arr = whitespace_tokens(text_col)
    elif mode == SPACE:
        arr = space_tokens(text_col)
    else:
        raise ValueError(f"unknown tokeniser mode {mode!r}")
    return lines.select(*keep, F.posexplode(arr).alias("pos", "word"))


def word_counts(tokens_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per exact token (within ``keys`` groups): ``keys..., word, cnt``."""
    return tokens_df.groupBy(*keys, "word").agg(F.count("*").alias("cnt"))


def by_count_then_word(cnt: str = "cnt", word: str = "word"):
    """Falling count, ties by the word ascending in binary order."""
    return [F.col(cnt).desc(), F.col(word).asc()]


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words; ties broken by word, ascending."""
    return top_k(counts, k, by_count_then_word())


def top_words_per_group(counts: DataFrame, groups: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent words of each group: ``groups..., position, word, cnt``."""
    ranked = top_k_per_group(counts, groups, k, by_count_then_word())
    return ranked.select(*groups, "position", "word", "cnt")


def file_vocabulary(word_counts_per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Token total and distinct words per file; files without tokens report 0."""
    stats = word_counts_per_file.groupBy("source_file").agg(
        F.sum("cnt").alias("tokens"), F.count("*").alias("distinct_words")
    )
    return files.join(stats, "source_file", "left").select(
        "source_file",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def tfidf_top_terms(word_counts_per_file: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` terms per file by ``tf * ln(F / df)``.

    ``F`` is the number of files with a token and ``df`` the number of files
    containing the word. ``F`` is a scalar subquery, so no value goes through
    the Python driver. The counts feed three branches; pass them materialised
    (for example checkpointed) so the tokens are not counted three times.
    """
    wc = word_counts_per_file
    n_files = wc.agg(F.count_distinct("source_file")).scalar()
    df_counts = wc.groupBy("word").agg(F.count("*").alias("df"))
    scored = wc.join(df_counts, "word").select(
        "source_file",
        "word",
        F.col("cnt").alias("tf"),
        "df",
        (F.col("cnt") * F.ln(n_files / F.col("df"))).alias("score"),
    )
    ranked = top_k_per_group(scored, ["source_file"], k, [F.col("score").desc(), F.col("word").asc()])
    return ranked.select("source_file", "word", "tf", "df", "score")


#: ASCII characters of the Unicode categories P*.
_ASCII_PUNCTUATION = r"""[!"#%&'()*,\-./:;?@\[\\\]_{}]"""


def _normalize_word(word: str) -> str:
    folded = unicodedata.normalize("NFC", word).lower()
    start, end = 0, len(folded)
    while start < end and unicodedata.category(folded[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(folded[end - 1]).startswith("P"):
        end -= 1
    return folded[start:end]


@F.pandas_udf(T.StringType())
def normalize_words(words: pd.Series) -> pd.Series:
    """NFC form, full lower-case mapping, outer punctuation (categories P*) removed."""
    return words.map(_normalize_word)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _normalize_word_lists(lists: pd.Series) -> pd.Series:
    return lists.map(lambda words: None if words is None else [_normalize_word(w) for w in words])


def normalized_tokens(text_col: str = "line") -> Column:
    """The whitespace tokens of a text, each as :func:`normalized_word_counts` normalises it.

    Tokens keep their places, so those that become empty stay as empty strings.
    Texts of ASCII characters alone are done by built-in functions; only the
    others pass through Python.
    """
    own = whitespace_tokens(text_col)
    plain = F.col(text_col).rlike(r"^\p{ASCII}*\z")
    simple = F.transform(own, lambda w: F.regexp_replace(F.lower(w), f"^{_ASCII_PUNCTUATION}+|{_ASCII_PUNCTUATION}+\\z", ""))
    return F.when(plain, simple).otherwise(_normalize_word_lists(F.when(~plain, own)))


def with_normalized_tokens(lines: DataFrame, keep: Sequence[str], text_col: str = "line") -> DataFrame:
    """``keep...`` and ``words``, the normalised tokens; lines without any token are left out."""
    ship_package(lines.sparkSession)
    words = with_fields_once(lines.where(F.col(text_col).isNotNull()), {"words": normalized_tokens(text_col)})
    return words.select(*keep, "words").where(F.size("words") > 0)


def neighbour_pairs(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every word with the next one of its line: ``first_word, second_word``; empty words are skipped."""
    words = F.filter("words", lambda w: w != "")
    last = F.greatest(F.size("words") - 1, F.lit(0))
    own = with_normalized_tokens(lines, [], text_col).select(words.alias("words"))
    pairs = F.arrays_zip(F.slice("words", 1, last).alias("first_word"), F.slice("words", 2, last).alias("second_word"))
    return own.select(F.inline(pairs)).toDF("first_word", "second_word")


def collocations(pair_counts: DataFrame) -> DataFrame:
    """``first_word, second_word, cnt`` with ``lift``, how far the count exceeds that of chance.

    Each word's share is summed from the pair counts, so a very common word costs
    one row per neighbour. The counts are read several times; pass them materialised.
    """
    total = pair_counts.agg(F.sum("cnt").cast("double")).scalar()
    for side in ("first", "second"):
        marginal = pair_counts.groupBy(f"{side}_word").agg(F.sum("cnt").alias(f"{side}_cnt"))
        pair_counts = pair_counts.join(marginal, f"{side}_word")
    lift = F.col("cnt") * total / (F.col("first_cnt").cast("double") * F.col("second_cnt"))
    return pair_counts.select("first_word", "second_word", "cnt", lift.alias("lift"))


def normalized_word_counts(exact_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge exact word counts, within ``keys`` groups, whose words agree after normalisation.

    Normalising runs once per distinct word, after the exact counts have been
    aggregated, so the Python step sees the vocabulary and not every occurrence.
    Words that normalise to the empty string are dropped.
    """
    ship_package(exact_counts.sparkSession)
    normalized = exact_counts.select(*keys, normalize_words("word").alias("word"), "cnt")
    return (
        normalized.filter(F.length("word") > 0)
        .groupBy(*keys, "word")
        .agg(F.sum("cnt").alias("cnt"))
    )
