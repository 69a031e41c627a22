"""Jobs over the text corpus (``corpus_lines``: line_id, source_file, line_no, line).

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs with a text deliverable (the TSV word count, the top-k tuple
file) also have an entry point taking explicit input and output paths.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import blank_line, whitespace_tokens
from quarry.operators import sketches
from quarry.operators.inverted_index import read_index, write_index
from quarry.operators.text import top_words as rank_words
from quarry.operators.text import (
    SPACE,
    by_count_then_word,
    collocations,
    file_vocabulary,
    neighbour_pairs,
    normalized_word_counts as normalize_counts,
    tfidf_top_terms,
    tokens,
    top_words_per_group,
    word_counts,
)
from quarry.runtime import FileSystem, cut_lineage, ensure_parallelism, output_path, read_table, table_path, work_path
from quarry.sinks.text import read_key_values, read_tuples, write_key_values, write_tuples
from quarry.sources.common import read_text_lines

TOP_K = 30


#: Stored bytes of lines that one task reads at most, on average.
TASK_BYTES = 16 << 20


def corpus_tasks(spark: SparkSession, data_dir: str) -> int:
    """How many tasks the corpus takes at TASK_BYTES each."""
    path = table_path(data_dir, "corpus_lines")
    return -(-FileSystem(spark, path).size(path) // TASK_BYTES)


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines, spread over the cluster's cores when the file is not split.

    A task that counts words holds the vocabulary of its lines, so a larger corpus
    is spread over more tasks, not over larger ones.
    """
    lines = ensure_parallelism(read_table(spark, data_dir, "corpus_lines"))
    tasks = corpus_tasks(spark, data_dir)
    return lines.repartition(tasks, "line_id") if lines.rdd.getNumPartitions() < tasks else lines


# --- token tables -----------------------------------------------------------------

def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token occurrence: ``line_id, pos, word``."""
    return tokens(corpus(spark, data_dir))


CORPUS_TOKENS_SQL = r"""
SELECT line_id, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines)
"""


def corpus_tokens_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space piece, empty pieces kept: ``line_id, pos, word``."""
    return tokens(corpus(spark, data_dir), mode=SPACE)


CORPUS_TOKENS_SPACE_SQL = r"""
SELECT line_id, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ' ') AS w
      FROM corpus_lines WHERE line IS NOT NULL)
"""


# --- whole-corpus counts ----------------------------------------------------------

def count_words(lines: DataFrame) -> DataFrame:
    """Whitespace-token counts of a table of lines: ``word, cnt``."""
    return word_counts(tokens(lines, keep=()))


def word_count_tsv_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the whitespace tokens of text files and write ``word<TAB>count`` lines.

    Lines are sorted by word in binary order and carry no header. Returns the
    counts read back from the written files.
    """
    counts = count_words(ensure_parallelism(read_text_lines(spark, input_path)))
    write_key_values(counts, "word", "cnt", output_path)
    return read_key_values(spark, output_path).select(F.col("key").alias("word"), F.col("value").alias("cnt"))


def word_count_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts of the corpus, written as sorted TSV and read back."""
    out = work_path(spark, "word-count-tsv")
    write_key_values(count_words(corpus(spark, data_dir)), "word", "cnt", out)
    return read_key_values(spark, out).select(F.col("key").alias("word"), F.col("value").alias("cnt"))


WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent whitespace tokens of the corpus; ties by word ascending."""
    return rank_words(count_words(corpus(spark, data_dir)), TOP_K)


TOP_WORDS_SQL = WORD_COUNT_SQL.strip() + "\nORDER BY cnt DESC, word LIMIT 30"


def word_counts_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of single-space pieces (empty pieces included): ``word, cnt``."""
    return word_counts(tokens(corpus(spark, data_dir), keep=(), mode=SPACE))


WORD_COUNTS_SPACE_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(string_split(regexp_replace(line, '\r$', ''), ' ')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word
"""


def top_k_words_space_job(spark: SparkSession, input_path: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent single-space pieces of text files."""
    lines = ensure_parallelism(read_text_lines(spark, input_path))
    return rank_words(word_counts(tokens(lines, keep=(), mode=SPACE)), k)


def top_k_words_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent single-space pieces; ties by word ascending."""
    return rank_words(word_counts_space(spark, data_dir), TOP_K)


TOP_K_WORDS_SPACE_SQL = WORD_COUNTS_SPACE_SQL.strip() + "\nORDER BY cnt DESC, word LIMIT 30"


def top_k_words_file_job(spark: SparkSession, input_path: str, k: int, output_path: str) -> DataFrame:
    """Write the top-``k`` single-space word counts of text files as one tuple file.

    The file holds ``('word', count)`` lines, highest count first. Returns the
    rows parsed back from the file.
    """
    top = top_k_words_space_job(spark, input_path, k)
    write_tuples(top, output_path, by_count_then_word(), single_file=True)
    return read_tuples(spark, output_path)


def top_k_words_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus top-30 single-space words written as a tuple file and read back."""
    out = work_path(spark, "top-k-words")
    top = top_k_words_space(spark, data_dir)
    write_tuples(top, out, by_count_then_word(), single_file=True)
    return read_tuples(spark, out)


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words folded to NFC, lower case and stripped of outer punctuation."""
    return normalize_counts(count_words(corpus(spark, data_dir)))


NORMALIZED_WORD_COUNTS_SQL = f"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM (
  SELECT regexp_replace(lower(nfc_normalize(word)), '^\\pP+|\\pP+$', '', 'g') AS word, cnt FROM ({WORD_COUNT_SQL}))
WHERE length(word) > 0 GROUP BY word
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index of the corpus, stored by word: ``word, line_id, source_file, line_no, positions``.

    :func:`quarry.operators.inverted_index.look_up` reads single words from it.
    """
    path = output_path(spark, "inverted-index")
    write_index(corpus(spark, data_dir), path)
    return read_index(spark, path)


NORMALIZED_TOKENS_CTE = r"""
words AS (SELECT line_id, source_file, line_no, CAST(unnest(range(len(w))) AS INTEGER) AS pos,
                 regexp_replace(lower(nfc_normalize(unnest(w))), '^\pP+|\pP+$', '', 'g') AS word
          FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines))
"""

INVERTED_INDEX_SQL = f"""
WITH {NORMALIZED_TOKENS_CTE.strip()}
SELECT word, line_id, source_file, line_no, list(pos ORDER BY pos) AS positions
FROM words WHERE length(word) > 0 GROUP BY word, line_id, source_file, line_no
"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring words: ``first_word, second_word, cnt, lift``."""
    counts = neighbour_pairs(corpus(spark, data_dir)).groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))
    return collocations(cut_lineage(counts))


WORD_COLLOCATIONS_SQL = f"""
WITH {NORMALIZED_TOKENS_CTE.strip()},
follow AS (SELECT word AS first_word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS second_word
           FROM words WHERE length(word) > 0),
c AS (SELECT first_word, second_word, count(*) AS cnt FROM follow WHERE second_word IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(cnt) OVER () AS t, sum(cnt) OVER (PARTITION BY first_word) AS l,
             sum(cnt) OVER (PARTITION BY second_word) AS r FROM c)
SELECT first_word, second_word, CAST(cnt AS BIGINT) AS cnt, CAST(cnt AS DOUBLE) * t / (CAST(l AS DOUBLE) * r) AS lift FROM s
"""


# --- per-file profiles ------------------------------------------------------------

def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts per file: ``source_file, word, cnt``."""
    return word_counts(tokens(corpus(spark, data_dir), keep=("source_file",)), ["source_file"])


WORD_COUNTS_PER_FILE_SQL = r"""
SELECT source_file, word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT source_file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY source_file, word
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of every file: ``source_file, position, word, cnt``."""
    return top_words_per_group(word_counts_per_file(spark, data_dir), ["source_file"], 10)


TOP_WORDS_PER_FILE_SQL = f"""
SELECT source_file, CAST(position AS INTEGER) AS position, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY cnt DESC, word) AS position
  FROM ({WORD_COUNTS_PER_FILE_SQL})) WHERE position <= 10
"""


def distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token total and vocabulary size of every file: ``source_file, tokens, distinct_words``."""
    files = read_table(spark, data_dir, "corpus_lines").select("source_file").distinct()
    return file_vocabulary(word_counts_per_file(spark, data_dir), files)


DISTINCT_WORDS_PER_FILE_SQL = f"""
SELECT f.source_file, CAST(coalesce(sum(w.cnt), 0) AS BIGINT) AS tokens,
       CAST(count(w.word) AS BIGINT) AS distinct_words
FROM (SELECT DISTINCT source_file FROM corpus_lines) f
LEFT JOIN ({WORD_COUNTS_PER_FILE_SQL}) w USING (source_file)
GROUP BY f.source_file
"""


def tfidf_top_terms_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five terms of each file with the highest ``tf * ln(F / df)``.

    The per-file counts are checkpointed once and read by the term, document
    frequency and file-count branches.
    """
    return tfidf_top_terms(cut_lineage(word_counts_per_file(spark, data_dir)), 5)


TFIDF_TOP_TERMS_PER_FILE_SQL = f"""
WITH wc AS ({WORD_COUNTS_PER_FILE_SQL}),
nf AS (SELECT count(DISTINCT source_file) AS n FROM wc),
df AS (SELECT word, count(*) AS df FROM wc GROUP BY word),
s AS (SELECT source_file, word, cnt AS tf, CAST(df AS BIGINT) AS df, cnt * ln(n / df) AS score
      FROM wc JOIN df USING (word), nf)
SELECT source_file, word, tf, df, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS rn FROM s)
WHERE rn <= 5
"""


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line profile: lines, null and blank lines, tokens, longest line."""
    lines = corpus(spark, data_dir)
    return lines.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(blank_line("line")).alias("blank_lines"),
        F.coalesce(F.sum(F.size(whitespace_tokens("line"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.max(F.length("line")), F.lit(0)).cast("int").alias("longest_line"),
    )


FILE_LINE_STATS_SQL = r"""
SELECT source_file,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_lines,
  CAST(count(*) FILTER (WHERE line IS NOT NULL AND len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS BIGINT) AS blank_lines,
  CAST(coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0) AS BIGINT) AS tokens,
  CAST(coalesce(max(length(line)), 0) AS INTEGER) AS longest_line
FROM corpus_lines GROUP BY source_file
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank line texts found on two or more rows: ``line, occurrences, files``."""
    lines = corpus(spark, data_dir)
    content = lines.filter(F.col("line").isNotNull() & ~blank_line("line"))
    return (
        content.groupBy("line")
        .agg(F.count("*").alias("occurrences"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


REPEATED_LINES_SQL = r"""
SELECT line, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM corpus_lines
WHERE line IS NOT NULL AND len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0
GROUP BY line HAVING count(*) >= 2
"""


# --- estimates --------------------------------------------------------------------

def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size per file in fixed memory per file."""
    toks = tokens(corpus(spark, data_dir), keep=("source_file",))
    return sketches.approx_distinct_by(toks, ["source_file"], "word", "distinct_words")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 30 most frequent whitespace tokens, from one bounded-memory pass."""
    return sketches.heavy_hitters(tokens(corpus(spark, data_dir), keep=()), TOP_K)
