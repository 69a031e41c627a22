"""Tokenisers, word counts, rankings and text writers on small built inputs."""

from __future__ import annotations

import glob
import unicodedata

from pyspark.sql import functions as F

from quarry.operators import sketches
from quarry.operators.text import (
    SPACE,
    normalized_word_counts,
    tokens,
    top_words,
    top_words_per_group,
    word_counts,
)
from quarry.plans import text
from quarry.plans.text import top_k_words_file_job, word_count_tsv_job
from quarry.sinks.text import parse_tuple_line, read_tuples, write_tuples


def lines_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def words_of(df):
    return [r.word for r in df.orderBy("line_id", "pos").collect()]


def test_whitespace_tokens_ignore_runs_and_edges(spark):
    df = lines_df(spark, [" a  b ", "c\td\r\ne\x0cf", "", "   ", None])
    assert words_of(tokens(df)) == ["a", "b", "c", "d", "e", "f"]


def test_vertical_tab_and_no_break_space_are_not_separators(spark):
    df = lines_df(spark, ["a\x0bb c d"])
    assert words_of(tokens(df)) == ["a\x0bb", "c d"]


def test_space_tokens_keep_empty_pieces(spark):
    df = lines_df(spark, [" a  b ", "", None, "x\ty\r"])
    got = [(r.line_id, r.word) for r in tokens(df, mode=SPACE).orderBy("line_id", "pos").collect()]
    assert got == [(0, ""), (0, "a"), (0, ""), (0, "b"), (0, ""), (1, ""), (3, "x\ty")]


def test_space_tokens_remove_only_one_trailing_cr(spark):
    df = lines_df(spark, ["a\r\r", "b\r\n"])
    got = [r.word for r in tokens(df, mode=SPACE).orderBy("line_id").collect()]
    assert got == ["a\r", "b\r\n"]


def test_word_counts_known_answer(spark):
    df = lines_df(spark, ["rain sun rain", "", "sun fog rain snow", "rain"])
    got = {r.word: r.cnt for r in word_counts(tokens(df, keep=())).collect()}
    assert got == {"rain": 4, "sun": 2, "fog": 1, "snow": 1}


def test_case_and_punctuation_are_kept_exactly(spark):
    df = lines_df(spark, ["Word word word, WORD"])
    got = {r.word: r.cnt for r in word_counts(tokens(df, keep=())).collect()}
    assert got == {"Word": 1, "word": 1, "word,": 1, "WORD": 1}


def test_top_words_break_ties_by_word(spark):
    df = lines_df(spark, ["b a", "c c"])
    counts = word_counts(tokens(df, keep=()))
    assert [r.word for r in top_words(counts, 1).collect()] == ["c"]
    assert [r.word for r in top_words(counts, 3).collect()] == ["c", "a", "b"]
    assert top_words(counts, 10).count() == 3


def test_top_words_per_group_handles_a_dominant_group(spark):
    rows = [("big", f"w{i % 50}") for i in range(5000)] + [("small", "x"), ("small", "y"), ("small", "y")]
    df = spark.createDataFrame(rows, "g string, word string")
    counts = word_counts(df, ["g"])
    got = top_words_per_group(counts, ["g"], 2).orderBy("g", "position").collect()
    assert [(r.g, r.position, r.word, r.cnt) for r in got] == [
        ("big", 1, "w0", 100),
        ("big", 2, "w1", 100),
        ("small", 1, "y", 2),
        ("small", 2, "x", 1),
    ]


def test_normalisation_laws(spark):
    decomposed = unicodedata.normalize("NFD", "café")
    df = spark.createDataFrame(
        [("Word",), ("WORD",), ("word,",), ('"word',), ("café",), (decomposed,), ("don't",), ("...",)],
        "word string",
    ).withColumn("cnt", F.lit(1).cast("bigint"))
    got = {r.word: r.cnt for r in normalized_word_counts(df).collect()}
    assert got == {"word": 4, "café": 2, "don't": 1}


def test_tuple_lines_round_trip_awkward_words(spark, tmp_out):
    # Words with quotes, backslashes, tabs and line breaks, made up for the test.
    words = ["", "it's", 'say "hi"', "back\\slash", "tab\there", "cr\rlf\n", "été"]
    df = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, cnt bigint")
    path = f"{tmp_out}/tuples"
    write_tuples(df, path, [F.col("cnt").desc()], single_file=True)
    back = [(r.word, r.cnt) for r in read_tuples(spark, path).collect()]
    assert back == [(w, i + 1) for i, w in reversed(list(enumerate(words)))]
    assert parse_tuple_line("('a', 3)") == ("a", 3)


def test_word_count_job_writes_sorted_tsv(spark, tmp_out):
    src = f"{tmp_out}/in.txt"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("b a\n\n  a\tc \nB\n")
    out = f"{tmp_out}/out"
    got = {(r.word, r.cnt) for r in word_count_tsv_job(spark, src, out).collect()}
    assert got == {("a", 2), ("b", 1), ("c", 1), ("B", 1)}
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["B\t1", "a\t2", "b\t1", "c\t1"]


def test_top_k_file_job_writes_one_tuple_file(spark, tmp_out):
    src = f"{tmp_out}/in.txt"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("x  y\nx\n")
    out = f"{tmp_out}/top"
    got = [(r.word, r.cnt) for r in top_k_words_file_job(spark, src, 2, out).collect()]
    assert got == [("x", 2), ("", 1)]
    assert len(glob.glob(f"{out}/part-*")) == 1


def test_heavy_hitters_stay_within_their_error_bound(spark):
    # One word takes a third of all tokens; the rest spread over many words.
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    capacity = 60
    est = {r.word: r.cnt for r in sketches.heavy_hitters(df, 5, capacity).collect()}
    exact = {r.word: r.cnt for r in df.groupBy("word").agg(F.count("*").alias("cnt")).collect()}
    bound = len(words) / (capacity + 1)
    assert "hot" in est
    for w, c in est.items():
        assert abs(exact[w] - c) <= bound


def test_heavy_hitters_of_equally_frequent_words(spark):
    df = spark.range(20000).select(F.concat(F.lit("w"), "id").alias("word"))
    assert sketches.heavy_hitters(df, 30).count() == 30


def test_approx_distinct_within_ten_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7919).cast("string").alias("w"))
    got = {r.g: r.n for r in sketches.approx_distinct_by(df, ["g"], "w", "n").collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("w").alias("n")).collect()}
    for g in range(3):
        assert abs(got[g] - exact[g]) <= 0.1 * exact[g]


def test_approx_quantiles_bracket_the_rank(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("int").alias("length"))
    q = {r.quantile: r.length for r in sketches.approx_quantiles(df, "length", [0.5, 0.9, 0.99]).collect()}
    for p, v in q.items():
        assert abs(v / 1000 - p) <= 0.01


def test_a_larger_corpus_is_read_by_more_tasks(spark, tmp_out, monkeypatch):
    rows = [(i, f"f{i % 3}", i, f"w{i % 7} w{i % 11}") for i in range(2000)]
    spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string").write.parquet(f"{tmp_out}/corpus_lines.parquet")
    expected = sorted(map(tuple, text.top_words_per_file(spark, tmp_out).collect()))
    monkeypatch.setattr(text, "TASK_BYTES", 200)
    assert text.corpus(spark, tmp_out).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, text.top_words_per_file(spark, tmp_out).collect())) == expected
