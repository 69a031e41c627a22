"""The stored word index, neighbouring words and groups of files, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from quarry.operators.inverted_index import look_up, read_index, write_index
from quarry.operators.text import collocations, neighbour_pairs, normalized_tokens
from quarry.plans import text
from quarry.runtime import ship_package

LINES = "line_id bigint, source_file string, line_no bigint, line string"


def lines(spark, texts):
    return spark.createDataFrame([(i, "f", i + 10, t) for i, t in enumerate(texts)], LINES)


def test_ascii_and_other_texts_are_normalised_alike(spark):
    """Every ASCII character stands next to a letter, once alone and once beside an accented word."""
    ship_package(spark)
    marks = "".join(map(chr, range(33, 127)))
    plain = " ".join(f"{m}{m}aB{m}c{m} {m}" for m in marks)
    got = lines(spark, [plain, f"{plain} É"]).select(normalized_tokens().alias("w")).collect()
    assert [*got[0].w, "é"] == got[1].w
    assert "$$ab$c$" in got[0].w and "ab.c" in got[0].w and "" in got[0].w


def test_index_holds_every_place_of_a_word(spark, tmp_out):
    write_index(lines(spark, ["Rain, rain -- go (rain)", None, " ", "Go", "rain", "rain"]), f"{tmp_out}/index")
    got = sorted((r.word, r.line_id, r.line_no, r.positions) for r in read_index(spark, f"{tmp_out}/index").collect())
    assert got == [("go", 0, 10, [3]), ("go", 3, 13, [0]), ("rain", 0, 10, [0, 1, 4]), ("rain", 4, 14, [0]), ("rain", 5, 15, [0])]
    found = look_up(spark, f"{tmp_out}/index", ["go", "absent"])
    assert sorted((r.word, r.line_id) for r in found.collect()) == [("go", 0), ("go", 3)]


def test_a_lookup_reads_a_small_part_of_the_files(spark, tmp_out):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(12)) for _ in range(3000)]
    write_index(lines(spark, texts), f"{tmp_out}/index")
    everything = read_index(spark, f"{tmp_out}/index").inputFiles()
    found = look_up(spark, f"{tmp_out}/index", ["w7"])
    assert sum("w7" in t.split() for t in texts) == found.count() > 0
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "shard" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "EqualTo(word,w7)" in scan or "In(word" in scan
    read = found.selectExpr("input_file_name() as f").distinct().count()
    assert read * 10 < len(everything)


def test_collocations(spark):
    texts = ["a a a", "a -- b", "B a", "alone", None, "a b " * 500]
    counts = neighbour_pairs(lines(spark, texts)).groupBy("first_word", "second_word").count().withColumnRenamed("count", "cnt")
    pairs = Counter()
    for text in texts:
        words = [w.lower() for w in (text or "").split() if w != "--"]
        pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    got = {(r.first_word, r.second_word): (r.cnt, round(r.lift, 9)) for r in collocations(counts).collect()}
    assert got == {p: (n, round(n * pairs.total() / (first[p[0]] * second[p[1]]), 9)) for p, n in pairs.items()}
