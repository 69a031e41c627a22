"""Licence scanning with a positional index of rare words, in DataFrame operations only.

The index lists the words of known licence notices with their positions. Each
document is reduced to its licence words and their positions. A notice is looked
up by the words of its mandatory key phrase that fewest documents hold, its words
of highest inverse document frequency. Where these stand at the same distances as
in the notice, it is a candidate, and it counts as found if the whole key phrase
stands there, common words included. Rare words weigh more in its score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import read_table, work_path

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices by label: the text, and the phrase in it that must be complete.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "either version 2 of the license"),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "either version 3 of the license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("cddl", "subject to the terms of the common development and distribution license", "common development and distribution license"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    ("artistic-2.0", "released under the artistic license 2 0", "artistic license 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages arising from the use of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd 4 0"),
]
#: Words too common in ordinary text to be indexed; no key phrase starts with one.
COMMON = {
    "a", "all", "and", "any", "are", "as", "be", "event", "extent", "following", "for", "from", "has", "in", "into", "is", "law", "made", "no", "of",
    "or", "possible", "that", "the", "this", "to", "under", "use", "will", "with", "without", "work",
}
#: Words by which a notice is looked up, the rarest of its key phrase.
LOOKED_UP = 3
#: Score of a licence that only its name shows.
NAMED = 0.5

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _index_rows() -> list[tuple[int, str, str, int, bool, str | None]]:
    """Notice number, label, word, position in the notice, whether the key phrase has it, and the phrase's rest at its start."""
    rows = []
    for number, (label, text, phrase) in enumerate(NOTICES):
        words, key = text.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows += [
            (number, label, w, i, start <= i < start + len(key), " ".join(key[1:]) if i == start else None)
            for i, w in enumerate(words)
            if w not in COMMON
        ]
    return rows


def license_words(documents: DataFrame) -> DataFrame:
    """Reduce documents to row_id, doc_id, n_words and hits: licence words with their positions, in order.

    A hit that may start a phrase also has the words after it, as many as the longest phrase needs.
    """
    phrases = [*PHRASES, *(phrase for _, _, phrase in NOTICES)]
    starts, longest = sorted({p.split()[0] for p in phrases}), max(len(p.split()) for p in phrases)
    vocabulary = sorted({row[2] for row in _index_rows()}.union(starts))
    words = F.regexp_extract_all(F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))

    def hit(word: Column, i: Column) -> Column:
        after = F.when(word.isin(starts), F.array_join(F.slice("words", i + 2, longest - 1), " "))
        return F.when(word.isin(vocabulary), F.struct(i.cast("long").alias("at"), word.alias("word"), after.alias("after")))

    return documents.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(F.transform("words", hit), lambda p: p.isNotNull()).alias("hits"),
    )


def _continues(after: Column, rest: Column) -> Column:
    """Whether the words ``after`` a hit start with all words of ``rest``."""
    return F.concat(after, F.lit(" ")).startswith(F.concat(rest, F.lit(" ")))


def _phrase_places(phrase: str) -> Column:
    """Positions in ``hits`` where the words of a phrase stand one after another."""
    first, rest = phrase.split(" ", 1)
    return F.transform(F.filter("hits", lambda h: (h["word"] == first) & _continues(h["after"], F.lit(rest))), lambda h: h["at"])


def _noticed(reduced: DataFrame) -> DataFrame:
    """Documents with whole notices: row_id, the notices' labels, and the best one's matched share of weight."""
    spark = reduced.sparkSession
    rows, total = _index_rows(), reduced.count()
    held = reduced.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    # One number per indexed word.
    holding = {r["word"]: r["count"] for r in held.collect()}
    weight = {w: math.log(1 + total / n) for w, n in holding.items()}
    indexed = [(*row, weight.get(row[2], 0.0)) for row in rows]
    index = spark.createDataFrame(indexed, "notice int, label string, word string, place int, key boolean, rest string, weight double")
    rare = []
    for number in range(len(NOTICES)):
        key = sorted((holding.get(word, 0), place, word) for n, _, word, place, in_key, _ in rows if n == number and in_key)[:LOOKED_UP]
        rare += [(number, word, place, len(key)) for _, place, word in key]
    lookup = spark.createDataFrame(rare, "notice int, word string, place int, needed int")

    hits = reduced.where(F.size("hits") > 1).select("row_id", F.inline("hits"))
    # The index has a fixed number of rows.
    candidates = (
        hits.join(F.broadcast(lookup), "word")
        .groupBy("row_id", "notice", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.count("*").alias("matched"), F.first("needed").alias("needed"))
        .where("matched = needed")
    )
    expected = candidates.join(F.broadcast(index), "notice").select(
        "row_id", "notice", "label", "start", (F.col("start") + F.col("place")).alias("at"), "word", "rest", "weight"
    )
    wholes = index.groupBy("notice").agg(F.sum("weight").alias("whole"))
    return (
        expected.join(hits, ["row_id", "at", "word"])
        .groupBy("row_id", "notice", "label", "start")
        .agg(F.sum("weight").alias("matched"), F.max(_continues(F.col("after"), F.col("rest"))).alias("complete"))
        .where("complete")
        .join(F.broadcast(wholes), "notice")
        .groupBy("row_id")
        .agg(F.collect_set("label").alias("noticed"), F.max(F.least(F.lit(1.0), F.col("matched") / F.col("whole"))).alias("match"))
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find licence names and notices in each text of ``documents``.

    Returns doc_id, n_words, n_base (places of a licence's name), first_word and
    last_word (of the first and last such place, words from 0; null if none),
    base_labels, labels (with those of notices whose key phrase is complete; both
    distinct, sorted and comma-joined) and score: the matched share of the best
    notice's weight, at least NAMED if a name occurs, 0 if nothing was found. Null
    texts count as empty; repeated rows are scanned each.
    """
    path = work_path(documents.sparkSession, "license-words")
    license_words(documents).write.parquet(path)
    reduced = documents.sparkSession.read.parquet(path)
    places = {phrase: _phrase_places(phrase) for phrase in PHRASES}
    named = reduced.select("row_id", "doc_id", "n_words", F.array(*places.values()).alias("places"))
    labels = F.array_compact(F.array(*(F.when(F.size(F.col("places")[i]) > 0, label) for i, label in enumerate(PHRASES.values()))))
    starts = F.flatten("places")
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    none = F.array().cast("array<string>")
    return named.join(_noticed(reduced), "row_id", "left").select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.coalesce("noticed", none))).alias("labels"),
        F.greatest(F.coalesce("match", F.lit(0.0)), F.when(F.size(starts) > 0, NAMED).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
