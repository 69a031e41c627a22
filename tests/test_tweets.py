"""Tweet parsing, the exact city lookup join and JSON record files."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from quarry.operators.relational import lookup_join
from quarry.sources.json_records import read_json
from quarry.sources.tweets import parse_tweets

TS = datetime.datetime(2026, 4, 3, 12, 0, 0)


def feed(spark, payloads):
    rows = [(i, TS, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id bigint, received_at timestamp, payload string")


def test_only_complete_json_objects_parse(spark):
    # Payloads made up for the test, including deliberately broken ones.
    payloads = [
        '{"user": "a", "geo": "X", "tweet": "hi", "created_at": "2026-04-03T12:33:10Z"}',
        "{'user': 'a', 'geo': 'X'}",
        "",
        '{"user": "a", "geo": "X", "tw',
        '[{"user": "a"}]',
        '"just text"',
        '{"user": "a"} trailing',
        '{"user": "a"} {"user": "b"}',
        '{"user": "a"} junk}',
        '{"user": "a"}}',
        '{"user": NaN}',
        '{"user": "\\u00e9t\\u00e9", "tweet": "line\\nbreak", "lang": "xx", "reply_to": {"id": 1}}',
    ]
    parsed = parse_tweets(feed(spark, payloads))
    rows = {r.record_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [0, 11]
    assert rows[0].created_at == datetime.datetime(2026, 4, 3, 12, 33, 10)
    assert rows[11].user == "été" and rows[11].tweet == "line\nbreak" and rows[11].geo is None
    assert sorted(r.record_id for r in parsed.rejected.collect()) == list(range(1, 11))


def test_created_at_may_have_fractions_of_a_second(spark):
    # A payload made up for the test.
    row = parse_tweets(feed(spark, ['{"created_at": "2026-04-03T12:33:10.5Z"}'])).rows.first()
    assert row.created_at == datetime.datetime(2026, 4, 3, 12, 33, 10, 500000)


def test_unreadable_created_at_becomes_null(spark):
    parsed = parse_tweets(feed(spark, ['{"created_at": "yesterday"}', '{"created_at": null}', "{}"]))
    assert [r.created_at for r in parsed.rows.collect()] == [None, None, None]


def test_lookup_join_is_exact(spark):
    facts = spark.createDataFrame(
        [(1, "Lakeford"), (2, "lakeford"), (3, "Lakeford "), (4, None), (5, "Nowhere"), (6, "Twin")],
        "record_id bigint, geo string",
    )
    dim = spark.createDataFrame(
        [("Lakeford", "A"), ("Twin", "B"), ("Twin", "C"), (None, "D"), ("Lakeford", "A")],
        "city string, state string",
    )
    joined = lookup_join(facts, dim, "geo", "city")
    assert joined.columns == ["record_id", "geo", "state"]
    got = sorted((r.record_id, r.state) for r in joined.collect())
    assert got == [(1, "A"), (1, "A"), (6, "B"), (6, "C")]


def test_pretty_printed_json_array_needs_multi_line(spark, tmp_out):
    path = f"{tmp_out}/cities.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"city": "A", "state": "S"}, {"city": "B", "state": "T"}], fh, indent=2)
    rows = read_json(spark, path, "city string, state string", multi_line=True)
    assert sorted((r.city, r.state) for r in rows.collect()) == [("A", "S"), ("B", "T")]
    single = read_json(spark, path, "city string, state string, _corrupt_record string")
    assert single.filter(F.col("city").isNotNull()).count() == 0
