"""The tweet archive and name matching; payloads and names are made up for the tests."""

from __future__ import annotations

import datetime
import random

from quarry.operators.spelling import nearest_known
from quarry.operators.tweet_archive import TweetArchive

TS = datetime.datetime(2026, 4, 3, 12, 0, 0)
FEED = "record_id bigint, received_at timestamp, payload string"


def record(i, day):
    created = f'"created_at": "2026-04-{day:02d}T23:59:59Z"' if day else '"geo": ""'
    return i, TS, '{"user": "u", "tweet": "line\\nend \\ud83d\\ude00", %s}' % created


def archived(archive):
    return sorted((r.record_id, r.day and r.day.day, r.geo, r.tweet) for r in archive.read().collect())


def test_batches_in_any_order_and_number(spark, tmp_out):
    batches = [
        [record(1, 3), record(2, 3), record(1, 3), (9, TS, "{broken")],
        [record(3, 4), record(1, 3), record(4, None)],
        [record(5, 3), record(4, None), record(6, 5)],
    ]
    expected = [(i, day, None if day else "", "line\nend \U0001f600") for i, day in [(1, 3), (2, 3), (3, 4), (4, None), (5, 3), (6, 5)]]
    for n, order in enumerate([[0, 1, 2], [2, 1, 1, 0, 2]]):
        archive = TweetArchive(spark, f"{tmp_out}/archive{n}")
        assert archive.read().count() == 0
        for b in order:
            archive.load(spark.createDataFrame(batches[b], FEED))
        assert archived(archive) == expected
    rejected = spark.read.parquet(f"{tmp_out}/archive0-rejected").collect()
    assert [(r.record_id, r.payload) for r in rejected] == [(9, "{broken")]


def test_one_day_is_read_alone(spark, tmp_out):
    archive = TweetArchive(spark, f"{tmp_out}/archive")
    archive.load(spark.createDataFrame([record(i, 1 + i % 9) for i in range(90)], FEED))
    day = archive.read().where("day = '2026-04-05'")
    assert day.count() == 10
    files = {r.f for r in day.selectExpr("input_file_name() as f").distinct().collect()}
    assert files and all("day=2026-04-05" in f for f in files)
    scan = next(line for line in day._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "day" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_known_names_equal_brute_force(spark):
    rng = random.Random(9)
    known = sorted({"".join(rng.choices("abé\U0001f600", k=rng.randrange(1, 6))) for _ in range(60)})
    names = sorted({"".join(rng.choices("abé\U0001f600c", k=rng.randrange(1, 7))) for _ in range(300)})
    odd = [" AB ", "é", "", "  ", None, "x" * 20_000]
    got = nearest_known(
        spark.createDataFrame([(n,) for n in names + odd], "n string"), spark.createDataFrame([(k,) for k in [*known, None, ""]], "k string")
    )
    expected = {}
    for name, folded in [*((n, n) for n in names), (" AB ", "ab"), ("é", "é")]:
        near = min((changes(folded, k), k.encode(), k) for k in known)
        if near[0] <= 1:
            expected[name] = (near[2], near[0])
    assert {r.name: (r.match, r.changes) for r in got.collect()} == expected
