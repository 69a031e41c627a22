"""Jobs over the raw tweet feed (``tweets``) and the city lookup (``city_states``).

The feed is redelivered in places: rows sharing a ``record_id`` are identical
copies. Jobs that count tweets as delivered keep every row; jobs that count
records count each ``record_id`` once. The city join is exact: case, spaces
and Unicode form matter, null cities match nothing, and a city listed on two
lookup rows yields two joined rows.

The lookup is small and of fixed size, so it is broadcast after its row count
has been checked; one city holding a tenth of all tweets then costs no shuffle
skew in the join, and every count is a partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import hashtags, whitespace_tokens
from quarry.operators import sketches
from quarry.operators.ranking import top_k_per_group, top_k_with_position
from quarry.operators.relational import bounded_broadcast, lookup_join, preview
from quarry.operators.spelling import nearest_known
from quarry.operators.text import top_words_per_group, with_normalized_tokens, word_counts
from quarry.operators.tweet_archive import TweetArchive
from quarry.plans.iteration import pagerank, prepare_weights
from quarry.runtime import cut_lineage, ensure_parallelism, output_path, table_path
from quarry.sources.common import Parsed
from quarry.sources.json_records import read_json
from quarry.sources.tweets import hours_between, parse_tweets, read_city_states, read_tweets, utc_day

LATE_AFTER_HOURS = 1.0
#: Steps of the ranking of users.
RANK_STEPS = 30


# --- inputs -----------------------------------------------------------------------

def parsed_tweets(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed tweet rows and the payloads that are not JSON objects."""
    return parse_tweets(ensure_parallelism(read_tweets(spark, table_path(data_dir, "tweets"))))


def city_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_city_states(spark, table_path(data_dir, "city_states"))


def with_state(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Tweets joined to their state by exact city match; the city key dropped."""
    return lookup_join(parsed, cities, "geo", "city")


def distinct_records(parsed: DataFrame) -> DataFrame:
    """One row per ``record_id`` (copies are identical, so any one will do)."""
    return parsed.dropDuplicates(["record_id"])


def _quarantine(spark: SparkSession, parsed: Parsed, name: str) -> None:
    parsed.write_rejected(output_path(spark, name))


# DuckDB: parsed rows of the feed.
PARSED_CTE = r"""
raw AS (SELECT record_id, received_at, payload,
          json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS ok
        FROM tweets),
p AS (SELECT record_id, received_at,
        json_extract_string(payload, '$.user') AS "user",
        json_extract_string(payload, '$.geo') AS geo,
        json_extract_string(payload, '$.tweet') AS tweet,
        try_strptime(json_extract_string(payload, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS created_at
      FROM (SELECT * FROM raw WHERE ok)),
d AS (SELECT DISTINCT * FROM p),
ws AS (SELECT p.*, c.state FROM p JOIN city_states c ON p.geo = c.city)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_CTE.strip() + "\n" + body


# --- parsing and lookups ----------------------------------------------------------

def tweet_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tweet rows; payloads that are not JSON objects are written aside."""
    parsed = parsed_tweets(spark, data_dir)
    _quarantine(spark, parsed, "tweets-rejected")
    return parsed.rows


TWEET_JSON_PARSE_SQL = _with('SELECT record_id, received_at, "user", geo, tweet, created_at FROM p')


def tweets_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with their state: ``record_id, user, geo, tweet, state``."""
    joined = with_state(parsed_tweets(spark, data_dir).rows, city_states(spark, data_dir))
    return joined.select("record_id", "user", "geo", "tweet", "state")


TWEETS_WITH_STATE_SQL = _with('SELECT record_id, "user", geo, tweet, state FROM ws')


def tweets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined tweet rows per state, redeliveries included: ``state, cnt``."""
    parsed = parsed_tweets(spark, data_dir)
    _quarantine(spark, parsed, "tweets-rejected")
    joined = with_state(parsed.rows, city_states(spark, data_dir))
    return joined.groupBy("state").agg(F.count("*").alias("cnt"))


TWEETS_PER_STATE_SQL = _with("SELECT state, CAST(count(*) AS BIGINT) AS cnt FROM ws GROUP BY state")


def tweets_per_state_from_json(spark: SparkSession, tweets_path: str, cities_path: str) -> DataFrame:
    """Tweets per state from JSON files, each holding one top-level array of objects.

    The arrays may stand on one line or be spread over several. Columns and join
    rules are those of :func:`tweets_per_state`.
    """
    tweets = read_json(spark, tweets_path, "geo string", multi_line=True)
    cities = read_json(spark, cities_path, "city string, state string", multi_line=True)
    return with_state(tweets, cities).groupBy("state").agg(F.count("*").alias("cnt"))


def tweets_per_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per state: ``state, cnt``."""
    joined = with_state(parsed_tweets(spark, data_dir).rows, city_states(spark, data_dir))
    return joined.groupBy("state").agg(F.count_distinct("record_id").alias("cnt"))


TWEETS_PER_STATE_DEDUP_SQL = _with(
    "SELECT state, CAST(count(DISTINCT record_id) AS BIGINT) AS cnt FROM ws GROUP BY state"
)


def tweets_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows per raw geo value, missing geo as null: ``geo, cnt``."""
    return parsed_tweets(spark, data_dir).rows.groupBy("geo").agg(F.count("*").alias("cnt"))


TWEETS_PER_CITY_SQL = _with("SELECT geo, CAST(count(*) AS BIGINT) AS cnt FROM p GROUP BY geo")


def unmatched_geo_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo values no lookup city equals, with their row counts: ``geo, cnt``.

    The unmatched tweet rows themselves are written aside for review.
    """
    parsed = parsed_tweets(spark, data_dir).rows.filter(F.col("geo").isNotNull())
    known = bounded_broadcast(city_states(spark, data_dir).select(F.col("city").alias("geo")).filter("geo IS NOT NULL"))
    unmatched = parsed.join(known, "geo", "left_anti")
    unmatched.write.parquet(output_path(spark, "unmatched-geo"))
    return unmatched.groupBy("geo").agg(F.count("*").alias("cnt"))


UNMATCHED_GEO_VALUES_SQL = _with(
    "SELECT geo, CAST(count(*) AS BIGINT) AS cnt FROM p WHERE geo IS NOT NULL "
    "AND geo NOT IN (SELECT city FROM city_states WHERE city IS NOT NULL) GROUP BY geo"
)


def geo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city that each unmatched geo value most likely means: ``geo, cnt, city, changes``.

    The city is at most one character away from the value, apart from case,
    outer spaces and Unicode form; it is null if there is no such city.
    """
    cities = city_states(spark, data_dir).select("city").dropna()
    counts = tweets_per_city(spark, data_dir).dropna(subset="geo")
    unmatched = cut_lineage(counts.join(bounded_broadcast(cities.toDF("geo")), "geo", "left_anti"))
    found = nearest_known(unmatched.select("geo"), cities).toDF("geo", "city", "changes")
    return unmatched.join(found, "geo", "left")


GEO_CORRECTIONS_SQL = f"""
WITH u AS ({UNMATCHED_GEO_VALUES_SQL}),
g AS (SELECT *, trim(lower(nfc_normalize(geo)), ' ') AS folded FROM u),
c AS (SELECT DISTINCT city, trim(lower(nfc_normalize(city)), ' ') AS known FROM city_states WHERE city IS NOT NULL),
m AS (SELECT geo, city, CASE WHEN folded = known THEN 0 ELSE 1 END AS changes FROM g JOIN c
      ON folded <> '' AND known <> '' AND (folded = known
        OR length(folded) = length(known) AND len(list_filter(range(1, length(known) + 1), lambda i: folded[i] <> known[i])) = 1
        OR length(folded) = length(known) + 1
           AND len(list_filter(range(1, length(folded) + 1), lambda i: folded[:i - 1] || folded[i + 1:] = known)) > 0
        OR length(folded) + 1 = length(known)
           AND len(list_filter(range(1, length(known) + 1), lambda i: known[:i - 1] || known[i + 1:] = folded)) > 0)),
b AS (SELECT geo, city, changes, row_number() OVER (PARTITION BY geo ORDER BY changes, city) AS place FROM m)
SELECT u.geo, u.cnt, b.city, CAST(b.changes AS INTEGER) AS changes FROM u LEFT JOIN b ON u.geo = b.geo AND b.place = 1
"""


def city_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities on two or more lookup rows: ``city, rows, states``."""
    cities = city_states(spark, data_dir).filter(F.col("city").isNotNull())
    return (
        cities.groupBy("city")
        .agg(F.count("*").alias("rows"), F.count_distinct("state").alias("states"))
        .filter(F.col("rows") >= 2)
    )


CITY_MAP_CONFLICTS_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT state) AS BIGINT) AS states
FROM city_states WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 2"""


def preview_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty earliest received parsed rows, in a repeatable order."""
    rows = parsed_tweets(spark, data_dir).rows
    first = preview(rows, 20, [F.col("received_at").asc(), F.col("record_id").asc()])
    return first.select("record_id", "received_at", "user", "geo", "tweet")


PREVIEW_TWEETS_SQL = _with(
    'SELECT record_id, received_at, "user", geo, tweet FROM p ORDER BY received_at, record_id LIMIT 20'
)


# --- archive ----------------------------------------------------------------------

def tweet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tweets loaded into an archive by day, one month of arrivals at a time.

    Returns the archive: ``record_id, received_at, user, geo, tweet, created_at, day``.
    """
    feed = read_tweets(spark, table_path(data_dir, "tweets"))
    archive = TweetArchive(spark, output_path(spark, "tweet-archive"))
    month = F.trunc(utc_day("received_at"), "month")
    for row in feed.select(month.alias("month")).distinct().sort("month").collect():
        archive.load(feed.where(month.eqNullSafe(F.lit(row.month))))
    return archive.read()


TWEET_ARCHIVE_SQL = _with("SELECT *, CAST(created_at AS DATE) AS day FROM d")


# --- moves between states ---------------------------------------------------------

def moves(records: DataFrame) -> DataFrame:
    """How often a user's next record comes from which state: ``from_state, to_state, moves``.

    ``records`` has user, created_at, record_id and state. Moves within a day are
    found day by day, those between days from each day's first and last state, so no
    task has to sort all records of a very busy user.
    """
    order = F.struct("created_at", "record_id")
    dated = records.select("user", utc_day("created_at").alias("day"), order.alias("order"), "state")
    before = F.lag("state").over(Window.partitionBy("user", "day").orderBy("order"))
    within = dated.select(before.alias("from_state"), F.col("state").alias("to_state"))
    days = dated.groupBy("user", "day").agg(F.min_by("state", "order").alias("first"), F.max_by("state", "order").alias("last"))
    last = F.lag("last").over(Window.partitionBy("user").orderBy("day"))
    between = days.select(last.alias("from_state"), F.col("first").alias("to_state"))
    return within.union(between).where("from_state is not null").groupBy("from_state", "to_state").agg(F.count("*").alias("moves"))


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people travel: ``from_state, to_state, moves`` over successive records of each user.

    Records without a user, a time or a city that lies in exactly one state are passed over.
    """
    cities = city_states(spark, data_dir).dropna().groupBy("city").agg(F.min("state").alias("state"), F.max("state").alias("other"))
    rows = parsed_tweets(spark, data_dir).rows.dropna(subset=["user", "created_at", "geo"])
    known = with_state(rows, cities.where("state = other").drop("other"))
    return moves(cut_lineage(distinct_records(known.select("user", "created_at", "record_id", "state"))))


STATE_MOVES_SQL = _with(""",
c AS (SELECT city, min(state) AS state FROM city_states WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT state) = 1),
m AS (SELECT lag(state) OVER (PARTITION BY "user" ORDER BY created_at, record_id) AS from_state, state AS to_state
      FROM d JOIN c ON d.geo = c.city WHERE "user" IS NOT NULL AND created_at IS NOT NULL)
SELECT from_state, to_state, CAST(count(*) AS BIGINT) AS moves FROM m WHERE from_state IS NOT NULL GROUP BY ALL""")


# --- users, words and hashtags ----------------------------------------------------

def top_users_by_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with the most distinct records: ``position, user, tweets``."""
    rows = parsed_tweets(spark, data_dir).rows.filter(F.col("user").isNotNull())
    per_user = rows.groupBy("user").agg(F.count_distinct("record_id").alias("tweets"))
    top = top_k_with_position(per_user, 20, [F.col("tweets").desc(), F.col("user").asc()])
    return top.select(F.col("position").cast("int"), "user", "tweets")


TOP_USERS_BY_TWEETS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, "user") AS INTEGER) AS position, "user", tweets FROM (
  SELECT "user", CAST(count(DISTINCT record_id) AS BIGINT) AS tweets FROM p WHERE "user" IS NOT NULL GROUP BY "user")
ORDER BY tweets DESC, "user" LIMIT 20""")


def top_words_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent tweet words of each state: ``state, position, word, cnt``."""
    joined = with_state(parsed_tweets(spark, data_dir).rows, city_states(spark, data_dir))
    words = joined.select("state", F.explode(whitespace_tokens("tweet")).alias("word"))
    ranked = top_words_per_group(word_counts(words, ["state"]), ["state"], 5)
    return ranked.select("state", F.col("position").cast("int"), "word", "cnt")


TOP_WORDS_PER_STATE_SQL = _with(r"""
SELECT state, CAST(position AS INTEGER) AS position, word, cnt FROM (
  SELECT state, word, cnt, row_number() OVER (PARTITION BY state ORDER BY cnt DESC, word) AS position FROM (
    SELECT state, word, CAST(count(*) AS BIGINT) AS cnt FROM (
      SELECT state, unnest(regexp_extract_all(tweet, '[^ \t\n\r\f]+')) AS word FROM ws)
    GROUP BY state, word))
WHERE position <= 5""")


def _record_hashtags(parsed: DataFrame) -> DataFrame:
    """Hashtags of each record once; copies are dropped after the texts have been."""
    tags = parsed.select("record_id", "created_at", hashtags(whitespace_tokens("tweet")).alias("tags"))
    return distinct_records(tags.filter(F.size("tags") > 0)).select("record_id", "created_at", F.explode("tags").alias("hashtag"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences over distinct records: ``hashtag, cnt``."""
    tags = _record_hashtags(parsed_tweets(spark, data_dir).rows)
    return tags.groupBy("hashtag").agg(F.count("*").alias("cnt"))


HASHTAGS_CTE = r"""
h AS (SELECT record_id, created_at, unnest(list_filter(regexp_extract_all(tweet, '[^ \t\n\r\f]+'),
        lambda x: starts_with(x, '#') AND length(x) > 1)) AS hashtag FROM d)
"""

HASHTAG_COUNTS_SQL = _with(", " + HASHTAGS_CTE.strip() + """
SELECT hashtag, CAST(count(*) AS BIGINT) AS cnt FROM h GROUP BY hashtag""")


def trending_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used hashtags of each UTC day: ``day, position, hashtag, cnt``."""
    tags = _record_hashtags(parsed_tweets(spark, data_dir).rows).filter(F.col("created_at").isNotNull())
    per_day = tags.groupBy(utc_day("created_at").alias("day"), "hashtag").agg(F.count("*").alias("cnt"))
    ranked = top_k_per_group(per_day, ["day"], 5, [F.col("cnt").desc(), F.col("hashtag").asc()])
    return ranked.select("day", F.col("position").cast("int"), "hashtag", "cnt")


TRENDING_HASHTAGS_DAILY_SQL = _with(", " + HASHTAGS_CTE.strip() + """
SELECT day, CAST(position AS INTEGER) AS position, hashtag, cnt FROM (
  SELECT day, hashtag, cnt, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, hashtag) AS position FROM (
    SELECT CAST(created_at AS DATE) AS day, hashtag, CAST(count(*) AS BIGINT) AS cnt
    FROM h WHERE created_at IS NOT NULL GROUP BY 1, 2))
WHERE position <= 5""")


def word_sets(texts: DataFrame, least: int = 2, percent: float = 1.0) -> DataFrame:
    """Sets of words that many texts hold: ``words, size, cnt``, for column ``words`` of ``texts``.

    A set is returned if ``least`` texts and ``percent`` % of all texts with a word hold
    it whole; its words ascend, joined by spaces. Order, repeats and empty words
    of a text don't count.

    Words and pairs are counted directly. In a larger set every two words are a frequent
    pair, so only words with two such partners in their text are searched for larger
    sets. Frequent words and pairs are lists in the plan: each takes ``percent`` % of the
    texts, so longer texts make them more, but more texts don't.
    """

    def stored(items: Column, texts: DataFrame, size: int) -> DataFrame:
        # A filter before the checkpoint would compute the items twice.
        return cut_lineage(texts.select(items.alias("items"))).where(F.size("items") >= size)

    def frequent(sets: DataFrame) -> DataFrame:
        counts = sets.groupBy(*sets.columns).agg(F.count("*").alias("freq")).where(F.col("freq") >= needed)
        return cut_lineage(counts.select(F.array(*sets.columns).alias("items"), "freq"))

    distinct = stored(F.array_distinct(F.filter("words", lambda w: w != "")), texts, 1)
    needed = max(least, math.ceil(distinct.count() * percent / 100))
    words = frequent(distinct.select(F.explode("items").alias("word")))
    known = [row["items"][0] for row in words.collect()]
    cut = stored(F.array_sort(F.filter("items", lambda w: w.isin(known))), distinct, 2)

    later = F.slice("items", F.col("i") + 2, F.size("items"))
    pairs = frequent(cut.select("items", F.posexplode("items").alias("i", "a")).select("a", F.explode(later).alias("b")))
    linked = [" ".join(row["items"]) for row in pairs.collect()]

    def partners(word: Column) -> Column:
        return F.filter("items", lambda w: F.concat_ws(" ", F.least(word, w), F.greatest(word, w)).isin(linked))

    cut = stored(F.filter("items", lambda w: F.size(partners(w)) > 1), cut, 3)
    # Half a text below the bound, so that rounding the share back to a number can't pass it.
    larger = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(cut.count(), 1))).fit(cut).freqItemsets
    found = words.union(pairs).union(larger.where((F.col("freq") >= needed) & (F.size("items") > 2)))
    return found.select(F.array_join(F.array_sort("items"), " ").alias("words"), F.size("items").alias("size"), F.col("freq").alias("cnt"))


def tweet_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hashtags included, that at least 1 % of the records use together: ``words, size, tweets``."""
    rows = parsed_tweets(spark, data_dir).rows.select("record_id", "tweet")
    words = with_normalized_tokens(distinct_records(rows), [], "tweet")
    return word_sets(words).withColumnRenamed("cnt", "tweets")


# --- who mentions whom ------------------------------------------------------------

def mention_ranks(mentions: DataFrame, steps: int = RANK_STEPS) -> DataFrame:
    """PageRank over mentions ``src, dst``: ``user, mentions, rank`` for every name at either end.

    Each name leads to itself with weight 0, so that those nobody mentions keep a rank.
    """
    mentions = cut_lineage(mentions.groupBy("src", "dst").agg(F.count("*").alias("n")))
    share = mentions.groupBy("src").agg(F.sum("n").alias("all"))
    names = cut_lineage(mentions.select(F.explode(F.array("src", "dst")).alias("user")).distinct())
    weighted = mentions.join(share, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("w"))
    own = names.select(F.col("user").alias("src"), F.col("user").alias("dst"), F.lit(0.0).alias("w"))
    weights = prepare_weights(weighted.union(own))
    start, n = weights.uniform_start()
    ranks = pagerank(weights, start, n, steps)
    weights.unpersist()
    counts = mentions.groupBy(F.col("dst").alias("node_id")).agg(F.sum("n").alias("mentions"))
    return ranks.join(counts, "node_id", "left").select(F.col("node_id").alias("user"), F.coalesce("mentions", F.lit(0)).alias("mentions"), "rank")


def user_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most influential users by who mentions whom: ``user, mentions, rank``."""
    names = F.filter(whitespace_tokens("tweet"), lambda t: t.startswith("@") & (F.length(t) > 1))
    rows = parsed_tweets(spark, data_dir).rows.where("user is not null").select("record_id", "user", names.alias("names"))
    mentions = distinct_records(rows.where(F.size("names") > 0)).select(F.col("user").alias("src"), F.explode("names").alias("name"))
    return mention_ranks(mentions.select("src", F.expr("substring(name, 2)").alias("dst")))


USER_MENTION_RANK_SQL = "WITH RECURSIVE " + PARSED_CTE.strip() + rf""",
m AS (SELECT "user" AS src, substr(name, 2) AS dst FROM (
        SELECT "user", unnest(regexp_extract_all(tweet, '[^ \t\n\r\f]+')) AS name FROM d WHERE "user" IS NOT NULL)
      WHERE starts_with(name, '@') AND length(name) > 1),
names AS (SELECT src AS name FROM m UNION SELECT dst FROM m),
n AS (SELECT count(*) AS n FROM names),
w AS (SELECT src, dst, 1e0 / count(*) OVER (PARTITION BY src) AS p FROM m UNION ALL SELECT name, name, 0e0 FROM names),
r(step, name, rank) AS (
  SELECT 0, name, 1e0 / n.n FROM names, n
  UNION ALL
  SELECT step + 1, dst, 0.85e0 * sum(p * rank) + (1 - 0.85e0) / n.n
  FROM r JOIN w ON src = name, n WHERE step < {RANK_STEPS} GROUP BY step, dst, n.n)
SELECT name AS "user", (SELECT count(*) FROM m WHERE dst = name) AS mentions, rank FROM r WHERE step = {RANK_STEPS}"""


def late_tweets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC day and those received over an hour late: ``day, records, late_records``."""
    rows = distinct_records(parsed_tweets(spark, data_dir).rows).filter(F.col("created_at").isNotNull())
    late = hours_between("received_at", "created_at") > LATE_AFTER_HOURS
    return rows.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("records"), F.count_if(late).alias("late_records")
    )


LATE_TWEETS_PER_DAY_SQL = _with("""
SELECT CAST(created_at AS DATE) AS day, CAST(count(DISTINCT record_id) AS BIGINT) AS records,
       CAST(count(DISTINCT record_id) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000)
            AS BIGINT) AS late_records
FROM p WHERE created_at IS NOT NULL GROUP BY 1""")


HOURLY_TWEETS_PER_STATE_SQL = _with("""
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, state,
       CAST(count(DISTINCT record_id) AS BIGINT) AS cnt
FROM ws WHERE created_at IS NOT NULL AND epoch_us(received_at) - epoch_us(created_at) <= 48 * 3600000000
GROUP BY 1, 2""")


def tweet_payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary of the raw feed, from a single pass over it."""
    checked = parsed_tweets(spark, data_dir).checked
    known = bounded_broadcast(
        city_states(spark, data_dir).filter(F.col("city").isNotNull()).select(F.col("city").alias("geo")).distinct()
    ).withColumn("known_city", F.lit(True))
    flagged = checked.join(known, "geo", "left")
    ok = F.col("is_object")
    late = F.coalesce(hours_between("received_at", "created_at") > LATE_AFTER_HOURS, F.lit(False))
    return flagged.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.count_if(~ok).alias("invalid_payloads"),
        F.count_if(ok & F.col("geo").isNull()).alias("missing_geo"),
        F.count_if(ok & F.col("geo").isNotNull() & F.col("known_city").isNull()).alias("unmatched_geo"),
        F.count_if(ok & F.col("created_at").isNull()).alias("missing_created_at"),
        F.count_if(ok & late).alias("late_rows"),
    )


TWEET_PAYLOAD_QUALITY_SQL = _with("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM tweets) AS total_rows,
       (SELECT CAST(count(DISTINCT record_id) AS BIGINT) FROM tweets) AS distinct_records,
       (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE NOT ok) AS invalid_payloads,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE geo IS NULL) AS missing_geo,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE geo IS NOT NULL
          AND geo NOT IN (SELECT city FROM city_states WHERE city IS NOT NULL)) AS unmatched_geo,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE created_at IS NULL) AS missing_created_at,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS late_rows""")


# --- estimates --------------------------------------------------------------------

def approx_distinct_users_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per state, in fixed memory per state."""
    joined = with_state(parsed_tweets(spark, data_dir).rows, city_states(spark, data_dir))
    users = joined.filter(F.col("user").isNotNull())
    return sketches.approx_distinct_by(users, ["state"], "user", "users")


def approx_tweet_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tweet length in code points."""
    rows = parsed_tweets(spark, data_dir).rows.filter(F.col("tweet").isNotNull())
    lengths = distinct_records(rows.select("record_id", F.length("tweet").alias("length")))
    q = sketches.approx_quantiles(lengths, "length", [0.5, 0.9, 0.99])
    return q.select(F.col("quantile").cast("double"), F.col("length").cast("int"))
