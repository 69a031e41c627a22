"""Tweet feed reader: raw JSON payloads to typed columns with a fixed schema.

The payload is parsed with an explicit schema, so there is no inference pass
over the feed. Only a complete JSON object is accepted: empty, truncated and
single-quoted payloads, bare arrays and scalars are set aside. ``\\uXXXX`` and
other escapes are decoded; no trimming, case change or normalisation is done.
``created_at`` is ISO-8601 UTC text and becomes null when missing or unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.runtime import with_fields_once
from quarry.sources.common import Parsed

TWEET_FIELDS = ["user", "geo", "tweet", "created_at"]

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]
)

_CORRUPT = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TWEET_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict JSON: single-quoted strings are not JSON; keep malformed text in a column.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A JSON object and nothing after it, apart from JSON whitespace.
OBJECT_SHAPE = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"

# ISO-8601 timestamp with a zone designator such as Z.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def read_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Read tweet records (``record_id, received_at, payload``) with their schema."""
    return spark.read.schema(TWEETS_SCHEMA).parquet(path)


def read_city_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the city-to-state lookup with its schema."""
    return spark.read.schema(CITY_SCHEMA).parquet(path)


def parse_tweets(tweets: DataFrame, payload_col: str = "payload") -> Parsed:
    """Parse payloads into ``record_id, received_at, user, geo, tweet, created_at``.

    Extra columns of ``tweets`` other than the payload are carried through in
    front. Rejected rows keep every input column.
    """
    payload = F.col(payload_col)
    j = F.from_json(payload, PAYLOAD_SCHEMA, JSON_OPTIONS)
    carried = [c for c in tweets.columns if c != payload_col]
    # In an array with one more element, anything after the object would add to the count or break it.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2, F.lit(False))
    is_object = j.isNotNull() & j.getField(_CORRUPT).isNull() & payload.rlike(OBJECT_SHAPE) & alone
    parsed = with_fields_once(tweets.select(*carried, payload), {"j": j, "is_object": is_object})
    rows = parsed.filter("is_object").select(
        *carried,
        *[F.col(f"j.{name}").alias(name) for name in TWEET_FIELDS if name != "created_at"],
        F.try_to_timestamp(F.col("j.created_at"), F.lit(CREATED_AT_FORMAT)).alias("created_at"),
    )
    rejected = parsed.filter(~F.col("is_object")).select(*carried, payload)
    checked = parsed.select(
        *carried,
        "is_object",
        *[F.col(f"j.{name}").alias(name) for name in TWEET_FIELDS if name != "created_at"],
        F.try_to_timestamp(F.col("j.created_at"), F.lit(CREATED_AT_FORMAT)).alias("created_at"),
    )
    return Parsed(rows, rejected, checked)


def utc_day(ts: F.Column | str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: F.Column | str, earlier: F.Column | str) -> F.Column:
    """Exact elapsed hours between two timestamps, as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
