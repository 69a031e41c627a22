"""Readers that turn raw text records into typed tables.

Each parser takes a DataFrame of raw lines (read from Parquet or from text files)
and returns a :class:`Parsed` pair: the typed rows and the rejected rows, kept
with their id and text so they can be written aside for review.
"""

from quarry.sources.adjacency import parse_adjacency, read_adjacency_text
from quarry.sources.common import Parsed, read_text_lines
from quarry.sources.json_records import read_json
from quarry.sources.libsvm import parse_libsvm
from quarry.sources.tweets import CITY_SCHEMA, TWEET_FIELDS, parse_tweets, read_city_states, read_tweets

__all__ = [
    "CITY_SCHEMA",
    "Parsed",
    "TWEET_FIELDS",
    "parse_adjacency",
    "parse_libsvm",
    "parse_tweets",
    "read_adjacency_text",
    "read_city_states",
    "read_json",
    "read_text_lines",
    "read_tweets",
]
