"""Every job with an exact result, compared with its DuckDB statement.

Runs on the smallest scale factor and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quarry.plans import clustering, graph, text, tweets
from quarry.streaming import feeds
from tests.compare import assert_same

CASES = [
    ("corpus_tokens", text.corpus_tokens, text.CORPUS_TOKENS_SQL),
    ("corpus_tokens_space", text.corpus_tokens_space, text.CORPUS_TOKENS_SPACE_SQL),
    ("word_count_tsv", text.word_count_tsv, text.WORD_COUNT_SQL),
    ("word_counts_space", text.word_counts_space, text.WORD_COUNTS_SPACE_SQL),
    ("top_k_words_space", text.top_k_words_space, text.TOP_K_WORDS_SPACE_SQL),
    ("top_words", text.top_words, text.TOP_WORDS_SQL),
    ("top_k_words_file", text.top_k_words_file, text.TOP_K_WORDS_SPACE_SQL),
    ("normalized_word_counts", text.normalized_word_counts, text.NORMALIZED_WORD_COUNTS_SQL),
    ("inverted_index", text.inverted_index, text.INVERTED_INDEX_SQL),
    ("word_collocations", text.word_collocations, text.WORD_COLLOCATIONS_SQL),
    ("word_counts_per_file", text.word_counts_per_file, text.WORD_COUNTS_PER_FILE_SQL),
    ("top_words_per_file", text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    ("distinct_words_per_file", text.distinct_words_per_file, text.DISTINCT_WORDS_PER_FILE_SQL),
    ("tfidf_top_terms_per_file", text.tfidf_top_terms_per_file, text.TFIDF_TOP_TERMS_PER_FILE_SQL),
    ("file_line_stats", text.file_line_stats, text.FILE_LINE_STATS_SQL),
    ("repeated_lines", text.repeated_lines, text.REPEATED_LINES_SQL),
    ("adjacency_parse", graph.adjacency_parse, graph.ADJACENCY_PARSE_SQL),
    ("rank_file_parse", graph.rank_file_parse, graph.RANK_FILE_PARSE_SQL),
    ("edge_transitions", graph.edge_transitions, graph.EDGE_TRANSITIONS_SQL),
    ("out_degrees", graph.out_degrees, graph.OUT_DEGREES_SQL),
    ("out_degree_histogram", graph.out_degree_histogram, graph.OUT_DEGREE_HISTOGRAM_SQL),
    ("in_link_index", graph.in_link_index, graph.IN_LINK_INDEX_SQL),
    ("in_links_flattened", graph.in_links_flattened, graph.IN_LINKS_FLATTENED_SQL),
    ("top_in_degree_nodes", graph.top_in_degree_nodes, graph.TOP_IN_DEGREE_NODES_SQL),
    ("link_distances", graph.link_distances, graph.LINK_DISTANCES_SQL),
    ("link_triangles", graph.link_triangles, graph.LINK_TRIANGLES_SQL),
    ("dangling_nodes", graph.dangling_nodes, graph.DANGLING_NODES_SQL),
    ("nodes_without_in_links", graph.nodes_without_in_links, graph.NODES_WITHOUT_IN_LINKS_SQL),
    ("merged_adjacency", graph.merged_adjacency, graph.MERGED_ADJACENCY_SQL),
    ("link_line_quality", graph.link_line_quality, graph.LINK_LINE_QUALITY_SQL),
    ("node_counts", graph.node_counts, graph.NODE_COUNTS_SQL),
    ("rank_seed_coverage", graph.rank_seed_coverage, graph.RANK_SEED_COVERAGE_SQL),
    ("rank_contributions", graph.rank_contributions, graph.RANK_CONTRIBUTIONS_SQL),
    ("incoming_mass", graph.incoming_mass, graph.INCOMING_MASS_SQL),
    ("rank_step_once", graph.rank_step_once, graph.RANK_STEP_ONCE_SQL),
    ("seeded_rank_step", graph.seeded_rank_step, graph.SEEDED_RANK_STEP_SQL),
    ("pagerank_uniform_start", graph.pagerank_uniform_start, graph.PAGERANK_UNIFORM_START_SQL),
    ("pagerank_constant_start", graph.pagerank_constant_start, graph.PAGERANK_CONSTANT_START_SQL),
    ("pagerank_top_nodes", graph.pagerank_top_nodes, graph.PAGERANK_TOP_NODES_SQL),
    ("pagerank_history", graph.pagerank_history, graph.PAGERANK_HISTORY_SQL),
    ("pagerank_total_mass", graph.pagerank_total_mass, graph.PAGERANK_TOTAL_MASS_SQL),
    ("rank_changes_per_iteration", graph.rank_changes_per_iteration, graph.RANK_CHANGES_PER_ITERATION_SQL),
    ("pagerank_restart", graph.pagerank_restart, graph.PAGERANK_UNIFORM_START_SQL),
    ("pagerank_resumed_from_history", graph.pagerank_resumed_from_history, graph.PAGERANK_UNIFORM_START_SQL),
    ("pagerank_seeded_history", graph.pagerank_seeded_history, graph.PAGERANK_SEEDED_HISTORY_SQL),
    ("tweet_json_parse", tweets.tweet_json_parse, tweets.TWEET_JSON_PARSE_SQL),
    ("tweets_with_state", tweets.tweets_with_state, tweets.TWEETS_WITH_STATE_SQL),
    ("tweets_per_state", tweets.tweets_per_state, tweets.TWEETS_PER_STATE_SQL),
    ("tweets_per_state_dedup", tweets.tweets_per_state_dedup, tweets.TWEETS_PER_STATE_DEDUP_SQL),
    ("tweets_per_city", tweets.tweets_per_city, tweets.TWEETS_PER_CITY_SQL),
    ("unmatched_geo_values", tweets.unmatched_geo_values, tweets.UNMATCHED_GEO_VALUES_SQL),
    ("geo_corrections", tweets.geo_corrections, tweets.GEO_CORRECTIONS_SQL),
    ("state_moves", tweets.state_moves, tweets.STATE_MOVES_SQL),
    ("tweet_archive", tweets.tweet_archive, tweets.TWEET_ARCHIVE_SQL),
    ("city_map_conflicts", tweets.city_map_conflicts, tweets.CITY_MAP_CONFLICTS_SQL),
    ("preview_tweets", tweets.preview_tweets, tweets.PREVIEW_TWEETS_SQL),
    ("top_users_by_tweets", tweets.top_users_by_tweets, tweets.TOP_USERS_BY_TWEETS_SQL),
    ("top_words_per_state", tweets.top_words_per_state, tweets.TOP_WORDS_PER_STATE_SQL),
    ("hashtag_counts", tweets.hashtag_counts, tweets.HASHTAG_COUNTS_SQL),
    ("trending_hashtags_daily", tweets.trending_hashtags_daily, tweets.TRENDING_HASHTAGS_DAILY_SQL),
    ("user_mention_rank", tweets.user_mention_rank, tweets.USER_MENTION_RANK_SQL),
    ("late_tweets_per_day", tweets.late_tweets_per_day, tweets.LATE_TWEETS_PER_DAY_SQL),
    ("tweet_payload_quality", tweets.tweet_payload_quality, tweets.TWEET_PAYLOAD_QUALITY_SQL),
    ("libsvm_parse", clustering.libsvm_parse, clustering.LIBSVM_PARSE_SQL),
    ("feature_stats", clustering.feature_stats, clustering.FEATURE_STATS_SQL),
    ("streaming_word_counts", feeds.streaming_word_counts, text.WORD_COUNT_SQL),
    ("streaming_tweets_per_state", feeds.streaming_tweets_per_state, tweets.TWEETS_PER_STATE_DEDUP_SQL),
    ("hourly_tweets_per_state", feeds.hourly_tweets_per_state, tweets.HOURLY_TWEETS_PER_STATE_SQL),
]

# Sums of doubles depend on the order of addition; compare to 9 decimals.
DIGITS = 9


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, sf_small, name, job, sql):
    from tests.conftest import duck_views

    assert_same(job(spark, sf_small), duck_views(sf_small), sql, DIGITS)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql, DIGITS)
