"""Every catalog job with a reference statement returns exactly its rows."""

from __future__ import annotations

import os

import pytest

from hashpulse.plans import catalog
from hashpulse.plans import reference_sql as ref
from tests.rows import assert_same, duck

CASES = {
    "hashtag_text": (catalog.hashtag_text, ref.HASHTAG_TEXT_SQL),
    "sql_get_hash_tag": (catalog.sql_get_hash_tag, ref.SQL_GET_HASH_TAG_SQL),
    "parse_created_at": (catalog.parse_created_at_job, ref.PARSE_CREATED_AT_SQL),
    "hour_label": (catalog.hour_label_job, ref.HOUR_LABEL_SQL),
    "sql_tweet_time": (catalog.sql_tweet_time, ref.SQL_TWEET_TIME_SQL),
    "explode_hashtags": (catalog.explode_hashtags, ref.EXPLODE_HASHTAGS_SQL),
    "mentions": (catalog.mentions, ref.MENTIONS_SQL),
    "hourly_counts": (catalog.hourly_counts, ref.HOURLY_COUNTS_SQL),
    "keyword_count": (catalog.keyword_count, ref.KEYWORD_COUNT_SQL),
    "day_label": (catalog.day_label_job, ref.DAY_LABEL_SQL),
    "bucket_key": (catalog.bucket_key_job, ref.BUCKET_KEY_SQL),
    "horizon_scan": (catalog.horizon_scan, ref.HORIZON_SCAN_SQL),
    "plot_series": (catalog.plot_series, ref.PLOT_SERIES_SQL),
    "series_to_json": (catalog.series_to_json, ref.SERIES_TO_JSON_SQL),
    "trend_endpoints": (catalog.trend_endpoints, ref.TREND_ENDPOINTS_SQL),
    "trend_percent": (catalog.trend_percent, ref.TREND_PERCENT_SQL),
    "trend_direction": (catalog.trend_direction, ref.TREND_DIRECTION_SQL),
    "trend_holding_flag": (catalog.trend_holding_flag, ref.TREND_HOLDING_FLAG_SQL),
    "multi_horizon_trend": (catalog.multi_horizon_trend, ref.MULTI_HORIZON_TREND_SQL),
    "single_keyword_trend": (catalog.single_keyword_trend, ref.SINGLE_KEYWORD_TREND_SQL),
    "top_rising_keywords": (catalog.top_rising_keywords, ref.TOP_RISING_KEYWORDS_SQL),
    "history_docs_merge": (catalog.history_docs_merge, ref.HISTORY_DOCS_MERGE_SQL),
    "merge_day_buckets": (catalog.merge_day_buckets, ref.MERGE_DAY_BUCKETS_SQL),
    "split_bucket_key": (catalog.split_bucket_key, ref.SPLIT_BUCKET_KEY_SQL),
    "chronological_order": (catalog.chronological_order, ref.CHRONOLOGICAL_ORDER_SQL),
    "history_trend": (catalog.history_trend, ref.HISTORY_TREND_SQL),
    "week_trend": (catalog.week_trend, ref.WEEK_TREND_SQL),
    "day_expiry": (catalog.day_expiry, ref.DAY_EXPIRY_SQL),
    "day_cache_current": (catalog.day_cache_current, ref.DAY_CACHE_CURRENT_SQL),
    "series_from_json": (catalog.series_from_json, ref.SERIES_FROM_JSON_SQL),
    "day_trend": (catalog.day_trend, ref.DAY_TREND_SQL),
    "tier_reconcile": (catalog.tier_reconcile, ref.TIER_RECONCILE_SQL),
    "day_lookup": (catalog.day_lookup, ref.DAY_LOOKUP_SQL),
    "week_lookup": (catalog.week_lookup, ref.WEEK_LOOKUP_SQL),
    "history_lookup": (catalog.history_lookup, ref.HISTORY_LOOKUP_SQL),
    "week_regex_lookup": (catalog.week_regex_lookup, ref.WEEK_REGEX_LOOKUP_SQL),
    "missing_keywords": (catalog.missing_keywords, ref.MISSING_KEYWORDS_SQL),
    "search_trends": (catalog.search_trends, ref.SEARCH_TRENDS_SQL),
    "nested_projection": (catalog.nested_projection, ref.NESTED_PROJECTION_SQL),
    "language_filter": (catalog.language_filter, ref.LANGUAGE_FILTER_SQL),
    "has_hashtags": (catalog.has_hashtags, ref.HAS_HASHTAGS_SQL),
    "distinct_posts": (catalog.distinct_posts, ref.DISTINCT_POSTS_SQL),
    "sql_view": (catalog.sql_view, ref.SQL_VIEW_SQL),
    "keyword_series": (catalog.keyword_series, ref.KEYWORD_SERIES_SQL),
    "tweet_series": (catalog.tweet_series, ref.TWEET_SERIES_SQL),
    "parquet_report": (catalog.parquet_report, ref.PARQUET_REPORT_SQL),
    "history_by_keyword": (catalog.history_by_keyword, ref.HISTORY_BY_KEYWORD_SQL),
    "run_edge_trends": (catalog.run_edge_trends, ref.RUN_EDGE_TRENDS_SQL),
    "day_buckets": (catalog.day_buckets, ref.DAY_BUCKETS_SQL),
    "rejected_tweets": (catalog.rejected_tweets, ref.REJECTED_TWEETS_SQL),
    "load_history_tier": (catalog.load_history_tier, ref.LOAD_HISTORY_TIER_SQL),
    "load_week_tier": (catalog.load_week_tier, ref.LOAD_WEEK_TIER_SQL),
    "load_tiers": (catalog.load_tiers, ref.LOAD_TIERS_SQL),
    "tier_compression": (catalog.tier_compression, ref.TIER_COMPRESSION_SQL),
    "load_day_tier": (catalog.load_day_tier, ref.LOAD_DAY_TIER_SQL),
    "keyed_export": (catalog.keyed_export, ref.KEYED_EXPORT_SQL),
    "day_snapshot": (catalog.day_snapshot, ref.DAY_SNAPSHOT_SQL),
    "history_upsert": (catalog.history_upsert, ref.HISTORY_UPSERT_SQL),
    "week_upsert": (catalog.week_upsert, ref.WEEK_UPSERT_SQL),
    "week_retention": (catalog.week_retention, ref.WEEK_RETENTION_SQL),
    "tier_freshness": (catalog.tier_freshness, ref.TIER_FRESHNESS_SQL),
    "late_arrival_profile": (catalog.late_arrival_profile, ref.LATE_ARRIVAL_PROFILE_SQL),
    "keyword_gap_report": (catalog.keyword_gap_report, ref.KEYWORD_GAP_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, tables, name):
    tables_dir, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), con, sql)


APPROX_EXACT_SQL = f"""
WITH {ref._POSTS_TO_HOURLY}
SELECT hour_ts::DATE AS day, count(DISTINCT keyword) AS keywords, sum(n)::BIGINT AS mentions
FROM hourly GROUP BY hour_ts::DATE
"""


def test_daily_distinct_estimates_within_five_percent(spark, tables):
    tables_dir, con = tables
    exact = {row[0]: (row[1], row[2]) for row in con.execute(APPROX_EXACT_SQL).fetchall()}
    got = {r["day"]: (r["keywords_est"], r["mentions"])
           for r in catalog.approx_distinct_keywords(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, (estimate, mentions) in got.items():
        keywords, exact_mentions = exact[day]
        assert mentions == exact_mentions
        assert abs(estimate - keywords) <= 0.05 * keywords
