"""Ready-to-run jobs, one per report, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables (``tweets.parquet``,
``history_docs.parquet``, ...).  Every job returns a lazy DataFrame; jobs
that store tiers or reports write them under a fresh folder of the shared
root (see :func:`hashpulse.sources.tables.new_work_dir`) and return what
they read back.  Default times are the end of the current data span.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashpulse.functions import sql as sql_functions
from hashpulse.functions.keys import bucket_key as make_bucket_key
from hashpulse.functions.series_json import series_to_object_json, series_to_pairs_json
from hashpulse.functions.time import (
    day_label, hour_label, ntz_literal, ntz_micros, parse_created_at, post_hour, utc_literal)
from hashpulse.operators import lookup, posts, related, stored
from hashpulse.operators import trend as trend_ops
from hashpulse.plans import keyword_store
from hashpulse.plans import tiers as t
from hashpulse.plans import trends
from hashpulse.plans.tiers import TierLayout, archive_of
from hashpulse.sources.codecs import table_codec
from hashpulse.sources.export import DirectoryStore, export_keyed, new_export_id
from hashpulse.sources.report import read_report, write_report
from hashpulse.sources.schema import CLEAN_POST_DDL
from hashpulse.sources.tables import new_work_dir, read_table

DEFAULT_AS_OF = "2022-11-30 00:00"
DEFAULT_CACHE_AS_OF = "2022-11-30 12:00"


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.hourly_counts(_tweets(spark, tables_dir))


# --- posts to hourly counts -------------------------------------------------

def nested_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four post fields the trend work reads, one row per post row."""
    return posts.nested_projection(_tweets(spark, tables_dir))


def language_filter(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Projected posts in one language (exact match), repeats kept."""
    return posts.language_filter(posts.nested_projection(_tweets(spark, tables_dir)), lang)


def has_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected posts that carry at least one hashtag entity, repeats kept."""
    return posts.has_hashtags(posts.nested_projection(_tweets(spark, tables_dir)))


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean English posts with hashtags, each distinct four-field row once."""
    return posts.distinct_posts(_tweets(spark, tables_dir))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag entity of each clean post."""
    return posts.explode_hashtags(posts.distinct_posts(_tweets(spark, tables_dir)))


def mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(keyword, hour_ts)`` per hashtag entity of each clean post with a readable time."""
    return posts.mentions(posts.distinct_posts(_tweets(spark, tables_dir)))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per keyword and hour: the central table of the engine."""
    return _hourly(spark, tables_dir)


def keyword_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's hourly counts as one time-ordered series."""
    return posts.ordered_series(_hourly(spark, tables_dir))


def keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct keywords with at least one mention."""
    return posts.keyword_count(_hourly(spark, tables_dir))


def day_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts grouped into the seven-day store's keyword-day records."""
    return posts.day_buckets(_hourly(spark, tables_dir))


def plot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lists per keyword: quoted hour labels and counts."""
    return posts.plot_series(_hourly(spark, tables_dir))


def approx_distinct_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hashtags per day (within 5%, typically about 1%) and exact mentions."""
    mention_rows = posts.mentions(posts.distinct_posts(_tweets(spark, tables_dir)))
    return posts.daily_distinct_keywords(mention_rows, relative_error=0.01)


def horizon_scan(spark: SparkSession, tables_dir: str, horizon: str = "week",
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly counts inside one horizon (day, week or history) before ``as_of``."""
    return trends.horizon_filter(_hourly(spark, tables_dir), horizon, ntz_literal(as_of))


# --- scalar functions over posts --------------------------------------------

def hashtag_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag entity's text as the keyword, unchanged, with its position."""
    tweets = _tweets(spark, tables_dir)
    return (tweets.select("id", F.posexplode("entities.hashtags").alias("pos", "tag"))
            .select("id", "pos", F.col("tag.text").alias("keyword")))


def parse_created_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post time parsed to a wall-clock timestamp, NULL when malformed."""
    tweets = _tweets(spark, tables_dir)
    return tweets.select("id", "created_at", parse_created_at("created_at").alias("created_ts"))


def hour_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour and its unpadded label for every post with a well-formed time."""
    tweets = _tweets(spark, tables_dir)
    rows = tweets.select("id", "created_at", post_hour("created_at").alias("hour_ts"))
    return (rows.where(F.col("hour_ts").isNotNull())
            .select("id", "created_at", "hour_ts", hour_label("hour_ts").alias("label")))


def day_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unpadded day label of every hourly count."""
    return _hourly(spark, tables_dir).select(
        "keyword", "hour_ts", day_label("hour_ts").alias("day_label"))


def bucket_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day store's bucket key of every hourly count."""
    return _hourly(spark, tables_dir).select(
        "keyword", "hour_ts", make_bucket_key("keyword", "hour_ts").alias("bucket_key"))


def split_bucket_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword, day label and day recovered from each stored bucket key."""
    return stored.split_bucket_keys(read_table(spark, tables_dir, "week_docs"))


def sql_tweet_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tweet_time(created_at)`` called from SQL text over the posts."""
    sql_functions.register_sql_functions(spark)
    _tweets(spark, tables_dir).createOrReplaceTempView("tweets")
    return spark.sql("SELECT id, created_at, tweet_time(created_at) AS label FROM tweets")


def sql_get_hash_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``get_hash_tag(entity)`` called from SQL text on every hashtag entity."""
    sql_functions.register_sql_functions(spark)
    _tweets(spark, tables_dir).createOrReplaceTempView("tweets")
    return spark.sql(
        "SELECT id, pos, get_hash_tag(tag) AS keyword "
        "FROM tweets LATERAL VIEW posexplode(entities.hashtags) t AS pos, tag")


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's filter-and-distinct statement run as SQL text over a ``tweets`` view."""
    _tweets(spark, tables_dir).createOrReplaceTempView("tweets")
    return spark.sql(
        "SELECT DISTINCT id, created_at, lang, entities.hashtags FROM tweets "
        "WHERE lang = 'en' AND size(entities.hashtags) > 0")


# --- trend measures from raw posts --------------------------------------------

def trend_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's baseline (second hour) and last hour over all history."""
    return trend_ops.trend_endpoints(_hourly(spark, tables_dir)).select(
        "keyword", "points", "base_hour", "base_n", "last_hour", "last_n")


def trend_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed percent change from baseline to last hour per keyword."""
    ends = trend_ops.trend_endpoints(_hourly(spark, tables_dir))
    return ends.select("keyword", "base_n", "last_n",
                       trend_ops.trend_percent().alias("percent"))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``increased`` or ``decreased`` per keyword."""
    ends = trend_ops.trend_endpoints(_hourly(spark, tables_dir))
    return ends.select("keyword", trend_ops.trend_direction().alias("direction"))


def trend_holding_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart colour's up-or-down reading per keyword."""
    ends = trend_ops.trend_endpoints(_hourly(spark, tables_dir))
    return ends.select("keyword", trend_ops.trend_holding().alias("holding"))


def multi_horizon_trend(spark: SparkSession, tables_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every keyword's trend at the day, week and all-history horizons."""
    return trends.multi_horizon_trend(_hourly(spark, tables_dir), ntz_literal(as_of))


def single_keyword_trend(spark: SparkSession, tables_dir: str, keyword: str | None = None,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One keyword's trend at each horizon; by default the most mentioned keyword."""
    return trends.single_keyword_trend(_tweets(spark, tables_dir), ntz_literal(as_of), keyword)


def top_rising_keywords(spark: SparkSession, tables_dir: str, k: int = 20,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` fastest-rising keywords per horizon."""
    return trends.top_rising_keywords(_hourly(spark, tables_dir), ntz_literal(as_of), k)


def trend_timeline(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every keyword's seven-day and all-time trend from day to day, to see when it turned."""
    return trends.trend_timeline(_hourly(spark, tables_dir), ntz_literal(as_of))


def related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hashtags are used together, and in how many posts."""
    return related.related_keywords(_tweets(spark, tables_dir))


# --- stored tiers ---------------------------------------------------------------

def _history_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.history_docs_merge(read_table(spark, tables_dir, "history_docs"))


def _week_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.merge_day_buckets(read_table(spark, tables_dir, "week_docs"))


def _day_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "day_cache")


def history_docs_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history documents as one hourly series per keyword."""
    return _history_hourly(spark, tables_dir)


def merge_day_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored seven-day buckets as one hourly series per keyword."""
    return _week_hourly(spark, tables_dir)


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's stored hours with labels, ranked by the time they denote."""
    hourly = _history_hourly(spark, tables_dir)
    order = Window.partitionBy("keyword").orderBy("hour_ts")
    return hourly.select("keyword", "hour_ts", hour_label("hour_ts").alias("label"),
                         F.row_number().over(order).alias("pos"))


def day_expiry(spark: SparkSession, tables_dir: str,
               as_of: str = DEFAULT_CACHE_AS_OF) -> DataFrame:
    """Cache entries still live at ``as_of`` (UTC), unchanged."""
    return stored.day_entries_live(_day_cache(spark, tables_dir), utc_literal(as_of))


def day_cache_current(spark: SparkSession, tables_dir: str,
                      as_of: str = DEFAULT_CACHE_AS_OF) -> DataFrame:
    """The hourly series of each key's winning live cache entry at ``as_of``."""
    return stored.day_cache_current(_day_cache(spark, tables_dir), utc_literal(as_of))


def series_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cache payload decoded into hourly rows, all shards and times."""
    return stored.decode_entries(_day_cache(spark, tables_dir)).select(
        "key", "written_at", "hour_ts", "n")


def series_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's series as JSON text, in pair form and object form."""
    series = posts.ordered_series(_hourly(spark, tables_dir))
    return series.select("keyword", series_to_pairs_json("series").alias("pairs"),
                         series_to_object_json("series").alias("object"))


def history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword's trend over the stored history tier."""
    return trends.stored_trend(_history_hourly(spark, tables_dir))


def week_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword's trend over the stored seven-day tier."""
    return trends.stored_trend(_week_hourly(spark, tables_dir))


def day_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_CACHE_AS_OF) -> DataFrame:
    """Every cached keyword's trend at ``as_of``."""
    return trends.stored_trend(day_cache_current(spark, tables_dir, as_of))


def tier_reconcile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Differences between the stored seven-day tier and history over the last week."""
    return trends.tier_reconcile(_week_hourly(spark, tables_dir),
                                 _history_hourly(spark, tables_dir), ntz_literal(as_of))


# --- lookups --------------------------------------------------------------------

def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "searches")


def day_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cache series of every requested keyword, exact and case-sensitive."""
    keys = lookup.requested_keys(_searches(spark, tables_dir))
    return lookup.lookup(day_cache_current(spark, tables_dir), keys)


def week_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day series of every requested keyword, by exact keyword."""
    keys = lookup.requested_keys(_searches(spark, tables_dir))
    return lookup.lookup(_week_hourly(spark, tables_dir), keys)


def history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-history series of every requested keyword, by exact keyword."""
    keys = lookup.requested_keys(_searches(spark, tables_dir))
    return lookup.lookup(_history_hourly(spark, tables_dir), keys)


def week_regex_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern lookup of requested keywords in the seven-day buckets (suffixes mix)."""
    keys = lookup.requested_keys(_searches(spark, tables_dir), drop_empty=True)
    return lookup.regex_lookup(read_table(spark, tables_dir, "week_docs"), keys)


def missing_keywords(spark: SparkSession, tables_dir: str,
                     as_of: str = DEFAULT_CACHE_AS_OF) -> DataFrame:
    """Requested keywords the tier of their horizon lacks, with how often each was asked."""
    day = day_cache_current(spark, tables_dir, as_of).select("keyword").distinct()
    week = stored.week_keywords(read_table(spark, tables_dir, "week_docs"))
    history = stored.history_keywords(read_table(spark, tables_dir, "history_docs"))
    held = (day.select(F.lit("day").alias("horizon"), "keyword")
            .unionByName(week.select(F.lit("week").alias("horizon"), "keyword"))
            .unionByName(history.select(F.lit("history").alias("horizon"), "keyword")))
    return lookup.missing_keywords(_searches(spark, tables_dir), held)


def search_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged search answered from the tier it asked for, or a miss."""
    return trends.search_trends(_searches(spark, tables_dir), _day_cache(spark, tables_dir),
                                _week_hourly(spark, tables_dir), _history_hourly(spark, tables_dir))


# --- tiers, reports and exports ---------------------------------------------------

def _layout(spark: SparkSession, purpose: str):
    return TierLayout(new_work_dir(spark, purpose))


def load_history_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history tier (one run per archive, gzip) and read the stored rows back."""
    layout = _layout(spark, "history-tier")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(DEFAULT_AS_OF),
                 utc_literal(DEFAULT_AS_OF), tiers=("history",))
    return t.read_runs(spark, layout.history)


def load_week_tier(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the seven-day tier before ``as_of`` (uncompressed, by day) and read it back."""
    layout = _layout(spark, "week-tier")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of), utc_literal(as_of),
                 tiers=("week",))
    return t.read_week_runs(spark, layout.week)


def load_day_tier(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                  written_at: str | None = None) -> DataFrame:
    """Load the one-day cache entries at ``as_of`` and read the current entries back."""
    layout = _layout(spark, "day-tier")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of),
                 utc_literal(written_at or as_of), tiers=("day",))
    return t.read_day(spark, layout.day)


def load_tiers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load all three tiers in one pass and return their reader-visible contents."""
    layout = _layout(spark, "tiers")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of), utc_literal(as_of))
    return t.tier_contents(spark, layout)


def history_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history tier, fold its runs into one record per keyword, and read the records back."""
    layout = _layout(spark, "keyword-store")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(DEFAULT_AS_OF),
                 utc_literal(DEFAULT_AS_OF), tiers=("history",))
    keyword_store.fold_runs(t.read_runs(spark, layout.history), f"{layout.root}/keywords")
    return keyword_store.read_keywords(spark, f"{layout.root}/keywords")


def run_edge_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history tier and trend every keyword from the few hours of each run that a trend needs."""
    layout = _layout(spark, "run-edges")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(DEFAULT_AS_OF),
                 utc_literal(DEFAULT_AS_OF), tiers=("history",))
    return trend_ops.trend_table(t.summed(t.read_run_edges(spark, layout.history))).drop("points")


def tier_keyword_trends(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the tiers, then look every searched keyword up in each and report its trend there, or a miss."""
    keys = lookup.requested_keys(_searches(spark, tables_dir), drop_empty=True)
    return trends.tier_keyword_trends(keys, load_tiers(spark, tables_dir, as_of))


def rejected_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts whose time does not read, written to a quarantine table and read back."""
    path = new_work_dir(spark, "rejected") + "/rejected"
    write_report(posts.rejected_posts(posts.distinct_posts(_tweets(spark, tables_dir))), path)
    return read_report(spark, path, f"{CLEAN_POST_DDL}, reason string")


def tweet_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's labelled, time-ordered series, written as a Parquet report and read back."""
    return parquet_report(spark, tables_dir, rewrites=1)


def parquet_report(spark: SparkSession, tables_dir: str, rewrites: int = 2) -> DataFrame:
    """The labelled series report written (and rewritten) in overwrite mode, read back."""
    path = new_work_dir(spark, "report") + "/series"
    series = posts.labelled_series(_hourly(spark, tables_dir))
    for _ in range(rewrites):
        write_report(series, path)
    return read_report(spark, path)


def history_upsert(spark: SparkSession, tables_dir: str, run_id: str = "posts") -> DataFrame:
    """Stored history documents plus a new run of all posts, upserted (replays included)."""
    layout = _layout(spark, "history-upsert")
    t.write_history(_history_hourly(spark, tables_dir).withColumn("batch_id", F.lit("stored")),
                    layout.history)
    new_run = _hourly(spark, tables_dir).withColumn("batch_id", F.lit(run_id))
    for _ in range(2):
        t.write_history(new_run, layout.history)
    return t.summed(t.read_runs(spark, layout.history))


def week_upsert(spark: SparkSession, tables_dir: str, run_id: str = "posts",
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored week buckets plus a new run's last seven days, upserted (replays included)."""
    layout = _layout(spark, "week-upsert")
    cut = ntz_literal(as_of)
    t.write_week(_week_hourly(spark, tables_dir).withColumn("batch_id", F.lit("stored")),
                 layout.week, cut)
    new_run = _hourly(spark, tables_dir).withColumn("batch_id", F.lit(run_id))
    for _ in range(2):
        t.write_week(new_run, layout.week, cut)
    return t.summed(t.read_week_runs(spark, layout.week))


def day_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored cache refreshed by a new load: new keys take the new entry, others keep theirs."""
    layout = _layout(spark, "day-snapshot")
    old = stored.latest_entries(_day_cache(spark, tables_dir)).withColumnRenamed("key", "keyword")
    t.write_day(old, layout.day, t.next_load_seq(spark, layout.day))
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of), utc_literal(as_of),
                 tiers=("day",))
    return t.read_day(spark, layout.day).withColumnRenamed("keyword", "key")


def tier_compression(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The codec found in each stored tier's files and the number of rows read back."""
    layout = _layout(spark, "compression")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of), utc_literal(as_of),
                 tiers=("history", "week"))
    history = table_codec(spark, layout.history, t.RUN_TIER_SCHEMA)
    week = table_codec(spark, f"{layout.week}/rows", t.WEEK_TIER_SCHEMA, "batch_id is not null")
    return (history.select(F.lit("history").alias("tier"), "codec", "rows")
            .unionByName(week.select(F.lit("week").alias("tier"), "codec", "rows")))


def week_retention(spark: SparkSession, tables_dir: str, as_of: str = "2022-12-02 00:00") -> DataFrame:
    """Rewrite the stored week tier without rows older than seven days before ``as_of``."""
    layout = _layout(spark, "retention")
    source = _week_hourly(spark, tables_dir).withColumn("batch_id", F.lit("stored"))
    t.write_week_rows(source, layout.week)
    kept_path = layout.root + "/week-retained"
    t.retain_week(spark, layout.week, kept_path, ntz_literal(as_of))
    return t.summed(t.read_week_runs(spark, kept_path))


def keyed_export(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Send each day-tier entry to a key-value store from the executors; read what arrived."""
    layout = _layout(spark, "export")
    t.load_tiers(_tweets(spark, tables_dir), layout, ntz_literal(as_of), utc_literal(as_of),
                 tiers=("day",))
    records = t.read_day(spark, layout.day).select(F.col("keyword").alias("key"),
                                                   F.col("payload").alias("value"))
    store_root = layout.root + "/store"
    export_keyed(records, functools.partial(DirectoryStore, store_root, new_export_id()),
                 ttl_seconds=t.ENTRY_TTL_SECONDS)
    return DirectoryStore.read(spark, store_root)


# --- operations reports -------------------------------------------------------------

def tier_freshness(spark: SparkSession, tables_dir: str,
                   as_of: str = DEFAULT_CACHE_AS_OF) -> DataFrame:
    """Per stored tier: keywords held, oldest and newest hour, to spot stalled loads.

    The day tier counts the entries live at ``as_of`` (UTC).
    """
    def summary(name: str, hourly: DataFrame) -> DataFrame:
        return hourly.agg(F.count_distinct("keyword").alias("keywords"),
                          F.min("hour_ts").alias("oldest_hour"),
                          F.max("hour_ts").alias("newest_hour")).select(
            F.lit(name).alias("tier"), "keywords", "oldest_hour", "newest_hour")
    return (summary("history", _history_hourly(spark, tables_dir))
            .unionByName(summary("week", _week_hourly(spark, tables_dir)))
            .unionByName(summary("day", day_cache_current(spark, tables_dir, as_of))))


def late_arrival_profile(spark: SparkSession, tables_dir: str, late_hours: int = 2) -> DataFrame:
    """Per archive: clean posts by their first delivery, how many arrived ``late_hours`` or more after their hour
    ended, and the late share, to tune the streaming lateness rule."""
    tweets = _tweets(spark, tables_dir).withColumn("archive", archive_of("source_file"))
    clean = posts.clean_posts(tweets, keep=("archive", "received_at")).select(
        "id", "received_at", "archive", post_hour("created_at").alias("hour_ts"))
    delivery = F.struct("received_at", "archive", "hour_ts")
    clean = (clean.where(F.col("hour_ts").isNotNull()).groupBy("id")
             .agg(F.min(delivery).alias("first")).select("first.*"))
    limit_us = (late_hours + 1) * 3600 * 1_000_000
    late = F.unix_micros("received_at") >= ntz_micros("hour_ts") + F.lit(limit_us)
    return (clean.groupBy("archive")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(late, 1)).alias("late_posts"))
            .withColumn("late_share", F.round(F.col("late_posts") / F.col("posts"), 6)))


def keyword_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: observed hours, hours from the first to the baseline (second)
    point, and the largest and median gap between consecutive observed hours.

    Trends compare the last hour with the second observed one; a large first
    gap shows how far from the series start that baseline sits.  One window
    pass over the hourly rows, which are bounded by the hours in the span.
    """
    hourly = _hourly(spark, tables_dir)
    order = Window.partitionBy("keyword").orderBy("hour_ts")
    gaps = hourly.select(
        "keyword", F.row_number().over(order).alias("pos"),
        (F.timestamp_diff("HOUR", F.lag("hour_ts").over(order), F.col("hour_ts"))).alias("gap"))
    return gaps.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.when(F.col("pos") == 2, F.col("gap"))).alias("baseline_gap_hours"),
        F.max("gap").alias("max_gap_hours"),
        F.median("gap").alias("median_gap_hours"))
