"""From raw posts to hourly mention counts, the central table of the engine.

The chain is: keep four fields, keep one language, keep posts that carry
hashtags, drop redelivered posts, one row per hashtag entity, derive the
``(keyword, hour)`` mention, count per keyword and hour.  Each step is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
pushes the language filter and the column selection into the Parquet scan,
and the counting runs with a map-side partial aggregate: a hashtag used in a
tenth of all posts still ships only one partial row per hour from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.functions.keys import bucket_key
from hashpulse.functions.time import (
    day_label, hour_key, hour_label, parse_created_at, post_hour)

POST_COLUMNS = ["id", "created_at", "lang", "hashtags"]


def nested_projection(tweets: DataFrame) -> DataFrame:
    """Keep ``id``, ``created_at``, ``lang`` and ``entities.hashtags`` as ``hashtags``."""
    return tweets.select("id", "created_at", "lang",
                         F.col("entities.hashtags").alias("hashtags"))


def language_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language equals ``lang`` exactly; NULL languages drop out."""
    return posts.where(F.col("lang") == F.lit(lang))


def has_hashtags(posts: DataFrame) -> DataFrame:
    """Posts with at least one hashtag entity (NULL and empty lists drop out)."""
    return posts.where(F.size("hashtags") > 0)


def clean_posts(tweets: DataFrame, lang: str = "en",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Projected posts of one language that carry hashtags (repeats kept).

    ``keep`` names extra input columns carried along, such as the run a post
    was delivered in.
    """
    posts = tweets.select(*keep, "id", "created_at", "lang",
                          F.col("entities.hashtags").alias("hashtags"))
    return has_hashtags(language_filter(posts, lang))


def distinct_posts(tweets: DataFrame, lang: str = "en",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean posts, each distinct ``(id, created_at, lang, hashtags)`` once.

    A redelivered post that differs only in arrival time or archive member
    collapses; copies that differ in time or hashtags stay apart.  The
    distinct runs as a hash aggregate with a partial step before the
    shuffle, so a post repeated many times is collapsed map-side.
    """
    return clean_posts(tweets, lang, keep).dropDuplicates([*keep, *POST_COLUMNS])


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag entity, with its 0-based position, text and offsets."""
    exploded = posts.select(*keep, "id", "created_at",
                            F.posexplode("hashtags").alias("pos", "tag"))
    return exploded.select(
        *keep, "id", "created_at", "pos",
        F.col("tag.text").alias("tag_text"),
        F.get(F.col("tag.indices"), 0).alias("tag_start"),
        F.get(F.col("tag.indices"), 1).alias("tag_end"))


def mentions(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keyword, hour_ts)`` per hashtag entity of posts with a readable time.

    The keyword is the entity text unchanged.  Posts whose time does not
    read are left out here; :func:`rejected_posts` lists them.
    """
    tags = posts.select(*keep, post_hour("created_at").alias("hour_ts"),
                        F.explode("hashtags").alias("tag"))
    return (tags.select(*keep, F.col("tag.text").alias("keyword"), "hour_ts")
            .where(F.col("keyword").isNotNull() & F.col("hour_ts").isNotNull()))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts whose time is NULL (``null_time``) or does not read (``bad_time``)."""
    reason = (F.when(F.col("created_at").isNull(), F.lit("null_time"))
              .when(parse_created_at("created_at").isNull(), F.lit("bad_time")))
    return posts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def count_mentions(mention_rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``n`` mentions per ``(*keys, keyword, hour_ts)``; silent hours have no row."""
    return (mention_rows.groupBy(*keys, "keyword", "hour_ts")
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_counts(tweets: DataFrame, lang: str = "en") -> DataFrame:
    """Mentions per keyword and hour over all clean, distinct posts."""
    return count_mentions(mentions(distinct_posts(tweets, lang)))


def run_hourly_counts(tweets: DataFrame, run_column: Column,
                      lang: str = "en") -> DataFrame:
    """Hourly counts per load run: posts are made distinct within a run only.

    A post redelivered in another run counts again there, as a replayed or
    overlapping archive does when its run is loaded.
    """
    tagged = tweets.withColumn("batch_id", run_column)
    posts = distinct_posts(tagged, lang, keep=("batch_id",))
    return count_mentions(mentions(posts, keep=("batch_id",)), keys=("batch_id",))


def ordered_series(hourly: DataFrame, keys: tuple[str, ...] = ("keyword",)) -> DataFrame:
    """One row per keyword: ``points`` and the ``series`` of ``(hour_ts, n)`` in time order.

    A series holds one entry per hour with mentions, so its length is bounded
    by the hours in the span, not by the number of posts.
    """
    return (hourly.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("points"),
                 F.array_sort(F.collect_list(F.struct("hour_ts", "n"))).alias("series")))


def labelled_series(hourly: DataFrame) -> DataFrame:
    """One row per keyword: ``occurances`` of ``(time label, count)`` in time order."""
    series = ordered_series(hourly)
    return series.select("keyword", F.transform(
        "series", lambda p: F.struct(hour_label(p["hour_ts"]).alias("time"),
                                     p["n"].alias("count"))).alias("occurances"))


def plot_series(hourly: DataFrame) -> DataFrame:
    """Aligned chart lists per keyword: quoted hour labels and counts, comma-joined."""
    series = ordered_series(hourly)
    return series.select(
        "keyword", "points",
        F.array_join(F.transform("series", lambda p: F.concat(
            F.lit("'"), hour_label(p["hour_ts"]), F.lit("'"))), ",").alias("x"),
        F.array_join(F.transform("series", lambda p: p["n"].cast("string")), ",").alias("y"))


def keyword_count(hourly: DataFrame) -> DataFrame:
    """The number of distinct keywords with at least one mention."""
    return hourly.agg(F.count_distinct("keyword").alias("keywords"))


def day_buckets(hourly: DataFrame) -> DataFrame:
    """One record per keyword and day with an ``H:00`` to count map, keyed ``keyword-----day``."""
    rows = hourly.select("keyword", F.to_date("hour_ts").alias("day"), "hour_ts", "n")
    grouped = rows.groupBy("keyword", "day").agg(
        F.array_sort(F.collect_list(F.struct("hour_ts", "n"))).alias("points"))
    return grouped.select(
        bucket_key("keyword", "day").alias("bucket_key"), "keyword", "day",
        day_label("day").alias("day_label"),
        F.map_from_entries(F.transform("points", lambda p: F.struct(
            hour_key(p["hour_ts"]), p["n"]))).alias("hours"))


def daily_distinct_keywords(mention_rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per calendar day: estimated distinct keywords (HyperLogLog++) and exact mentions.

    The sketch merges map-side, so each task ships one small sketch per day
    whatever the number of keywords.
    """
    return (mention_rows.groupBy(F.to_date("hour_ts").alias("day"))
            .agg(F.approx_count_distinct("keyword", relative_error)
                 .cast("double").alias("keywords_est"),
                 F.count(F.lit(1)).alias("mentions")))
