"""Trend reports: every keyword at every horizon, a single keyword, the top
risers, and the answers to logged searches.

Horizons are windows of event time before ``as_of``: the day is
``[as_of - 1 day, as_of)``, the week ``[as_of - 7 days, as_of)`` and history
everything before ``as_of``.  Each hourly row is tagged with every horizon
it falls in by one ``explode``, so the three trends come from one scan and
one window pass instead of three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashpulse.operators import posts, stored, trend
from hashpulse.operators.trend import TREND_COLUMNS

HORIZONS = ("day", "week", "history")


def horizon_filter(hourly: DataFrame, horizon: str, as_of: Column) -> DataFrame:
    """Hourly rows inside one horizon before ``as_of`` (a ``timestamp_ntz``)."""
    ts = F.col("hour_ts")
    if horizon == "day":
        return hourly.where((ts >= as_of - F.expr("INTERVAL 1 DAY")) & (ts < as_of))
    if horizon == "week":
        return hourly.where((ts >= as_of - F.expr("INTERVAL 7 DAYS")) & (ts < as_of))
    if horizon == "history":
        return hourly.where(ts < as_of)
    raise ValueError(f"unknown horizon {horizon!r}; expected one of {HORIZONS}")


def tag_horizons(hourly: DataFrame, as_of: Column) -> DataFrame:
    """``(horizon, keyword, hour_ts, n)``: each hourly row once per horizon it falls in."""
    ts = F.col("hour_ts")
    before = ts < as_of
    tags = F.array(
        F.when(before & (ts >= as_of - F.expr("INTERVAL 1 DAY")), F.lit("day")),
        F.when(before & (ts >= as_of - F.expr("INTERVAL 7 DAYS")), F.lit("week")),
        F.when(before, F.lit("history")))
    return (hourly.where(before)
            .select(F.explode(F.filter(tags, lambda h: h.isNotNull())).alias("horizon"),
                    "keyword", "hour_ts", "n"))


def multi_horizon_trend(hourly: DataFrame, as_of: Column) -> DataFrame:
    """One trend row per keyword and horizon with at least one hour in it."""
    return trend.trend_table(tag_horizons(hourly, as_of), keys=("keyword", "horizon"))


def most_mentioned_keyword(hourly: DataFrame) -> DataFrame:
    """The keyword with most mentions (ties: smallest in binary order), one row."""
    totals = hourly.groupBy("keyword").agg(F.sum("n").alias("_total"))
    return totals.orderBy(F.desc("_total"), F.asc("keyword")).limit(1).select("keyword")


def single_keyword_trend(tweets: DataFrame, as_of: Column, keyword: str | None = None) -> DataFrame:
    """The day, week and history trend of one keyword from raw posts.

    With a keyword given, posts that do not carry it are dropped before the
    distinct, so only its posts are shuffled.  Without one, the most
    mentioned keyword is chosen from the full hourly counts.
    """
    if keyword is not None:
        carrying = tweets.where(F.exists(F.col("entities.hashtags"),
                                         lambda t: t["text"] == F.lit(keyword)))
        hourly = (posts.count_mentions(posts.mentions(posts.distinct_posts(carrying)))
                  .where(F.col("keyword") == F.lit(keyword)))
    else:
        all_hourly = posts.hourly_counts(tweets)
        # a single row: broadcasting it is bounded by construction
        hourly = all_hourly.join(F.broadcast(most_mentioned_keyword(all_hourly)), "keyword")
    return multi_horizon_trend(hourly, as_of).select("keyword", "horizon", *TREND_COLUMNS)


def top_rising_keywords(hourly: DataFrame, as_of: Column, k: int = 20) -> DataFrame:
    """Per horizon, the ``k`` keywords with the greatest percent change."""
    top = trend.top_by_percent(multi_horizon_trend(hourly, as_of), k, group="horizon")
    return top.select("horizon", F.col("rank").cast("int").alias("rank"), "keyword",
                      "percent", "base_n", "last_n", "direction")


def stored_trend(hourly: DataFrame) -> DataFrame:
    """Trend of every keyword over an already merged tier."""
    return trend.trend_table(hourly)


def trend_timeline(hourly: DataFrame, as_of: Column) -> DataFrame:
    """Each keyword's seven-day and all-time trend at every midnight up to ``as_of``.

    A keyword has a row for each midnight with one of its hours in the seven days
    before.  The last hour before that midnight then ends both trends, and the
    all-time base is the keyword's second hour, if it came before.  Of one day, only
    its first two hours and its last can be a base or an end, so only these are
    repeated for the seven midnights that see the day.  Everything after the
    counting runs on one partitioning by keyword.
    """
    series = Window.partitionBy("keyword").orderBy("hour_ts")
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    day = Window.partitionBy("keyword", "day")
    ends = (hourly.where(F.col("hour_ts") < as_of)
            .select("*", F.to_date("hour_ts").alias("day"),
                    F.nth_value(F.struct("hour_ts", "n"), 2).over(whole).alias("start"))
            .select("*", F.row_number().over(day.orderBy("hour_ts")).alias("nth"),
                    F.max("hour_ts").over(day).alias("last_of_day"))
            .where((F.col("nth") <= 2) | (F.col("hour_ts") == F.col("last_of_day"))))
    midnights = F.transform(F.sequence(F.lit(1), F.lit(7)),
                            lambda i: F.date_add("day", i).cast("timestamp_ntz"))
    seen = (ends.select("keyword", "hour_ts", "n", "start", F.explode(midnights).alias("day_end"))
            .where(F.col("day_end") <= as_of))
    week = trend.trend_table(seen, keys=("keyword", "day_end", "start"))
    started = F.when(F.col("start.hour_ts") < F.col("day_end"), F.col("start.n"))
    return week.withColumn("start_n", started).select(
        "keyword", "day_end", F.col("percent").alias("week_percent"), F.col("direction").alias("week_direction"),
        trend.trend_percent("start_n", "last_n").alias("history_percent"),
        trend.trend_direction("start_n", "last_n").alias("history_direction"))


def tier_keyword_trends(keys: DataFrame, contents: DataFrame) -> DataFrame:
    """Each requested keyword's trend in every tier, or a miss.

    ``keys`` holds distinct keywords; ``contents`` the tiers as readers see them
    (``tier, keyword, hour_ts, n``).  Only requested keywords are trended.
    """
    found = trend.trend_table(contents.join(keys, "keyword", "left_semi"), keys=("keyword", "tier"))
    asked = keys.select("keyword", F.explode(F.array(*map(F.lit, HORIZONS))).alias("tier"))
    return asked.join(found, ["keyword", "tier"], "left").select(
        "keyword", "tier", F.col("points").isNotNull().alias("found"), *TREND_COLUMNS)


#: A keyword's searches are spread over this many join keys.
SEARCH_SPREAD = 32


def _answers(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Searches left-joined to ``answers`` by ``keyword``, however often one keyword is asked.

    Each answer is repeated for every part of its keyword's searches, so that no
    task gets all searches of a popular one.  Answers are small: a few numbers each.
    """
    parts = F.sequence(F.lit(0), F.lit(SEARCH_SPREAD - 1))
    return (asked.withColumn("_part", F.pmod(F.xxhash64("search_id"), F.lit(SEARCH_SPREAD)).cast("int"))
            .join(answers.withColumn("_part", F.explode(parts)), ["keyword", "_part"], "left").drop("_part"))


def day_entry_trends(day_cache: DataFrame) -> DataFrame:
    """Every cache entry with its own series' trend, without its payload.

    ``entry`` numbers a keyword's entries by write time, then payload; entries
    whose payload holds no series have NULL measures.
    """
    written = Window.partitionBy("key").orderBy("written_at", "payload", "expires_at")
    entries = day_cache.select("key", "payload", "written_at", "expires_at", F.row_number().over(written).alias("entry"))
    measured = trend.trend_table(stored.decode_entries(entries, keys=("key", "entry")), keys=("key", "entry"))
    return (entries.drop("payload").join(measured, ["key", "entry"], "left")
            .withColumnRenamed("key", "keyword"))


def search_trends(searches: DataFrame, day_cache: DataFrame,
                  week_hourly: DataFrame, history_hourly: DataFrame) -> DataFrame:
    """Answer every logged search with the trend from the tier it asked for.

    ``day`` searches read the cache as it stood at the moment they were
    asked: the live entry with the latest write wins and its own series is
    trended.  ``week`` and ``history`` searches read the merged stored
    tiers.  A NULL or empty keyword, an unknown horizon or a keyword the tier
    lacks is a miss with ``found`` false and NULL measures.

    Only searched keywords are trended, each once; a popular keyword's searches
    are then spread over many tasks.
    """
    asked = searches.select("search_id", "keyword", "horizon", "asked_at")
    usable = F.col("keyword").isNotNull() & (F.col("keyword") != "")

    def wanted(horizon: str) -> DataFrame:
        return asked.where((F.col("horizon") == horizon) & usable)

    def searched(rows: DataFrame, horizon: str, column: str = "keyword") -> DataFrame:
        return rows.join(wanted(horizon).select(F.col("keyword").alias(column)).distinct(), column, "left_semi")

    live = (F.col("written_at") <= F.col("asked_at")) & (
        F.col("expires_at").isNull() | (F.col("expires_at") > F.col("asked_at")))
    entry = F.when(live, F.struct("entry", *TREND_COLUMNS))
    day_answers = (_answers(wanted("day"), day_entry_trends(searched(day_cache, "day", "key")))
                   .groupBy("search_id", "keyword", "horizon").agg(F.max(entry).alias("e"))
                   .select("search_id", "keyword", "horizon", *(F.col(f"e.{c}") for c in TREND_COLUMNS)))

    def tier_answers(horizon: str, hourly: DataFrame) -> DataFrame:
        return _answers(wanted(horizon), stored_trend(searched(hourly, horizon))).drop("asked_at")

    known = F.col("horizon").isin(*HORIZONS) & usable
    misses = asked.where(~F.coalesce(known, F.lit(False))).select("search_id", "keyword", "horizon")
    answers = (day_answers.unionByName(tier_answers("week", week_hourly))
               .unionByName(tier_answers("history", history_hourly))
               .unionByName(misses, allowMissingColumns=True))
    return answers.select("search_id", "keyword", "horizon",
                          F.col("points").isNotNull().alias("found"), *TREND_COLUMNS)


def tier_reconcile(week_hourly: DataFrame, history_hourly: DataFrame, as_of: Column) -> DataFrame:
    """Compare the seven-day tier with the history tier over the last seven days.

    Both sides are aggregated by ``(keyword, hour_ts)`` already, so the full
    outer join lines up their partitioning.
    """
    week = horizon_filter(week_hourly, "week", as_of).withColumnRenamed("n", "week_n")
    hist = horizon_filter(history_hourly, "week", as_of).withColumnRenamed("n", "history_n")
    both = week.join(hist, on=["keyword", "hour_ts"], how="full_outer")
    status = (F.when(F.col("week_n").isNull(), F.lit("history_only"))
              .when(F.col("history_n").isNull(), F.lit("week_only"))
              .when(F.col("week_n") == F.col("history_n"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("keyword", "hour_ts", "week_n", "history_n", status.alias("status"))
