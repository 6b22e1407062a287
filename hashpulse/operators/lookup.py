"""Keyword lookups against the stored tiers, for many requested keywords at once.

A single request becomes a filter that Catalyst pushes towards the scan; a
set of requests becomes a semi join.  The join strategy is left to Spark:
adaptive execution measures both sides at run time and broadcasts the key
set only when it really is small, falling back to a shuffled join (with
skew splitting) otherwise, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashpulse.operators.stored import bucket_candidates
from hashpulse.functions.keys import bucket_day_label
from hashpulse.functions.time import parse_hour_label


def requested_keys(searches: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Distinct non-NULL requested keywords, unchanged (no trimming or case folding)."""
    keys = searches.select("keyword").where(F.col("keyword").isNotNull())
    if drop_empty:
        keys = keys.where(F.col("keyword") != "")
    return keys.distinct()


def lookup(tier_rows: DataFrame, keys: DataFrame, column: str = "keyword") -> DataFrame:
    """Rows of a tier whose keyword equals a requested key exactly."""
    return tier_rows.join(keys.withColumnRenamed("keyword", column), on=column, how="left_semi")


def regex_lookup(week_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Pattern lookup: a key matches every bucket whose key contains ``key + '-----'``.

    Suffix-sharing keywords mix (``rain`` also reads ``train``'s buckets).
    Each bucket lists the keywords it would match, which turns the
    containment test into an equi-join on that list.  For an hour given by
    several matched buckets, the greatest bucket key wins, then the greatest
    document id.
    """
    matched = bucket_candidates(week_docs).join(
        keys.select(F.col("keyword").alias("candidate")), on="candidate", how="inner")
    entries = matched.select(
        F.col("candidate").alias("keyword"), "bucket_key", "doc_id",
        bucket_day_label("bucket_key").alias("day_label"),
        F.explode("hours").alias("hour_key", "n"))
    points = entries.select(
        "keyword", "bucket_key", "doc_id", "n",
        parse_hour_label(F.concat_ws(" ", "day_label", "hour_key")).alias("hour_ts"))
    return (points.where(F.col("hour_ts").isNotNull() & F.col("n").isNotNull())
            .groupBy("keyword", "hour_ts")
            .agg(F.max_by("n", F.struct("bucket_key", "doc_id")).alias("n")))


def missing_keywords(searches: DataFrame, tier_keys: DataFrame) -> DataFrame:
    """Requested keywords a tier does not hold, with the number of missing searches.

    ``tier_keys`` lists ``(horizon, keyword)`` held by each tier.  A search
    misses when its keyword is NULL, its horizon names no tier, or the tier
    of its horizon lacks the keyword exactly.  NULL keywords form one row.
    Searches are counted per ``(keyword, horizon)`` before the join, so a
    keyword asked millions of times reaches the join as one row.
    """
    asked = (searches.groupBy("keyword", "horizon")
             .agg(F.count(F.lit(1)).alias("searches")))
    held = tier_keys.select("horizon", "keyword").distinct().withColumn("_held", F.lit(True))
    joined = asked.join(held, on=["horizon", "keyword"], how="left")
    return joined.where(F.col("_held").isNull()).select("keyword", "horizon", "searches")
