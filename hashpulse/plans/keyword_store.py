"""The all-history tier folded into one stored record per keyword.

The history tier has a folder for each run, so looking up one keyword opens every run.
Here keywords are dealt into buckets, each keyword has one record, and a lookup opens the
files of one bucket.  A record keeps what each run gave, next to the sums that lookups
read, so that a run that is loaded and folded again takes the place of its own counts.

Folding rewrites the store, in time that grows with the history; nightly loads go to the
history tier, and are folded in once in a while.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.functions.time import hour_label
from hashpulse.plans.tiers import HISTORY_CODEC, KEYWORD_BLOOM_FILTER
from hashpulse.sources import parts

#: Buckets of keywords.  A store keeps the number that it was first written with.
BUCKETS = 32
RECORD_SCHEMA = ("keyword string, hours map<string,bigint>, "
                 "runs array<struct<hour_ts:timestamp_ntz,given:array<struct<batch_id:string,n:bigint>>>>")


def _bucket(keyword, buckets: int):
    return F.pmod(F.xxhash64(keyword), F.lit(buckets)).cast("int")


def fold_runs(run_counts: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Add per-run hourly counts (``batch_id, keyword, hour_ts, n``) to the store at ``path``.

    Runs that the store already has are replaced whole.  Readers see the store as it was
    until the new one is complete.
    """
    spark = run_counts.sparkSession
    stored = parts.read_parts(spark, path, RECORD_SCHEMA, "bucket")
    given = (stored.select("keyword", F.explode("runs").alias("hour"))
             .select("keyword", "hour.hour_ts", F.explode("hour.given").alias("given"))
             .select("given.batch_id", "keyword", "hour_ts", "given.n")
             .join(run_counts.select("batch_id").distinct(), "batch_id", "left_anti"))
    # One entry for each hour, however many posts a keyword is in.
    hours = (given.unionByName(run_counts.select(*given.columns)).groupBy("keyword", "hour_ts")
             .agg(F.sum("n").alias("n"), F.collect_list(F.struct("batch_id", "n")).alias("given")))
    records = hours.groupBy("keyword").agg(
        F.array_sort(F.collect_list(F.struct("hour_ts", "n", "given"))).alias("hours"))
    records = records.select(
        "keyword", F.map_from_entries(F.transform("hours", lambda h: F.struct(hour_label(h["hour_ts"]), h["n"]))).alias("hours"),
        F.transform("hours", lambda h: F.struct(h["hour_ts"].alias("hour_ts"), h["given"].alias("given"))).alias("runs"),
        _bucket("keyword", buckets).alias("bucket"))
    parts.replace_parts(records, path, "bucket", list(range(buckets)), ["keyword"],
                        {"compression": HISTORY_CODEC, **KEYWORD_BLOOM_FILTER})


def read_keywords(spark: SparkSession, path: str, keywords: list[str] | None = None,
                  buckets: int = BUCKETS) -> DataFrame:
    """``keyword`` and ``hours``, a map of hour label to mentions: all records, or those of some ``keywords``.

    Keywords match exactly.  For some, only the files of their buckets are opened.
    """
    records = parts.read_parts(spark, path, RECORD_SCHEMA, "bucket")
    if keywords is not None:
        wanted = [F.lit(keyword) for keyword in keywords]
        records = records.where(F.col("bucket").isin([_bucket(keyword, buckets) for keyword in wanted])
                                & F.col("keyword").isin(wanted))
    return records.select("keyword", "hours")
