"""Reading the stored tiers back as flat hourly rows.

Three stores hold the counts in document shapes:

* history documents: one per keyword and store shard, with one inner list
  of ``(time label, count)`` per load run;
* seven-day buckets: one per keyword and day, keyed ``keyword-----day``,
  with an ``H:00`` to count map;
* the one-day cache: key to a JSON series, with a write time and expiry.

Each reader flattens its shape into ``(keyword, hour_ts, n)`` rows with
built-in array and map functions, so the documents are unpacked inside the
scan's tasks and only flat rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.functions.keys import (
    bucket_day, bucket_day_label, bucket_keyword, key_prefixes_before_separator)
from hashpulse.functions.series_json import decode_series_json, label_points
from hashpulse.functions.time import parse_hour_label


def split_bucket_keys(week_docs: DataFrame) -> DataFrame:
    """``doc_id``, the keyword and the day label of each bucket key, and the day."""
    return week_docs.select(
        "doc_id",
        bucket_keyword("bucket_key").alias("keyword"),
        bucket_day_label("bucket_key").alias("day_label"),
        bucket_day("bucket_key").alias("day"))


def bucket_entries(week_docs: DataFrame) -> DataFrame:
    """One row per map entry of each bucket: keyword, hour, count, bucket key and doc id."""
    entries = week_docs.select(
        "doc_id", "bucket_key",
        bucket_keyword("bucket_key").alias("keyword"),
        bucket_day_label("bucket_key").alias("day_label"),
        F.explode("hours").alias("hour_key", "n"))
    return (entries
            .select("doc_id", "bucket_key", "keyword", "n",
                    parse_hour_label(F.concat_ws(" ", "day_label", "hour_key")).alias("hour_ts"))
            .where(F.col("hour_ts").isNotNull() & F.col("n").isNotNull()
                   & F.col("keyword").isNotNull()))


def merge_day_buckets(week_docs: DataFrame) -> DataFrame:
    """One hourly row per keyword from the seven-day buckets.

    When several documents hold the same hour, the greatest bucket key and
    then the greatest document id wins; values are never summed.
    """
    return (bucket_entries(week_docs)
            .groupBy("keyword", "hour_ts")
            .agg(F.max_by("n", F.struct("bucket_key", "doc_id")).alias("n")))


def history_entries(history_docs: DataFrame) -> DataFrame:
    """One row per readable entry of each distinct run of each document."""
    runs = history_docs.select(
        "keyword",
        F.explode(F.array_distinct(F.transform("occurance", lambda r: F.array_sort(r))))
        .alias("run"))
    entries = runs.select("keyword", F.explode("run").alias("e")).select(
        "keyword", parse_hour_label(F.col("e.time")).alias("hour_ts"), F.col("e.count").alias("n"))
    return entries.where(F.col("hour_ts").isNotNull() & F.col("n").isNotNull()
                         & F.col("keyword").isNotNull())


def history_keywords(history_docs: DataFrame) -> DataFrame:
    """Keywords the history tier holds (at least one readable hour)."""
    return history_entries(history_docs).select("keyword").distinct()


def week_keywords(week_docs: DataFrame) -> DataFrame:
    """Keywords the seven-day tier holds (at least one readable hour)."""
    return bucket_entries(week_docs).select("keyword").distinct()


def history_docs_merge(history_docs: DataFrame) -> DataFrame:
    """One hourly row per keyword from the history documents.

    Documents of one keyword are merged across shards.  Inside a document,
    runs with the same entries (a replayed load) count once: each run is
    sorted and the runs are made distinct within the row, so no shuffle is
    needed for it.  Counts of one hour are summed over the remaining runs.
    """
    return (history_entries(history_docs)
            .groupBy("keyword", "hour_ts").agg(F.sum("n").alias("n")))


def live_at(entries: DataFrame, as_of: Column) -> Column:
    """An entry is live when written at or before ``as_of`` and not yet expired."""
    return ((entries["written_at"] <= as_of)
            & (entries["expires_at"].isNull() | (entries["expires_at"] > as_of)))


def day_entries_live(day_cache: DataFrame, as_of: Column) -> DataFrame:
    """Every cache row live at ``as_of``, unchanged, shards not merged."""
    return day_cache.where(live_at(day_cache, as_of))


def latest_entries(day_cache: DataFrame) -> DataFrame:
    """Per key the row with the greatest write time (ties: greatest payload)."""
    order = F.struct("written_at", "payload")
    return (day_cache.groupBy("key")
            .agg(F.max_by(F.struct("key", "payload", "written_at", "expires_at"), order)
                 .alias("e"))
            .select("e.*"))


def decode_entries(entries: DataFrame, keys: tuple[str, ...] = ("key", "written_at")) -> DataFrame:
    """One row per hour of each entry's payload; a repeated hour keeps its last count.

    Unreadable payloads and ``[]`` give no rows.
    """
    points = entries.select(*keys, F.explode(label_points(decode_series_json("payload")))
                            .alias("p"))
    return (points.groupBy(*keys, F.col("p.hour_ts").alias("hour_ts"))
            .agg(F.max_by(F.col("p.n"), F.col("p.pos")).alias("n")))


def day_cache_current(day_cache: DataFrame, as_of: Column) -> DataFrame:
    """Hourly rows of the winning live entry of every key at ``as_of``."""
    winners = latest_entries(day_entries_live(day_cache, as_of))
    decoded = decode_entries(winners, keys=("key",))
    return decoded.select(F.col("key").alias("keyword"), "hour_ts", "n")


def bucket_candidates(week_docs: DataFrame) -> DataFrame:
    """One row per bucket and every keyword a pattern lookup would match it with."""
    return week_docs.select(
        "doc_id", "bucket_key", "hours",
        F.explode(key_prefixes_before_separator("bucket_key")).alias("candidate"))
