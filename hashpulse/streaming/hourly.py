"""Hourly mention counts and tier feeds from a live stream of posts.

Posts arrive in delivery (``received_at``) order.  Each micro-batch is aggregated with
built-in functions and compared with the posts that earlier ones counted (see
:mod:`hashpulse.streaming.counted`), so a post that comes again counts once, however
late it comes, and no state is kept for each id in memory.

Sinks are idempotent: each micro-batch writes what it counts under its own
epoch with dynamic partition overwrite, so a batch replayed after a restart
replaces itself and the checkpoint guarantees no batch is skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.functions.time import ntz_literal, ntz_micros, post_hour
from hashpulse.operators import posts as post_ops
from hashpulse.plans import tiers
from hashpulse.streaming.counted import first_counted


def first_deliveries(posts: DataFrame, lang: str = "en") -> DataFrame:
    """The earliest delivery of each id among posts with hashtags and a readable time.

    Returns ``id``, ``received_at``, ``hour_ts`` and ``tags``.  Of copies received at the
    same time, the one with the least hour and tags counts.
    """
    clean = (posts.where((F.col("lang") == lang) & (F.size("entities.hashtags") > 0))
             .select("id", "received_at", post_hour("created_at").alias("hour_ts"),
                     F.transform("entities.hashtags", lambda tag: tag["text"]).alias("tags"))
             .where("hour_ts is not null"))
    return (clean.groupBy("id").agg(F.min(F.struct("received_at", "hour_ts", "tags")).alias("first"))
            .select("id", "first.*"))


def timely_mentions(deliveries: DataFrame, late_after: timedelta = timedelta(hours=2)) -> DataFrame:
    """``(keyword, hour_ts)`` of deliveries received before ``late_after`` has passed since the end of their hour."""
    allowed = (late_after + timedelta(hours=1)) // timedelta(microseconds=1)
    return (deliveries.where(F.unix_micros("received_at") < ntz_micros("hour_ts") + allowed)
            .select(F.explode("tags").alias("keyword"), "hour_ts").where("keyword is not null"))


def run_hourly_counts(posts: DataFrame, sink: str, checkpoint: str,
                      late_after: timedelta = timedelta(hours=2)) -> None:
    """Process everything available now, then stop; rerun to pick up new data."""
    def write(batch: DataFrame, epoch: int) -> None:
        new = first_counted(first_deliveries(batch), f"{sink}/posts", epoch, ["id"])
        counts = post_ops.count_mentions(timely_mentions(new, late_after)).withColumn("epoch", F.lit(epoch).cast("bigint"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{sink}/counts"))

    query = (posts.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final counts: the sum over epochs of each ``(keyword, hour_ts)``."""
    stored = spark.read.schema("keyword string, hour_ts timestamp_ntz, n bigint, epoch bigint") \
        .parquet(f"{sink}/counts")
    return stored.groupBy("keyword", "hour_ts").agg(F.sum("n").alias("n"))


# --- continuous tier feed ------------------------------------------------------------

def _reached(batch: DataFrame, week: str) -> Column:
    """The time that the stream has reached: its latest delivery, and never before what the week tier holds."""
    start = datetime(1970, 1, 1)
    received = batch.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    stored = tiers.read_week_runs(batch.sparkSession, week).agg(F.max("hour_ts")).first()[0] or start
    return ntz_literal(str(max(start + timedelta(microseconds=received), stored + timedelta(hours=1))))


def feed_tiers(posts: DataFrame, layout: tiers.TierLayout, checkpoint: str, as_of: Column | None = None,
               lang: str = "en") -> None:
    """Feed history, week and day tiers from the post stream, one run per micro-batch.

    A post that was counted before is left out, however long ago that was, so runs are
    disjoint and tiers count each post once.  Each micro-batch is a run
    ``stream-<epoch>``: it replaces its own rows in history and week, and refreshes the
    day entries of every keyword it touched from the week tier's last day.  Day entries
    take the next place in the order that batch loads use too, so neither hides the
    other's keywords.  The week and the day end at ``as_of``, or else at the latest
    delivery so far, so that they move on with the stream.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        run = f"stream-{epoch:010d}"
        until = _reached(batch, layout.week) if as_of is None else as_of
        new = first_counted(post_ops.distinct_posts(batch, lang), layout.streamed, epoch, list(post_ops.POST_COLUMNS))
        counts = post_ops.count_mentions(
            post_ops.mentions(new.withColumn("batch_id", F.lit(run)), keep=("batch_id",)),
            keys=("batch_id",)).persist()
        tiers.write_history(counts, layout.history)
        tiers.write_week(counts, layout.week, until)
        touched = counts.select("keyword").distinct()
        recent = tiers.read_week_runs(spark, layout.week)
        day_rows = (tiers.summed(recent.where(tiers.in_window(F.col("hour_ts"), until, 1)))
                    .join(touched, "keyword", "left_semi"))
        entries = tiers.day_entries(day_rows, F.current_timestamp())
        tiers.write_day(entries, layout.day, tiers.next_load_seq(spark, layout.day))
        counts.unpersist()

    query = (posts.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
