"""Taking deleted posts out of tiers that have already counted them.

A count doesn't tell which posts are in it, so the load keeps the posts of each run
beside the tiers.  A withdrawal finds the runs that hold a deleted post and counts only
those again, from the posts that stay; all other runs are left alone.  Nothing is ever
subtracted, so a withdrawal that was stopped, or is done twice, ends the same way.
The stored posts are cut last: as long as they hold a deleted one, the work isn't done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.functions.series_json import series_to_object_json
from hashpulse.operators import posts
from hashpulse.operators.stored import decode_entries
from hashpulse.plans import tiers
from hashpulse.plans.tiers import TierLayout
from hashpulse.sources import parts
from hashpulse.sources.tables import checkpoint


def withdraw_posts(spark: SparkSession, layout: TierLayout, ids: DataFrame, as_of: Column) -> None:
    """Take the posts with these ``id`` out of every tier, every run and the stored posts.

    ``as_of`` is that of the last load; the week tier ends there.  An hour or keyword
    without other mentions leaves the tiers.  Ids that no stored post has change nothing.
    """
    ids = checkpoint(ids.select("id").where("id is not null").distinct())
    held = tiers.read_posts(spark, layout.posts)
    gone = checkpoint(held.join(ids, "id", "left_semi"))
    runs = gone.select("batch_id").distinct()
    names = [r["batch_id"] for r in runs.collect()]
    if not names:
        return
    # By name, so that only the folders of these runs are read.
    rest = checkpoint(held.where(F.col("batch_id").isin(names)).join(ids, "id", "left_anti"))
    counts = checkpoint(posts.count_mentions(posts.mentions(rest, keep=("batch_id",)), keys=("batch_id",)))
    tiers.write_history(counts, layout.history, runs=runs)
    tiers.write_week(counts, layout.week, as_of, runs=runs)
    if parts.exists(spark, layout.day):
        tiers.replace_day(checkpoint(_without(spark, layout, gone, ids)), layout.day)
    rejected = posts.rejected_posts(rest).select("batch_id", *posts.POST_COLUMNS, "reason")
    tiers.write_rejects(rejected, layout.rejected, runs=runs)
    tiers.write_posts(rest, layout.posts, runs=runs)


def _without(spark: SparkSession, layout: TierLayout, gone: DataFrame, ids: DataFrame) -> DataFrame:
    """The day tier's entries, with the hours that the posts in ``gone`` mention counted again without them.

    An entry keeps the hours it had; posts that came after it was written don't add to it.
    """
    entries = tiers.read_day(spark, layout.day)
    hours = decode_entries(entries.withColumnRenamed("keyword", "key"), keys=("key",)).withColumnRenamed("key", "keyword")
    touched = checkpoint(posts.mentions(gone).distinct().join(hours, ["keyword", "hour_ts"], "left_semi"))
    first, last = touched.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    if first is None:
        return entries
    # Stored posts have their hour, so that files of other days are skipped.
    held = tiers.read_posts(spark, layout.posts).where(F.col("hour_ts").between(F.lit(first), F.lit(last)))
    left = held.join(ids, "id", "left_anti").dropDuplicates(posts.POST_COLUMNS)
    again = posts.count_mentions(posts.mentions(left)).join(touched, ["keyword", "hour_ts"], "left_semi")
    counted = (hours.join(touched.withColumn("touched", F.lit(True)), ["keyword", "hour_ts"], "left")
               .join(again.withColumnRenamed("n", "again"), ["keyword", "hour_ts"], "left")
               .withColumn("n", F.when(F.col("touched"), F.least("n", F.coalesce("again", F.lit(0)))).otherwise(F.col("n")))
               .where("n > 0"))
    series = posts.ordered_series(counted).select("keyword", series_to_object_json("series").alias("cut"))
    changed = touched.select("keyword").distinct().withColumn("changed", F.lit(True))
    return (entries.join(changed, "keyword", "left").join(series, "keyword", "left")
            .where("changed is null or cut is not null")
            .select("keyword", F.when(F.col("changed"), F.col("cut")).otherwise(F.col("payload")).alias("payload"),
                    "written_at", "expires_at"))
