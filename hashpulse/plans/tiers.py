"""Loading the three tiers: all history, the last seven days, the last day.

Layout under a tier root folder::

    history/batch_id=<run>/...            gzip Parquet, hourly counts per run
    week/rows/weekday=<n>/side=<n>/...    uncompressed Parquet, last 7 days only
    day/load_seq=<n>/...                  one entry per keyword and load
    quarantine/rejected/batch_id=<run>/   posts whose time does not read
    posts/batch_id=<run>/...              the posts counted, if they may be withdrawn later
    streamed_posts/span=<n>/epoch=<n>/... the posts counted from a stream

A run is one daily archive (the first path component of ``source_file``).
Loading a run again replaces exactly that run's rows, so a replay is idempotent;
readers sum ``n`` over runs.  The day tier keeps every load's entries under
an increasing ``load_seq``; readers take each key's entry from the latest
load, so keywords absent from a load keep their older entry.

The week tier has one partition for each day of the week (see
:mod:`hashpulse.sources.parts`).  Rows outside the seven-day window are never written to
it, and a load also rewrites the days that hold expired rows, so these leave storage.

:func:`load_tiers` reads the posts once.  A single pass turns each distinct
post of a run into "envelope" rows — one per hashtag mention, one copy of
the post when it falls in the last day (the day tier deduplicates across
runs), one when its time does not read — and one aggregate collapses them.
Only that aggregate, a small fraction of the input, is checkpointed; every
tier is written from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashpulse.functions.series_json import series_to_object_json
from hashpulse.functions.time import post_hour
from hashpulse.operators import posts
from hashpulse.sources import parts
from hashpulse.sources.schema import CLEAN_POST_DDL
from hashpulse.sources.tables import checkpoint

HISTORY_CODEC = "gzip"
WEEK_CODEC = "uncompressed"
DAY_CODEC = "snappy"
ENTRY_TTL_SECONDS = 86400

# A bloom filter on keyword lets single-keyword lookups skip row groups.  The
# adaptive writer (enabled globally; only keyword has a filter) sizes it from
# the keywords actually written; a fixed-size filter adds up to a megabyte to
# every small per-run file.
KEYWORD_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#keyword": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

RUN_TIER_SCHEMA = "keyword string, hour_ts timestamp_ntz, n bigint, batch_id string"
WEEK_TIER_SCHEMA = "batch_id string, keyword string, hour_ts timestamp_ntz, n bigint"
WEEK_COLUMNS = ["batch_id", "keyword", "hour_ts", "n"]
DAY_TIER_SCHEMA = ("keyword string, payload string, written_at timestamp, "
                   "expires_at timestamp, load_seq bigint")
REJECT_SCHEMA = f"{CLEAN_POST_DDL}, reason string, batch_id string"


@dataclass(frozen=True)
class TierLayout:
    """Folders of the three tiers and the quarantine under one root."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def week(self) -> str:
        return f"{self.root}/week"

    @property
    def day(self) -> str:
        return f"{self.root}/day"

    @property
    def rejected(self) -> str:
        return f"{self.root}/quarantine/rejected"

    @property
    def posts(self) -> str:
        return f"{self.root}/posts"

    @property
    def streamed(self) -> str:
        return f"{self.root}/streamed_posts"

    @property
    def run_log(self) -> str:
        return f"{self.root}/history_runs"


def archive_of(source_file: Column | str) -> Column:
    """The run a post was delivered in: the archive name before the first ``/``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "/", 1)


def in_window(ts: Column, as_of: Column, days: int) -> Column:
    return (ts >= as_of - F.expr(f"INTERVAL {days} DAYS")) & (ts < as_of)


# --- the single pass ------------------------------------------------------------

def envelope(tweets: DataFrame, as_of: Column, run: Column, lang: str = "en",
             week_only: bool = False, with_counts: bool = True,
             with_day: bool = True) -> DataFrame:
    """Aggregated envelope rows of one pass over the posts.

    ``kind`` is ``count`` (``batch_id, keyword, hour_ts, n``), ``day_post``
    (a distinct post of the last day, across runs) or ``reject``
    (``batch_id``, the post and the ``reason``).
    """
    base = (posts.distinct_posts(tweets.withColumn("batch_id", run), lang, keep=("batch_id",))
            .withColumn("hour_ts", post_hour("created_at")))
    post = F.struct("id", "created_at", "lang", "hashtags")
    null_post = F.lit(None).cast(post_type())

    def item(kind, batch, keyword, hour, body, reason):
        return F.struct(F.lit(kind).alias("kind"), batch.alias("batch_id"),
                        keyword.alias("keyword"), hour.alias("hour_ts"),
                        body.alias("post"), reason.alias("reason"))

    counted = F.col("hour_ts").isNotNull()
    if week_only:
        counted = counted & in_window(F.col("hour_ts"), as_of, 7)
    null_str = F.lit(None).cast("string")
    null_ts = F.lit(None).cast("timestamp_ntz")
    mentions = F.when(counted, F.transform(
        F.filter("hashtags", lambda t: t["text"].isNotNull()),
        lambda t: item("count", F.col("batch_id"), t["text"], F.col("hour_ts"), null_post, null_str)))
    day_copy = F.when(in_window(F.col("hour_ts"), as_of, 1), F.array(
        item("day_post", null_str, null_str, null_ts, post, null_str)))
    rejected = F.when(F.col("hour_ts").isNull(), F.array(
        item("reject", F.col("batch_id"), null_str, null_ts, post,
             F.when(F.col("created_at").isNull(), F.lit("null_time")).otherwise(F.lit("bad_time")))))
    empty = F.array().cast(
        "array<struct<kind:string,batch_id:string,keyword:string,hour_ts:timestamp_ntz,"
        f"post:{post_type()},reason:string>>")
    parts = [F.coalesce(rejected, empty)]
    if with_counts:
        parts.append(F.coalesce(mentions, empty))
    if with_day:
        parts.append(F.coalesce(day_copy, empty))
    items = F.concat(*parts)
    rows = base.select(F.explode(items).alias("e")).select("e.*")
    return (rows.groupBy("kind", "batch_id", "keyword", "hour_ts", "post", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def post_type() -> str:
    return ("struct<id:bigint,created_at:string,lang:string,"
            "hashtags:array<struct<indices:array<bigint>,text:string>>>")


def run_counts_of(env: DataFrame) -> DataFrame:
    return env.where(F.col("kind") == "count").select("batch_id", "keyword", "hour_ts", "n")


def rejects_of(env: DataFrame) -> DataFrame:
    return env.where(F.col("kind") == "reject").select("batch_id", "post.*", "reason")


def day_hourly_of(env: DataFrame) -> DataFrame:
    """Hourly counts of the last day's distinct posts, across runs."""
    day_posts = env.where(F.col("kind") == "day_post").select("post.*")
    return posts.count_mentions(posts.mentions(day_posts))


# --- writers ----------------------------------------------------------------------

def _write_partitioned(df: DataFrame, path: str, partition_by: list[str], codec: str,
                       sort_by: list[str]) -> None:
    """Write with dynamic partition overwrite: only the partitions present are replaced.

    The rebalance hint lets adaptive execution split a large run into several
    tasks and merge small ones, so file sizes stay even whatever the skew.
    """
    (df.hint("rebalance", *partition_by)
     .sortWithinPartitions(*partition_by, *sort_by)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", codec)
     .options(**KEYWORD_BLOOM_FILTER)
     .partitionBy(*partition_by)
     .parquet(path))


def _with_all(runs: DataFrame | None, rows: DataFrame) -> DataFrame:
    """``rows`` and one of nulls for each run in ``runs``, so that a run without rows is replaced too."""
    return rows if runs is None else rows.unionByName(runs.select("batch_id").distinct(), allowMissingColumns=True)


def write_history(run_counts: DataFrame, path: str, codec: str = HISTORY_CODEC,
                  runs: DataFrame | None = None) -> None:
    """Store per-run hourly counts in the history tier, replacing those runs.

    ``runs`` (``batch_id``) names the runs to replace if some of them have no counts.
    Each keyword's first two hours and its last one in a run are marked as its ``edge``
    and lie together, for :func:`read_run_edges`.
    """
    hours = Window.partitionBy("batch_id", "keyword").orderBy("hour_ts")
    edge = (F.row_number().over(hours) <= 2) | F.lead("hour_ts").over(hours).isNull()
    _write_partitioned(_with_all(runs, run_counts.select("batch_id", "keyword", "hour_ts", "n", edge.alias("edge"))),
                       path, ["batch_id"], codec, ["edge", "keyword", "hour_ts"])


def write_posts(run_posts: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Store the posts that runs have counted (``batch_id`` and the post), replacing those runs."""
    _write_partitioned(_with_all(runs, run_posts.select(
        "batch_id", *posts.POST_COLUMNS, post_hour("created_at").alias("hour_ts"))), path,
                       ["batch_id"], HISTORY_CODEC, ["hour_ts", "id"])


def _by_weekday(rows: DataFrame) -> DataFrame:
    return rows.select(*WEEK_COLUMNS, F.weekday("hour_ts").alias("weekday"))


def write_week(run_counts: DataFrame, path: str, as_of: Column, codec: str = WEEK_CODEC,
               runs: DataFrame | None = None) -> None:
    """Store the last seven days of per-run counts in the week tier, replacing those runs.

    Only days of the week that change are written: those with new rows, with rows of
    these runs from an earlier load, and with rows that are a week old by now.  A run is
    replaced whole, also on days it no longer has; ``runs`` (``batch_id``) names the runs
    if some of them have no counts.
    """
    spark = run_counts.sparkSession
    runs = (run_counts if runs is None else runs).select("batch_id").distinct()
    recent = _by_weekday(run_counts.where(in_window(F.col("hour_ts"), as_of, 7)))
    kept = F.col("hour_ts") >= as_of - F.expr("INTERVAL 7 DAYS")
    stored = parts.read_parts(spark, path, WEEK_TIER_SCHEMA, "weekday")
    ours = stored.join(runs, "batch_id", "left_semi")
    changed = (recent.select("weekday").union(stored.where(~kept).select("weekday"))
               .union(ours.select("weekday")).distinct().collect())
    _replace_weekdays(recent.unionByName(stored.where(kept).join(runs, "batch_id", "left_anti")), path,
                      sorted(r["weekday"] for r in changed), codec)


def _replace_weekdays(rows: DataFrame, path: str, weekdays: list[int], codec: str) -> None:
    parts.replace_parts(rows, path, "weekday", weekdays, ["batch_id", "keyword", "hour_ts"],
                        {"compression": codec, **KEYWORD_BLOOM_FILTER})


def write_week_rows(rows: DataFrame, path: str, codec: str = WEEK_CODEC) -> None:
    """Make these per-run rows the week tier's whole contents (no window)."""
    _replace_weekdays(_by_weekday(rows), path, list(range(7)), codec)


def write_rejects(rejects: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Set posts whose time does not read aside, by run."""
    _write_partitioned(_with_all(runs, rejects), path, ["batch_id"], "snappy", ["id"])


def next_load_seq(spark: SparkSession, path: str) -> int:
    """The sequence number of the next day-tier load (1 for an empty store)."""
    if not parts.exists(spark, path):
        return 1
    return (spark.read.schema(DAY_TIER_SCHEMA).parquet(path).agg(F.max("load_seq")).first()[0] or 0) + 1


def day_entries(day_hourly: DataFrame, written_at: Column) -> DataFrame:
    """One entry per keyword: the day's series as a JSON object, with a one-day expiry."""
    series = posts.ordered_series(day_hourly)
    return series.select(
        "keyword", series_to_object_json("series").alias("payload"),
        written_at.alias("written_at"),
        (written_at + F.expr(f"INTERVAL {ENTRY_TTL_SECONDS} SECONDS")).alias("expires_at"))


def replace_day(entries: DataFrame, path: str) -> None:
    """Make ``entries`` the day tier's whole contents, in the place of its last load."""
    spark = entries.sparkSession
    loads = [r["load_seq"] for r in spark.read.schema("load_seq bigint").parquet(path).distinct().collect()]
    emptied = spark.createDataFrame([(seq,) for seq in loads], "load_seq bigint")
    rows = entries.withColumn("load_seq", F.lit(max(loads)).cast("bigint")).unionByName(emptied, allowMissingColumns=True)
    _write_partitioned(rows, path, ["load_seq"], DAY_CODEC, ["keyword"])


def write_day(entries: DataFrame, path: str, load_seq: int) -> None:
    """Append one load's entries to the day tier under its own ``load_seq``."""
    (entries.withColumn("load_seq", F.lit(load_seq).cast("bigint"))
     .hint("rebalance", "load_seq")
     .sortWithinPartitions("keyword")
     .write.mode("append").option("compression", DAY_CODEC)
     .options(**KEYWORD_BLOOM_FILTER)
     .partitionBy("load_seq").parquet(path))


# --- readers ------------------------------------------------------------------------

def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-run rows ``(batch_id, keyword, hour_ts, n)`` of a history-shaped tier."""
    return spark.read.schema(RUN_TIER_SCHEMA).parquet(path).where("keyword is not null").select(
        "batch_id", "keyword", "hour_ts", "n")


def read_run_edges(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`read_runs` that all-time trends need: each run's first two hours and last one by keyword.

    A trend compares a keyword's second hour with its last.  Over all runs these are among
    the runs' own first two and last, with the counts of every run that has them, so the
    trends of old runs and a new one come from these rows without reading the other hours.
    """
    return spark.read.schema(f"{RUN_TIER_SCHEMA}, edge boolean").parquet(path).where("edge").select(
        "batch_id", "keyword", "hour_ts", "n")


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The posts that each run has counted."""
    return spark.read.schema(f"{CLEAN_POST_DDL}, hour_ts timestamp_ntz, batch_id string").parquet(path).where(
        "id is not null")


def read_week_runs(spark: SparkSession, path: str) -> DataFrame:
    """Per-run rows of the week tier."""
    return parts.read_parts(spark, path, WEEK_TIER_SCHEMA, "weekday").select(*WEEK_COLUMNS)


def summed(run_rows: DataFrame) -> DataFrame:
    """The reader view of a run-partitioned tier: ``n`` summed over runs."""
    return run_rows.groupBy("keyword", "hour_ts").agg(F.sum("n").alias("n"))


def read_day(spark: SparkSession, path: str) -> DataFrame:
    """The day tier's current entries: each keyword's entry from its latest load."""
    stored = spark.read.schema(DAY_TIER_SCHEMA).parquet(path).where("keyword is not null")
    order = F.struct("load_seq", "written_at", "payload")
    latest = stored.groupBy("keyword").agg(
        F.max_by(F.struct("keyword", "payload", "written_at", "expires_at"), order).alias("e"))
    return latest.select("e.*")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(path).where("reason is not null")


# --- jobs -----------------------------------------------------------------------------

def load_tiers(tweets: DataFrame, layout: TierLayout, as_of: Column, written_at: Column,
               tiers: tuple[str, ...] = ("history", "week", "day"),
               run: Column | None = None, lang: str = "en") -> None:
    """Load the requested tiers from one pass over the posts.

    Posts whose time does not read are set aside in the quarantine instead
    of failing the load.
    """
    spark = tweets.sparkSession
    run = archive_of("source_file") if run is None else run
    env = checkpoint(envelope(tweets, as_of, run, lang,
                              week_only=tiers == ("week",),
                              with_counts="history" in tiers or "week" in tiers,
                              with_day="day" in tiers))
    counts = run_counts_of(env)
    if "history" in tiers:
        write_history(counts, layout.history)
    if "week" in tiers:
        write_week(counts, layout.week, as_of)
    if "day" in tiers:
        write_day(day_entries(day_hourly_of(env), written_at), layout.day,
                  next_load_seq(spark, layout.day))
    write_rejects(rejects_of(env), layout.rejected)


def tier_contents(spark: SparkSession, layout: TierLayout) -> DataFrame:
    """Reader-visible contents of all three tiers as ``(tier, keyword, hour_ts, n)``."""
    from hashpulse.operators.stored import decode_entries
    history = summed(read_runs(spark, layout.history)).select(F.lit("history").alias("tier"), "*")
    week = summed(read_week_runs(spark, layout.week)).select(F.lit("week").alias("tier"), "*")
    entries = read_day(spark, layout.day).withColumnRenamed("keyword", "key")
    day = (decode_entries(entries, keys=("key",))
           .select(F.lit("day").alias("tier"), F.col("key").alias("keyword"), "hour_ts", "n"))
    return history.unionByName(week).unionByName(day)


def retain_week(spark: SparkSession, source: str, target: str, as_of: Column) -> None:
    """Rewrite the week tier to ``target`` keeping rows with ``hour_ts >= as_of - 7 days``.

    Expiry follows event time, not write time; rows at or after ``as_of``
    are kept.  The source folder is left untouched.
    """
    write_week_rows(read_week_runs(spark, source).where(F.col("hour_ts") >= as_of - F.expr("INTERVAL 7 DAYS")), target)


def compact_day(spark: SparkSession, source: str, target: str, as_of: Column) -> None:
    """Rewrite the day tier to ``target`` as a single load of its current, live entries.

    Each keyword keeps the entry a reader would see (latest load), dropped when
    it has expired by ``as_of`` (an instant); every past load folder is folded
    into one, so readers stop scanning the whole load history.  The source
    folder is left untouched.
    """
    current = read_day(spark, source)
    live = current.where(current["expires_at"].isNull() | (current["expires_at"] > as_of))
    write_day(live, target, 1)
