"""Resumable history loads: one run per archive, recorded when complete.

A load walks the runs in archive-name order, a few runs per Spark job.
Each job writes its runs' partitions with dynamic partition overwrite and
only then appends the run names to the run log.  Readers see only logged
runs.  If the job stops anywhere — between runs or halfway through writing
one — starting it again with the same arguments skips logged runs and
rewrites the rest, replacing any partial files: the result equals one
uninterrupted load, with no run lost and none counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.operators import posts
from hashpulse.plans.tiers import archive_of, read_runs, summed, write_history
from hashpulse.sources import parts

RUN_LOG_SCHEMA = "batch_id string"


def logged_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """Names of completed runs (empty when nothing was logged yet); a log that cannot be read is an error."""
    if not parts.exists(spark, log_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def pending_runs(tweets: DataFrame, run: Column, log_path: str) -> list[str]:
    """Runs present in the input but not yet logged, in name order.

    The list holds one name per archive, so it stays small however large
    the archives are.
    """
    spark = tweets.sparkSession
    present = tweets.select(run.alias("batch_id")).distinct()
    todo = present.join(logged_runs(spark, log_path), "batch_id", "left_anti")
    return sorted(r["batch_id"] for r in todo.collect() if r["batch_id"] is not None)


def load_history_runs(tweets: DataFrame, tier_path: str, log_path: str,
                      run: Column | None = None, runs_per_job: int = 8,
                      max_runs: int | None = None, lang: str = "en") -> list[str]:
    """Load pending runs into the history tier; returns the runs loaded now.

    ``max_runs`` bounds the work of one invocation (the rest is left for the
    next one).
    """
    spark = tweets.sparkSession
    default_run = run is None
    run = archive_of("source_file") if run is None else run
    todo = pending_runs(tweets, run, log_path)
    if max_runs is not None:
        todo = todo[:max_runs]
    for start in range(0, len(todo), runs_per_job):
        chunk = todo[start:start + runs_per_job]
        chunk_rows = tweets.where(_prefilter(chunk) & run.isin(chunk)) if default_run \
            else tweets.where(run.isin(chunk))
        write_history(posts.run_hourly_counts(chunk_rows, run, lang), tier_path)
        spark.createDataFrame([(name,) for name in chunk], RUN_LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(log_path)
    return todo


def _prefilter(names: list[str]) -> Column:
    """``source_file`` prefix tests, which the Parquet scan can use to skip row groups."""
    test = F.lit(False)
    for name in names:
        test = test | F.col("source_file").startswith(f"{name}/")
    return test


def committed_view(spark: SparkSession, tier_path: str, log_path: str) -> DataFrame:
    """The reader view of the history tier over logged runs only."""
    runs = read_runs(spark, tier_path).join(logged_runs(spark, log_path), "batch_id", "left_semi")
    return summed(runs)
