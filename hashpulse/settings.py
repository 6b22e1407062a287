"""Runtime settings for large clusters.

The jobs leave partitioning to adaptive execution: the shuffle starts with
many partitions and AQE merges small ones to the advisory size, splits
skewed join and rebalance partitions, and turns a sort-merge join into a
broadcast join only when a side is measured small at run time.  These are
session SQL settings, so a job can apply them to the session it is given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for inputs in the tens of terabytes on hundreds of executors.
LARGE_CLUSTER = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings that must be given when the session starts: reliable checkpoints
# (the one-pass tier load writes one) are removed once nothing refers to them.
STARTUP = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply(spark: SparkSession, settings: dict[str, str] | None = None) -> None:
    """Set the given runtime SQL settings (``LARGE_CLUSTER`` by default) on a session."""
    for key, value in (settings or LARGE_CLUSTER).items():
        spark.conf.set(key, value)


def builder(app_name: str = "hashpulse") -> SparkSession.Builder:
    """A session builder with the startup and runtime settings for large clusters."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**STARTUP, **LARGE_CLUSTER}.items():
        b = b.config(key, value)
    return b
