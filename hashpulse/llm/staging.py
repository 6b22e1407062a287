"""Tables that an operator writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.sources.tables import new_work_dir


#: Whether Spark deletes what a query has shuffled as soon as the query ends.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """``rows``, written once to the shared work folder and read from there.

    What follows neither computes them again nor depends on the executors
    that did.  So the shuffled data behind them are dropped at once; else they would
    stay on the executors' disks until the driver happens to collect garbage.
    """
    folder = f"{new_work_dir(rows.sparkSession, purpose)}/rows"
    conf = rows.sparkSession.conf
    before = conf.get(DROP_SHUFFLED, "false")
    conf.set(DROP_SHUFFLED, "true")
    try:
        rows.write.option("compression", codec).parquet(folder)
    finally:
        conf.set(DROP_SHUFFLED, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: What is sent to every executor at most.
SMALL_BYTES = 32 << 20


def _row_bytes(rows: DataFrame) -> Column:
    """About what a row takes in an executor's memory."""
    sizes = {"string": F.octet_length, "binary": F.octet_length, "array": lambda column: 8 * F.size(column)}
    total = F.lit(32)
    for field in rows.schema:
        measure = sizes.get(field.dataType.typeName())
        total = total + (F.lit(8) if measure is None else F.coalesce(measure(F.col(field.name)), F.lit(0)))
    return total


def small(keys: DataFrame, size: int = SMALL_BYTES) -> DataFrame:
    """``keys`` with a hint to broadcast them, if they are measured to take ``size`` bytes at most; else as they are.

    For staged keys, so that the larger side of a join need not be shuffled; beyond the
    bound Spark shuffles both sides.
    """
    taken = keys.agg(F.sum(_row_bytes(keys).cast("long"))).first()[0] or 0
    return F.broadcast(keys) if taken <= size else keys
