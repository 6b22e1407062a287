"""Stored tables whose parts are replaced behind readers' backs, all at once.

A part (a day of the week, a bucket of keywords) has two sides.  New contents go to the
side that readers don't see; then one small commit names the side of every part that
counts from now on, and what it replaced is emptied.  So a load writes only the parts
that it changes, readers see all of it or nothing, and a load that stops halfway leaves
the last complete contents.  However often a part is replaced, it has two folders::

    rows/<key>=<part>/side=<0 or 1>/   the data
    commits/                           one row for each load: the side of every part

Spark replaces only folders that get rows, so each replaced part gets one more row, of
nulls.  Readers leave out rows without a value in the first column, which no other row
may lack.  Only one load at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "seq bigint, sides map<int,int>"


def exists(spark: SparkSession, path: str, **options: str) -> bool:
    """Whether a table has been written at ``path``; any failure but a missing path is raised."""
    try:
        spark.read.schema("seq bigint").options(**options).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _last_commit(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The number of the last commit and each part's side; ``(0, {})`` before the first."""
    if not exists(spark, f"{path}/commits"):
        return 0, {}
    last = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits").agg(
        F.max_by(F.struct("seq", "sides"), "seq").alias("last")).first()["last"]
    return last["seq"], dict(last["sides"])


def _current(key: str, sides: dict[int, int]) -> Column:
    """Which partitions count; only these folders are opened."""
    by_side = [[part for part, own in sides.items() if own == side] for side in (0, 1)]
    return ((F.col("side") == 0) & F.col(key).isin(by_side[0])) | ((F.col("side") == 1) & F.col(key).isin(by_side[1]))


def read_parts(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """The rows of the last commit, with their part in the column ``key``; none before the first."""
    sides = _last_commit(spark, path)[1]
    if not sides:
        return spark.createDataFrame([], f"{schema}, {key} int")
    rows = spark.read.schema(f"{schema}, {key} int, side int").parquet(f"{path}/rows")
    return rows.where(_current(key, sides) & F.col(rows.columns[0]).isNotNull()).drop("side")


def replace_parts(rows: DataFrame, path: str, key: str, parts: list[int], sort_by: list[str],
                  options: dict[str, str]) -> None:
    """Make ``rows`` the whole contents of ``parts``, numbers in the column ``key``; other parts stay.

    A part without rows is empty from then on.  ``options`` are Parquet writer options.
    """
    spark = rows.sparkSession
    seq, sides = _last_commit(spark, path)
    target = {part: 1 - sides.get(part, 1) for part in parts}
    columns = [c for c in rows.columns if c != key]
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.select(*columns).schema]

    def write(sides_of: dict[int, int], what: DataFrame | None = None) -> None:
        places = spark.createDataFrame([(part,) for part in sides_of], f"{key} int").select(*nulls, key)
        places = places if what is None else what.select(*columns, key).unionByName(places)
        side = F.when(F.col(key).isin([p for p, s in sides_of.items() if s]), 1).otherwise(0)
        (places.withColumn("side", side).hint("rebalance", key).sortWithinPartitions(key, *sort_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
         .partitionBy(key, "side").parquet(f"{path}/rows"))

    write(target, rows.where(F.col(key).isin(parts)))
    spark.createDataFrame([(seq + 1, sides | target)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path}/commits")
    replaced = {part: sides[part] for part in parts if part in sides}
    if replaced:
        write(replaced)
