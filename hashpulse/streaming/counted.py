"""Which posts a stream has counted already, however long ago.

A stream may deliver a post again after minutes or after months.  So each micro-batch
stores the posts that it counts, and leaves out those that an earlier one has stored::

    span=<n>/epoch=<micro-batch>/...

Post ids rise with time, and a span holds ids that lie close together.  A micro-batch
opens only the spans of its own posts: the latest ones, and those of any old post that
comes again.  Ids in any other order give the same results, but open more folders.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.sources import parts

#: Ids that differ only in so many lower bits share a span: nine hours of ids that count milliseconds from bit 22 on.
SPAN_BITS = 47


def _span() -> Column:
    return F.coalesce(F.shiftright("id", SPAN_BITS), F.lit(0))


def first_counted(posts: DataFrame, path: str, epoch: int, keys: list[str]) -> DataFrame:
    """Those ``posts`` that no micro-batch before ``epoch`` has counted, stored at ``path`` and read from there.

    Posts are the same if all ``keys`` are equal, nulls included; ``id`` is one of them,
    and ``posts`` holds each once.  A micro-batch that runs again replaces what it stored
    and finds the same posts.
    """
    spark = posts.sparkSession
    spans = sorted(r["span"] for r in posts.select(_span().alias("span")).distinct().collect())
    if not spans:
        return posts
    folders = f"{path}/span={{{','.join(map(str, spans))}}}"
    stored = spark.read.schema(posts.withColumns({"span": F.lit(0).cast("bigint"), "epoch": F.lit(0).cast("bigint")}).schema
                               ).option("basePath", path)
    new = posts
    if parts.exists(spark, folders, basePath=path):
        earlier = stored.parquet(folders).where(F.col("epoch") < epoch).select(*keys)
        same = reduce(and_, (F.col(f"new.{key}").eqNullSafe(F.col(f"earlier.{key}")) for key in keys))
        new = posts.alias("new").join(earlier.alias("earlier"), same, "left_anti")
    (new.withColumns({"span": _span(), "epoch": F.lit(epoch).cast("bigint")})
     .hint("rebalance", "span").sortWithinPartitions("span", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span", "epoch").parquet(path))
    if not parts.exists(spark, folders, basePath=path):
        return posts.limit(0)
    return stored.parquet(folders).where(F.col("epoch") == epoch).select(*posts.columns)
