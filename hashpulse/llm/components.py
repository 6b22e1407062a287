"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashpulse.llm.staging import staged


def _towards_least(links: DataFrame, down: bool) -> DataFrame:
    """Tie neighbours of each node to its least neighbour: the larger ones, or (``down``) the smaller."""
    if not down:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    tied = links.join(least, "a")
    if down:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` ``(a, b)``; a component is named by its least node.

    Two star operations alternate until nothing changes: the larger neighbours
    of each node move to its least neighbour, then the smaller ones do.  Chains
    shorten by half each time, and no node's neighbours are ever gathered.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    seen = None
    while True:
        links = staged(_towards_least(_towards_least(links, down=False), down=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
