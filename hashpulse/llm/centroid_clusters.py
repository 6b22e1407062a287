"""Clusters of vectors around centroids, in whole numbers and built-in expressions.

Every component is scaled and rounded down to a whole number, so that sums and
distances are exact and don't depend on the order in which tasks add them.  In each
round the centroids are literal arrays in the plan: an expression adds up the products
of components for each, the least pair of distance and number tells the cluster, and
one aggregate per cluster and component gives the next centroids.  Only those sums, one
row for each cluster, reach the driver, however many vectors a cluster has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.llm.staging import staged

#: Scaled components must be below this, so that squared distances fit 64 bits.
TOO_LARGE = 1 << 26


def whole_numbers(vectors: DataFrame, size: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``vector``: the components of ``embedding`` times ``scale``, rounded down, and its ``square``.

    Vectors that are null, have another number of components than ``size``, or have a
    null, non-finite or too large component (``TOO_LARGE`` after scaling) are left out.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.where((F.size("embedding") == size) & fits).select("vec_id", rounded.alias("vector"))
    return kept.withColumn("square", _added_up(F.transform("vector", lambda x: x * x)))


def _added_up(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """The least ``distance`` of ``vector`` to a centroid, and which ``cluster`` that is; the first among equals."""
    def distance(centroid: Sequence[int]) -> Column:
        # (x - y)^2 = x^2 - 2xy + y^2, where only the products differ from centroid to centroid.
        literal = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<long>")
        products = _added_up(F.zip_with("vector", literal, lambda x, y: x * y))
        return F.col("square") - 2 * products + sum(y * y for y in centroid)

    return F.array_min(F.array(*(
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    size = len(centroids[0])
    sums = (vectors.select(_nearest(centroids)["cluster"].alias("cluster"), "vector").groupBy("cluster")
            .agg(F.count("*").alias("n"), *(F.expr(f"sum(vector[{i}]) as sum_{i}") for i in range(size))))
    moved = list(centroids)
    for row in sums.collect():
        moved[row["cluster"]] = [row[f"sum_{i}"] // row["n"] for i in range(size)]
    return moved


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                      salt: str = "") -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving ``k`` centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other columns are
    left out, as are the vectors that :func:`whole_numbers` leaves out.  The first
    centroids are the vectors whose ``salt`` and ``vec_id`` have the smallest SHA-256; with
    fewer than ``k`` vectors there are fewer clusters.  Returns for each row ``vec_id``,
    ``cluster``, ``distance`` (squared, in whole numbers), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond 64 bits)
    and the final ``centroid``.  Repeated rows each count; rows without ``vec_id`` are
    clustered too, but are first centroids only if there are no others.
    """
    vectors = staged(whole_numbers(vectors, size, scale), "vectors")
    order = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    centroids = [r["vector"] for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]
    if not centroids:
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "cast(vector as array<long>) as centroid")
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if moved == centroids:
            break
        centroids = moved
    found = staged(vectors.select("vec_id", _nearest(centroids).alias("nearest")).select("vec_id", "nearest.*"), "clusters")
    sums = {r["cluster"]: r["inertia"] for r in
            found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in sums.values() else sum(sums.values())
    clusters = found.sparkSession.createDataFrame(
        [(i, sums.get(i, 0), total if total is None or total < 1 << 63 else None, c) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
