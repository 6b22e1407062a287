"""Clusters of vectors against a plain implementation, on small vectors made up here."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from hashpulse.llm.centroid_clusters import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(vectors: list[tuple[int, list[float]]], k: int, rounds: int) -> dict[int, tuple]:
    whole = [(n, [math.floor(1024 * x) for x in v]) for n, v in vectors]
    order = sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in whole if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {n: nearest(v) for n, v in whole}
    sums = [sum(d for d, i in found.values() if i == c) for c in range(len(centroids))]
    return {n: (i, d, sums[i], sum(sums), centroids[i]) for n, (d, i) in found.items()}


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float]]]:
    draw = random.Random(5)
    middles = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(3)]
    drawn = [[round((x + draw.gauss(0, 0.2)) * 64) / 64 for x in middles[n % 3]] for n in range(80)]
    return list(enumerate([*drawn, *[drawn[7]] * 30]))


def test_clusters_equal_plain_ones(spark, vectors):
    odd = [(900, None), (901, [1.0]), (902, [0.0, None, 0.0, 0.0]), (903, [0.0, float("nan"), 0.0, 0.0]),
           (904, [0.0, float("inf"), 0.0, 0.0]), (905, [1e30, 0.0, 0.0, 0.0]), (906, [])]
    rows = spark.createDataFrame([(n, v, "clash") for n, v in [*vectors, *odd]], SCHEMA).repartition(3)
    for rounds in (0, 2, 10):
        found = centroid_clusters(rows, k=5, rounds=rounds, size=4, salt="3:").collect()
        assert {r["vec_id"]: tuple(r)[1:] for r in found} == _plain(vectors, 5, rounds)


def test_few_repeated_and_unnamed_vectors(spark):
    rows = [(1, [0.0, 0.0], ""), (1, [0.0, 0.0], ""), (None, [2.0, 0.0], ""), (2, [1.0, 0.0], "")]
    found = centroid_clusters(spark.createDataFrame(rows, SCHEMA), k=8, rounds=3, size=2, scale=1).collect()
    assert len(found) == 4 and {r["distance"] for r in found} == {0} and {r["inertia"] for r in found} == {0}
    assert centroid_clusters(spark.createDataFrame([], SCHEMA), size=2).collect() == []
