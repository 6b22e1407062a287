"""The record store of keywords: folding in any order, replaced runs, and lookups that open one bucket."""

from __future__ import annotations

import os

import pytest

from hashpulse.operators.trend import trend_table
from hashpulse.plans import keyword_store as store
from hashpulse.plans import tiers

RUNS = [("a", "rain", "2022-11-01 05:00:00", 2), ("a", "sun", "2022-11-01 06:00:00", 1),
        ("b", "rain", "2022-11-01 05:00:00", 3), ("b", "rain", "2022-11-02 11:00:00", 4), ("b", "Rain", "2022-11-02 11:00:00", 1)]


@pytest.fixture()
def counts(spark):
    def build(rows):
        frame = spark.createDataFrame(rows, "batch_id string, keyword string, hour string, n bigint")
        return frame.selectExpr("batch_id", "keyword", "cast(hour as timestamp_ntz) as hour_ts", "n")
    return build


def _records(spark, path, *args):
    return {r["keyword"]: r["hours"] for r in store.read_keywords(spark, path, *args, buckets=4).collect()}


def test_folding(spark, scratch, counts):
    store.fold_runs(counts(RUNS), f"{scratch}/once", buckets=4)
    want = {"rain": {"2022-11-1 5:00": 5, "2022-11-2 11:00": 4}, "Rain": {"2022-11-2 11:00": 1}, "sun": {"2022-11-1 6:00": 1}}
    assert _records(spark, f"{scratch}/once") == want
    for run in ("b", "a", "b"):
        store.fold_runs(counts([r for r in RUNS if r[0] == run]), f"{scratch}/steps", buckets=4)
    assert _records(spark, f"{scratch}/steps") == want
    store.fold_runs(counts([("a", "fog", "2022-11-01 05:00:00", 7)]), f"{scratch}/steps", buckets=4)
    assert _records(spark, f"{scratch}/steps") == {
        "rain": {"2022-11-1 5:00": 3, "2022-11-2 11:00": 4}, "Rain": {"2022-11-2 11:00": 1}, "fog": {"2022-11-1 5:00": 7}}


def test_lookup_opens_one_bucket(spark, scratch, counts):
    store.fold_runs(counts(RUNS), scratch, buckets=4)
    own = spark.range(1).select(store._bucket(store.F.lit("sun"), 4)).first()[0]
    for folder, _, names in os.walk(f"{scratch}/rows"):
        for name in names:
            if f"bucket={own}/" not in f"{folder}/" and name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as file:  # a read of it would fail
                    file.write(b"damaged by the test")
    assert _records(spark, scratch, ["sun"]) == {"sun": {"2022-11-1 6:00": 1}}


def test_trends_from_the_edges_of_runs(spark, scratch, counts):
    rows = [(run, word, f"2022-11-{day:02d} {hour:02d}:00:00", 1 + (7 * day + hour * len(word)) % 9)
            for run, first in (("a", 1), ("b", 2), ("c", 2)) for word in ("x", "yy", "zzz")
            for day in range(first, first + 2) for hour in range(len(run + word), 24, 2 + len(word))]
    tiers.write_history(counts(rows), scratch)
    edges = tiers.read_run_edges(spark, scratch)
    assert edges.count() == 27 < len(rows)
    whole, few = (sorted(map(tuple, trend_table(tiers.summed(r)).drop("points").collect()))
                  for r in (tiers.read_runs(spark, scratch), edges))
    assert whole == few and len(whole) == 3
