"""Tier loads: idempotent replays, disjoint runs, retention, snapshots, resumes."""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.sql import functions as F

from hashpulse.functions.time import ntz_literal, utc_literal
from hashpulse.operators import posts
from hashpulse.plans import runs, tiers
from hashpulse.sources import parts
from hashpulse.sources.export import DirectoryStore, export_keyed, new_export_id
from tests.fixtures import edge_posts

AS_OF = "2019-08-22 00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_is_idempotent_and_runs_are_per_archive(spark, scratch):
    layout = tiers.TierLayout(scratch)
    tweets = edge_posts(spark)
    for _ in range(2):
        tiers.load_tiers(tweets, layout, ntz_literal(AS_OF), utc_literal(AS_OF))
    history = tiers.read_runs(spark, layout.history)
    # the redelivered post counts again in its second archive
    assert history.where("batch_id = 'hose_2019_08_22.tar'").agg(F.sum("n")).first()[0] == 3
    view = tiers.summed(history)
    assert view.agg(F.sum("n")).first()[0] == 13
    rejected = tiers.read_rejects(spark, layout.rejected)
    assert sorted(r["id"] for r in rejected.collect()) == [9, 10, 11]


def test_day_tier_matches_global_counts(spark, scratch):
    layout = tiers.TierLayout(scratch)
    tweets = edge_posts(spark)
    tiers.load_tiers(tweets, layout, ntz_literal(AS_OF), utc_literal(AS_OF), tiers=("day",))
    entries = {r["keyword"]: r["payload"] for r in tiers.read_day(spark, layout.day).collect()}
    assert entries["rain"] == '{"2019-8-21 6:00":2,"2019-8-21 9:00":1,"2019-8-21 10:00":3}'
    assert set(entries) == {"rain", "Rain", "train", "radar"}


def test_day_snapshot_keeps_absent_keys(spark, scratch):
    layout = tiers.TierLayout(scratch)
    old = spark.createDataFrame(
        [("rain", "{}", None, None), ("sun", '{"2019-8-20 1:00":1}', None, None)],
        "keyword string, payload string, written_at timestamp, expires_at timestamp")
    tiers.write_day(old, layout.day, tiers.next_load_seq(spark, layout.day))
    tiers.load_tiers(edge_posts(spark), layout, ntz_literal(AS_OF), utc_literal(AS_OF), tiers=("day",))
    current = {r["keyword"]: r["payload"] for r in tiers.read_day(spark, layout.day).collect()}
    assert current["sun"] == '{"2019-8-20 1:00":1}'
    assert current["rain"].startswith('{"2019-8-21 6:00":2')


def test_week_retention_writes_a_new_location(spark, scratch):
    layout = tiers.TierLayout(scratch)
    tiers.load_tiers(edge_posts(spark), layout, ntz_literal(AS_OF), utc_literal(AS_OF), tiers=("week",))
    target = os.path.join(scratch, "kept")
    tiers.retain_week(spark, layout.week, target, ntz_literal("2019-08-28 08:00"))
    kept = tiers.read_week_runs(spark, target)
    assert {r["hour_ts"].hour for r in kept.collect()} == {9, 10}
    assert tiers.read_week_runs(spark, layout.week).count() > kept.count()


def test_resumed_load_equals_one_load(spark, scratch):
    tweets = edge_posts(spark)
    one = os.path.join(scratch, "one")
    runs.load_history_runs(tweets, f"{one}/h", f"{one}/log")
    two = os.path.join(scratch, "two")
    runs.load_history_runs(tweets, f"{two}/h", f"{two}/log", max_runs=1)
    # a stop while writing the second run left rows of the wrong run in its folder
    wrong = posts.run_hourly_counts(tweets, F.lit("hose_2019_08_22.tar"))
    tiers.write_history(wrong, f"{two}/h")
    assert _rows(runs.committed_view(spark, f"{two}/h", f"{two}/log")) != \
        _rows(runs.committed_view(spark, f"{one}/h", f"{one}/log"))
    loaded = runs.load_history_runs(tweets, f"{two}/h", f"{two}/log")
    assert loaded == ["hose_2019_08_22.tar"]
    assert _rows(runs.committed_view(spark, f"{two}/h", f"{two}/log")) == \
        _rows(runs.committed_view(spark, f"{one}/h", f"{one}/log"))
    assert runs.load_history_runs(tweets, f"{two}/h", f"{two}/log") == []


def test_keyed_export_sends_each_key_once(spark, scratch):
    records = spark.range(0, 1200, numPartitions=5).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
        F.col("id").cast("string").alias("value"))
    store = os.path.join(scratch, "store")
    export_keyed(records, functools.partial(DirectoryStore, store, new_export_id()), batch_size=100)
    changed = records.withColumn("value", F.concat(F.col("value"), F.lit("-new")))
    export_keyed(changed, functools.partial(DirectoryStore, store, new_export_id()), batch_size=100)
    back = DirectoryStore.read(spark, store)
    assert back.count() == 1200 and back.select("key").distinct().count() == 1200
    assert back.where(~F.col("value").endswith("-new")).count() == 0
    assert {r[0] for r in back.select("ttl_seconds").distinct().collect()} == {86400}


def test_compact_day_keeps_current_live_entries(spark, scratch):
    layout = tiers.TierLayout(scratch)
    old = spark.createDataFrame(
        [("sun", '{"2019-8-20 1:00":1}', None, None),
         ("fog", '{"2019-8-20 2:00":1}', None, None)],
        "keyword string, payload string, written_at timestamp, expires_at timestamp")
    tiers.write_day(old.withColumn("expires_at", F.lit(None).cast("timestamp")), layout.day, 1)
    tiers.load_tiers(edge_posts(spark), layout, ntz_literal(AS_OF), utc_literal(AS_OF), tiers=("day",))
    target = os.path.join(scratch, "day-compacted")
    tiers.compact_day(spark, layout.day, target, utc_literal("2019-08-22 12:00"))
    assert sorted(r["keyword"] for r in tiers.read_day(spark, target).collect()) == [
        "Rain", "fog", "radar", "rain", "sun", "train"]
    tiers.compact_day(spark, layout.day, target + "2", utc_literal("2019-08-23 12:00"))
    assert sorted(r["keyword"] for r in tiers.read_day(spark, target + "2").collect()) == ["fog", "sun"]


def test_week_load_replaces_whole_runs_and_expires_rows(spark, scratch):
    path = f"{scratch}/week"

    def load(rows, as_of):
        counts = spark.createDataFrame(rows, "batch_id string, keyword string, hour string, n bigint")
        counts = counts.selectExpr("batch_id", "keyword", "cast(hour as timestamp_ntz) as hour_ts", "n")
        tiers.write_week(counts, path, ntz_literal(as_of))
        return sorted((r["batch_id"], r["keyword"], str(r["hour_ts"]), r["n"])
                      for r in tiers.read_week_runs(spark, path).collect())

    load([("a", "rain", "2022-11-01 05:00:00", 2), ("a", "rain", "2022-11-02 05:00:00", 3),
          ("b", "sun", "2022-11-03 05:00:00", 1)], "2022-11-04 00:00")
    corrected = load([("a", "rain", "2022-11-02 05:00:00", 4)], "2022-11-04 00:00")
    assert corrected == [("a", "rain", "2022-11-02 05:00:00", 4), ("b", "sun", "2022-11-03 05:00:00", 1)]
    later = load([("c", "fog", "2022-11-09 05:00:00", 7)], "2022-11-10 00:00")
    assert later == [("b", "sun", "2022-11-03 05:00:00", 1), ("c", "fog", "2022-11-09 05:00:00", 7)]
    assert load([("d", "fog", "2022-11-09 05:00:00", 7)], "2022-12-20 00:00") == []


def test_week_load_leaves_no_old_rows_in_storage(spark, scratch):
    path = f"{scratch}/week"

    def counts(*rows):
        frame = spark.createDataFrame(rows, "batch_id string, keyword string, hour string, n bigint")
        return frame.selectExpr("batch_id", "keyword", "cast(hour as timestamp_ntz) as hour_ts", "n")

    def on_disk():
        rows = spark.read.schema(f"{tiers.WEEK_TIER_SCHEMA}, weekday int, side int").parquet(f"{path}/rows")
        return {(r["keyword"], r["hour_ts"].day) for r in rows.where("keyword is not null").collect()}

    tiers.write_week(counts(("a", "rain", "2022-11-01 05:00:00", 2), ("a", "sun", "2022-11-02 05:00:00", 3)), path,
                     ntz_literal("2022-11-04 00:00"))
    before = {f for _, _, names in os.walk(f"{path}/rows/weekday=2") for f in names}
    tiers.write_week(counts(("b", "fog", "2022-11-08 05:00:00", 1)), path, ntz_literal("2022-11-09 00:00"))
    assert on_disk() == {("sun", 2), ("fog", 8)}
    # Wednesday had nothing new and nothing expired, so its files are still the same.
    assert before and before == {f for _, _, names in os.walk(f"{path}/rows/weekday=2") for f in names}


def test_stopped_replacement_leaves_the_last_contents(spark, scratch, monkeypatch):
    def rows(n):
        return spark.createDataFrame([(n, part) for part in range(3)], "n int, part int")

    def replace(n, which):
        parts.replace_parts(rows(n), scratch, "part", which, ["n"], {})

    def read():
        return sorted(tuple(r) for r in parts.read_parts(spark, scratch, "n int", "part").collect())

    assert read() == []
    replace(1, [0, 1, 2])
    replace(2, [1])
    assert read() == [(1, 0), (1, 2), (2, 1)]
    monkeypatch.setattr(parts, "COMMIT_SCHEMA", "broken")
    with pytest.raises(Exception):
        replace(3, [0, 1, 2])
    monkeypatch.undo()
    assert read() == [(1, 0), (1, 2), (2, 1)]
    parts.replace_parts(rows(4).where("part = 0"), scratch, "part", [0, 1], ["n"], {})
    assert read() == [(1, 2), (4, 0)]
