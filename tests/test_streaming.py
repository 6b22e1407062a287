"""Streaming counts and tier feeds: posts count once however late they come again, restarts exact.

All posts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from hashpulse.plans import tiers
from hashpulse.streaming import hourly
from hashpulse.streaming.counted import first_counted
from tests.fixtures import TWEET_DDL, UTC, tags


def _post(id_, minute, received, *names, created="Wed Aug 21 06:%02d:00 +0000 2019"):
    return (id_, created % minute if "%" in created else created, "en", 1, "made-up",
            tags(*names), received, "hose_2019_08_21.tar/x.json.bz2")


def _at(hour, minute=0):
    return dt.datetime(2019, 8, 21, hour, minute, tzinfo=UTC)


BATCHES = [
    [_post(1, 1, _at(6, 5), "rain", "rain"),
     _post(2, 2, _at(6, 6), "rain"),
     _post(2, 2, _at(6, 7), "other")],            # later copy of id 2: ignored
    [_post(3, 3, _at(8, 59), "sun"),               # received 1:59 after the hour ends: kept
     _post(4, 4, _at(9, 0), "late"),               # exactly 2 hours after: late
     _post(1, 1, _at(9, 1), "rain")],              # redelivered: ignored
    [_post(5, 30, _at(10, 0), "fog", created="Wed Aug 21 09:%02d:00 +0000 2019"),
     _post(6, 0, _at(10, 1), "bad", created="junk")],
]


def _arrive(spark, scratch, source, i, rows):
    """The ``i``-th file of a stream."""
    stage = os.path.join(scratch, f"stage{i}")
    spark.createDataFrame(rows, TWEET_DDL).coalesce(1).write.parquet(stage)
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            os.replace(os.path.join(stage, name), os.path.join(source, f"{i:03d}.parquet"))


def test_stream_counts_survive_restart(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(source)
    stream = spark.readStream.schema(TWEET_DDL).option("maxFilesPerTrigger", 1).parquet(source)
    for i, rows in enumerate(BATCHES):
        _arrive(spark, scratch, source, i, rows)
        hourly.run_hourly_counts(stream, sink, ckpt)
    got = sorted((r["keyword"], r["hour_ts"].hour, r["n"])
                 for r in hourly.read_hourly_counts(spark, sink).collect())
    assert got == [("fog", 9, 1), ("rain", 6, 3), ("sun", 6, 1)]
    hourly.run_hourly_counts(stream, sink, ckpt)
    again = sorted((r["keyword"], r["hour_ts"].hour, r["n"])
                   for r in hourly.read_hourly_counts(spark, sink).collect())
    assert again == got


def test_tiers_count_a_post_once_and_move_on_with_the_stream(spark, scratch):
    source, ckpt = (os.path.join(scratch, p) for p in ("src", "ckpt"))
    layout = tiers.TierLayout(os.path.join(scratch, "tiers"))
    os.makedirs(source)
    stream = spark.readStream.schema(TWEET_DDL).option("maxFilesPerTrigger", 1).parquet(source)
    weeks_later = dt.datetime(2019, 10, 2, 7, 30, tzinfo=UTC)
    october = "Wed Oct 02 07:%02d:00 +0000 2019"
    batches = [[_post(1, 1, _at(6, 5), "rain", "rain"), _post(1 << 60, 2, _at(6, 6), "sun")],
               [_post(1, 1, weeks_later, "rain", "rain"), _post(1 << 60, 2, weeks_later, "sun"),
                _post(2, 3, weeks_later, "rain", created=october)],
               [_post(2, 3, weeks_later, "rain", created=october)]]
    held = []
    for i, rows in enumerate(batches):
        _arrive(spark, scratch, source, i, rows)
        hourly.feed_tiers(stream, layout, ckpt)
        held.append({name: sorted((r["keyword"], r["hour_ts"].month, r["n"]) for r in rows.collect()) for name, rows in (
            ("history", tiers.summed(tiers.read_runs(spark, layout.history))),
            ("week", tiers.summed(tiers.read_week_runs(spark, layout.week))))})
    august = [("rain", 8, 2), ("sun", 8, 1)]
    assert held[0] == {"history": august, "week": august}
    assert held[1] == held[2] == {"history": sorted([*august, ("rain", 10, 1)]), "week": [("rain", 10, 1)]}


def test_a_repeated_micro_batch_finds_the_same_posts(spark, scratch):
    path = os.path.join(scratch, "counted")

    def count(epoch, *rows):
        posts = spark.createDataFrame(rows, "id bigint, note string")
        return set(map(tuple, first_counted(posts, path, epoch, ["id"]).collect()))

    far = 1 << 60
    assert count(0) == set()
    assert count(1, (5, "a"), (far, None), (-3, "b"), (None, "c")) == {(-3, "b"), (5, "a"), (far, None), (None, "c")}
    second = (5, "other"), (6, "d"), (far, "late"), (None, "e")
    assert count(2, *second) == {(6, "d")}
    assert count(2, *second) == {(6, "d")}
    assert count(3, *second) == set()
