"""Deleted posts leave the tiers, on posts made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from hashpulse.functions.time import ntz_literal, utc_literal
from hashpulse.operators import posts
from hashpulse.plans import tiers
from hashpulse.plans.withdrawal import withdraw_posts
from hashpulse.sources.archives import classify_lines
from tests.fixtures import edge_posts

AS_OF = "2019-08-22 00:00"


def _load(tweets, root):
    layout = tiers.TierLayout(root)
    run = tiers.archive_of("source_file")
    tiers.write_posts(posts.distinct_posts(tweets.withColumn("batch_id", run), keep=("batch_id",)), layout.posts)
    tiers.load_tiers(tweets, layout, ntz_literal(AS_OF), utc_literal(AS_OF))
    return layout


def _contents(spark, layout):
    return {(r["tier"], r["keyword"], r["hour_ts"].hour): r["n"] for r in tiers.tier_contents(spark, layout).collect()}


def test_withdrawn_posts_leave_every_tier(spark, scratch):
    layout = _load(edge_posts(spark), f"{scratch}/tiers")
    before = _contents(spark, layout)
    ids = spark.createDataFrame([(1,), (3,), (3,), (9,), (77,), (None,)], "id long")
    for _ in range(2):
        withdraw_posts(spark, layout, ids, ntz_literal(AS_OF))
        left = _contents(spark, layout)
        assert left == {("history", "rain", 9): 1, ("history", "rain", 10): 2, ("history", "radar", 1): 1,
                        ("week", "rain", 9): 1, ("week", "rain", 10): 2, ("day", "rain", 9): 1, ("day", "rain", 10): 2}
    assert all(n <= before[place] for place, n in left.items())
    assert sorted(r["id"] for r in tiers.read_rejects(spark, layout.rejected).collect()) == [10, 11]
    # Nothing of them is left on disk either: the second archive held only post 1.
    assert {r["id"] for r in spark.read.parquet(layout.posts).where("id is not null").collect()} == {2, 4, 8, 10, 11}
    assert spark.read.parquet(layout.history).where("keyword in ('Rain', 'train')").count() == 0
    assert spark.read.parquet(layout.day).where("keyword in ('Rain', 'train', 'radar')").count() == 0


def test_equals_a_load_without_the_posts(spark, scratch):
    tweets = edge_posts(spark)
    layout = _load(tweets, f"{scratch}/all")
    withdraw_posts(spark, layout, spark.createDataFrame([(2,), (4,)], "id long"), ntz_literal(AS_OF))
    without = _load(tweets.where(~F.col("id").isin(2, 4)), f"{scratch}/some")
    assert _contents(spark, layout) == _contents(spark, without)


def test_deletion_notices(spark):
    lines = ['{"delete":{"status":{"id":5,"user_id":1}}}', '{"delete":{"status":{"id":"6"}}}', '{"delete":{"status":{"id":7}',
             '{"delete":null}', '{"limit":{"track":8}}', '{"id":9,"created_at":"x","delete":{"status":{"id":10}}}', "[]", ""]
    rows = spark.createDataFrame([("line", "a", "a/m", n, line) for n, line in enumerate(lines)],
                                 "kind string, archive string, member string, line_no bigint, line string")
    found = {r["line_no"]: r["deleted_id"] for r in classify_lines(rows).where("deleted_id is not null").collect()}
    assert found == {0: 5, 5: 10}
