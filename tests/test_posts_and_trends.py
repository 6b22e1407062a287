"""The posts pipeline and trend measures on hand-made edge cases and properties."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashpulse.functions.time import ntz_literal
from hashpulse.operators import posts, trend
from hashpulse.plans import trends
from tests.fixtures import EDGE_SERIES, EDGE_TRENDS, edge_posts


def test_edge_series(spark):
    hourly = posts.hourly_counts(edge_posts(spark))
    series = {r["keyword"]: [(p["hour_ts"], p["n"]) for p in r["series"]]
              for r in posts.ordered_series(hourly).collect()}
    assert series == EDGE_SERIES


def test_edge_trends(spark):
    table = trend.trend_table(posts.hourly_counts(edge_posts(spark)))
    got = {r["keyword"]: tuple(r[c] for c in trend.TREND_COLUMNS) for r in table.collect()}
    assert got == EDGE_TRENDS


def test_rejects_are_set_aside(spark):
    rejected = posts.rejected_posts(posts.distinct_posts(edge_posts(spark)))
    assert sorted((r["id"], r["reason"]) for r in rejected.collect()) == [
        (9, "bad_time"), (10, "null_time"), (11, "bad_time")]


def test_laws_of_hourly_counts(spark):
    tweets = edge_posts(spark)
    hourly = posts.hourly_counts(tweets)
    mention_rows = posts.mentions(posts.distinct_posts(tweets))
    assert hourly.agg(F.sum("n")).first()[0] == mention_rows.count()
    assert hourly.where("n < 1").count() == 0
    repeated = tweets.unionByName(tweets.limit(3))
    assert sorted(posts.hourly_counts(repeated).collect()) == sorted(hourly.collect())


def test_labels_sort_by_time_not_text(spark):
    plotted = posts.plot_series(posts.hourly_counts(edge_posts(spark)))
    rain = plotted.where("keyword = 'rain'").first()
    assert rain["x"] == "'2019-8-21 6:00','2019-8-21 9:00','2019-8-21 10:00'"
    assert rain["y"] == "2,1,3"
    labelled = posts.labelled_series(posts.hourly_counts(edge_posts(spark)))
    assert [p["time"] for p in labelled.where("keyword = 'rain'").first()["occurances"]] == [
        "2019-8-21 6:00", "2019-8-21 9:00", "2019-8-21 10:00"]


def test_day_buckets_hold_all_counts(spark):
    hourly = posts.hourly_counts(edge_posts(spark))
    buckets = posts.day_buckets(hourly).collect()
    assert sum(sum(b["hours"].values()) for b in buckets) == 10
    rain = [b for b in buckets if b["bucket_key"] == "rain-----2019-8-21"][0]
    assert rain["hours"] == {"6:00": 2, "9:00": 1, "10:00": 3}


def _percent(base: int, last: int) -> float:
    exact = Fraction(100 * (last - base), base)
    tenths = abs(exact) * 10
    rounded = int(tenths) + (1 if tenths - int(tenths) >= Fraction(1, 2) else 0)
    return (rounded if exact >= 0 else -rounded) / 10 + 0.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_percent_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "base_n bigint, last_n bigint")
    got = [r[0] for r in df.select(trend.trend_percent()).collect()]
    assert got == [_percent(b, l) for b, l in pairs]
    assert all(str(v) != "-0.0" for v in got)


def test_percent_ties_and_signs(spark):
    df = spark.createDataFrame([(2000, 721), (8, 9), (16, 15), (3, 3), (0, 5), (None, 4)],
                               "base_n bigint, last_n bigint")
    got = [r[0] for r in df.select(trend.trend_percent()).collect()]
    assert got == [-64.0, 12.5, -6.3, 0.0, None, None]


def test_top_rising_matches_brute_force(spark):
    rows = [("k%d" % i, h, dt.datetime(2019, 8, 21, 0) + dt.timedelta(hours=j), (i * 7 + j * 3) % 11 + 1)
            for i in range(30) for h in ("day", "week") for j in range(3)]
    hourly = spark.createDataFrame(rows, "keyword string, horizon string, hour_ts timestamp_ntz, n bigint")
    table = trend.trend_table(hourly, keys=("keyword", "horizon"))
    top = trend.top_by_percent(table, 5)
    got = sorted((r["horizon"], r["rank"], r["keyword"]) for r in top.collect())
    expected = []
    for h in ("day", "week"):
        cand = [r for r in table.collect() if r["horizon"] == h and r["percent"] is not None]
        cand.sort(key=lambda r: (-r["percent"], -r["last_n"], r["keyword"]))
        expected += [(h, i + 1, r["keyword"]) for i, r in enumerate(cand[:5])]
    assert got == sorted(expected)


def test_horizons(spark):
    hourly = posts.hourly_counts(edge_posts(spark))
    table = trends.multi_horizon_trend(hourly, ntz_literal("2019-08-22 00:00"))
    got = {(r["keyword"], r["horizon"]): r["points"] for r in table.collect()}
    assert got[("rain", "day")] == 3 and got[("rain", "history")] == 3
    assert ("radar", "history") in got and got[("radar", "history")] == 1


@pytest.mark.parametrize("keyword,rows", [("rain", 3), ("nothing-like-this", 0)])
def test_single_keyword(spark, keyword, rows):
    table = trends.single_keyword_trend(edge_posts(spark), ntz_literal("2019-08-22 00:00"), keyword)
    assert table.count() == rows


def test_trend_options(spark):
    hourly = posts.hourly_counts(edge_posts(spark))
    first_base = {r["keyword"]: (r["base_n"], r["percent"], r["direction"])
                  for r in trend.trend_table(hourly, baseline=1).collect()}
    assert first_base["rain"] == (2, 50.0, "increased")
    assert first_base["Rain"] == (1, 0.0, "decreased")
    flat = {r["keyword"]: r["direction"]
            for r in trend.trend_table(hourly, flat_label="not changed").collect()}
    assert flat == {"rain": "increased", "radar": "not changed", "Rain": "decreased",
                    "train": "decreased"}
