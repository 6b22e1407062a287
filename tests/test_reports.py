"""Reports over posts and tiers against rows stated by hand and the laws that join them."""

from __future__ import annotations

import bz2
import datetime as dt
import io
import json
import os
import tarfile

from hashpulse.functions.time import ntz_literal, utc_literal
from hashpulse.operators import posts
from hashpulse.operators.related import related_keywords
from hashpulse.plans import archive_load, catalog, tiers, trends
from hashpulse.sources.archives import read_ingested
from tests.fixtures import TWEET_DDL, edge_posts, post, tags

HOURLY = "keyword string, hour_ts timestamp_ntz, n bigint"


def test_related_keywords(spark):
    when = "Wed Aug 21 06:31:07 +0000 2019"
    rows = [post(20, when, "en", tags("b", "a", "a", "c")), post(20, when, "en", tags("b", "a", "d")),
            post(21, "junk", "en", tags("a", "b")), post(22, when, "es", tags("a", "b")), post(23, when, "en", tags("a"))]
    got = {tuple(r) for r in related_keywords(spark.createDataFrame(rows, TWEET_DDL)).collect()}
    # c and d are in different copies of one post, so they are no pair
    assert got == {("a", "b", 2, 3, 2), ("a", "c", 1, 3, 1), ("b", "c", 1, 2, 1), ("a", "d", 1, 3, 1), ("b", "d", 1, 2, 1)}


def test_timeline_by_hand(spark):
    hours = [("rain", dt.datetime(2022, 11, 1, 5), 9), ("rain", dt.datetime(2022, 11, 1, 6), 10),
             ("rain", dt.datetime(2022, 11, 9, 7), 2), ("rain", dt.datetime(2022, 11, 9, 8), 3),
             ("rain", dt.datetime(2022, 11, 10, 1), 6)]
    table = trends.trend_timeline(spark.createDataFrame(hours, HOURLY), ntz_literal("2022-11-11 00:00"))
    got = {r["day_end"].day: tuple(r)[2:] for r in table.collect()}
    first_week = {day: (0.0, "decreased", 0.0, "decreased") for day in range(2, 9)}
    assert got == first_week | {10: (0.0, "decreased", -70.0, "decreased"), 11: (100.0, "increased", -40.0, "decreased")}


def test_timeline_equals_the_report_of_each_midnight(spark, sf0001):
    hourly = posts.hourly_counts(spark.read.parquet(f"{sf0001}/tweets.parquet")).cache()
    timeline = trends.trend_timeline(hourly, ntz_literal("2022-11-30 00:00")).cache()
    for day in ("2022-10-02", "2022-10-20", "2022-11-14", "2022-11-30"):
        report = {(r["keyword"], r["horizon"]): (r["percent"], r["direction"])
                  for r in trends.multi_horizon_trend(hourly, ntz_literal(f"{day} 00:00")).collect()}
        want = {k: (*report[k, "week"], *report[k, "history"]) for k, horizon in report if horizon == "week"}
        got = {r["keyword"]: tuple(r)[2:] for r in timeline.where(f"day_end = '{day}'").collect()}
        assert got == want


def test_requested_keywords_in_each_tier(spark, scratch):
    as_of = "2019-08-22 00:00"
    layout = tiers.TierLayout(scratch)
    tiers.load_tiers(edge_posts(spark), layout, ntz_literal(as_of), utc_literal(as_of))
    keys = spark.createDataFrame([("rain",), ("#rain",)], "keyword string")
    got = {(r["keyword"], r["tier"]): tuple(r)[2:]
           for r in trends.tier_keyword_trends(keys, tiers.tier_contents(spark, layout)).collect()}
    found = (True, 3, 1, 3, 200.0, "increased", True)
    missed = (False, None, None, None, None, None, None)
    assert got == {("rain", t): found for t in trends.HORIZONS} | {("#rain", t): missed for t in trends.HORIZONS}


def test_popular_keyword_of_many_searches(spark):
    def at(hour):
        return dt.datetime(2022, 11, 29, hour, tzinfo=dt.timezone.utc)

    # made-up searches; most are for one keyword
    searches = spark.createDataFrame(
        [(i, at(12), "rain", "day") for i in range(500)] + [(500, at(9), "rain", "day"), (501, at(5), "rain", "day")]
        + [(502, at(12), "rain", "week"), (503, at(12), None, "week"), (504, at(12), "rain", "year"), (505, at(12), "fog", "day")],
        "search_id bigint, asked_at timestamp, keyword string, horizon string")
    cache = spark.createDataFrame(
        [("rain", '{"2022-11-29 1:00":1,"2022-11-29 2:00":2,"2022-11-29 3:00":4}', at(6), None),
         ("rain", '{"2022-11-29 1:00":1,"2022-11-29 2:00":4,"2022-11-29 3:00":2}', at(10), None),
         ("fog", "[]", at(6), None)],
        "key string, payload string, written_at timestamp, expires_at timestamp")
    hourly = spark.createDataFrame([("rain", dt.datetime(2022, 11, 28), 3)], HOURLY)
    got = {r["search_id"]: tuple(r)[3:] for r in trends.search_trends(searches, cache, hourly, hourly).collect()}
    missed = (False, None, None, None, None, None, None)
    assert got == {i: (True, 3, 4, 2, -50.0, "decreased", False) for i in range(500)} | {
        500: (True, 3, 2, 4, 100.0, "increased", True), 501: missed,
        502: (True, 1, None, 3, None, "decreased", False), 503: missed, 504: missed, 505: missed}


def _archive(path: str, *lines: str) -> None:
    data = bz2.compress("".join(f"{line}\n" for line in lines).encode())
    with tarfile.open(path, "w") as tar:
        info = tarfile.TarInfo("2022/11/29/00/00-00.json.bz2")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))


def test_archives_to_a_known_trend(spark, scratch):
    def line(id_, hour, *names):
        return json.dumps({"id": id_, "created_at": f"Tue Nov 29 {hour:02}:10:00 +0000 2022", "lang": "en",
                           "entities": {"hashtags": [{"text": n, "indices": [0, 1]} for n in names]}})

    # made-up posts; one is in both archives, one line is cut short
    root = os.path.join(scratch, "archives")
    os.makedirs(root)
    _archive(f"{root}/a.tar", line(1, 1, "rain"), line(2, 2, "rain"), line(2, 2, "rain"), line(3, 3, "rain")[:50])
    _archive(f"{root}/b.tar", line(2, 2, "rain"), line(4, 4, "rain", "rain", "rain"))
    names = spark.createDataFrame([("a.tar",), ("b.tar",), ("gone.tar",)], "archive string")
    layout, as_of = tiers.TierLayout(f"{scratch}/tiers"), "2022-11-30 00:00"
    with open(f"{scratch}/manifest.txt", "w") as manifest:
        manifest.write("# archives of the day\n a.tar\r\nb.tar\n\ngone.tar\n")
    loads = [lambda: archive_load.load_archives(names, root, f"{scratch}/first", layout, ntz_literal(as_of), utc_literal(as_of)),
             lambda: archive_load.main([f"{scratch}/manifest.txt", root, f"{scratch}/again", layout.root, "--as-of", as_of])]
    for load in loads:
        load()
        contents = tiers.tier_contents(spark, layout)
        got = {(r["tier"], r["hour_ts"].hour): r["n"] for r in contents.collect()}
        runs = {1: 1, 2: 2, 4: 3}
        assert got == {(t, h): n for t in ("history", "week") for h, n in runs.items()} | {
            ("day", 1): 1, ("day", 2): 1, ("day", 4): 3}
    keys = spark.createDataFrame([("rain",)], "keyword string")
    trend = {r["tier"]: r["percent"] for r in trends.tier_keyword_trends(keys, contents).collect()}
    assert trend == {"history": 50.0, "week": 50.0, "day": 200.0}
    aside = {kind: read_ingested(spark, f"{scratch}/first", kind).count() for kind in ("quarantine", "missing_archive")}
    assert aside == {"quarantine": 1, "missing_archive": 1}


def test_catalog_entries(spark, odd):
    assert catalog.related_keywords(spark, odd).where("posts > posts_a or posts > posts_b or posts < 1").isEmpty()
    assert catalog.tier_keyword_trends(spark, odd).groupBy("keyword").count().where("count <> 3").isEmpty()
