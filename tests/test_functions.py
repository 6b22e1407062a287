"""Column functions: time parsing, labels, bucket keys and JSON series."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from hashpulse.functions import (
    bucket_day, bucket_day_label, bucket_keyword, decode_series_json, hour_label,
    key_prefixes_before_separator, label_points, parse_created_at, parse_hour_label,
    post_hour, register_sql_functions, series_to_object_json, series_to_pairs_json)

TIMES = [
    ("Sat Oct 01 06:31:07 +0000 2022", dt.datetime(2022, 10, 1, 6, 31, 7)),
    ("Thu Aug 22 01:30:00 +0530 2019", dt.datetime(2019, 8, 22, 1, 30)),
    ("Tue Feb 29 23:59:59 -0700 2000", dt.datetime(2000, 2, 29, 23, 59, 59)),
    ("Sat Oct  1 06:31:07 +0000 2022", None),
    ("Wed Feb 30 06:31:07 +0000 2022", None),
    ("Sat Oct 01 24:31:07 +0000 2022", None),
    ("Sat Oct 01 06:31:60 +0000 2022", None),
    ("Sat Oct 01 06:31:07 2022", None),
    ("sat oct 01 06:31:07 +0000 2022", None),
    ("2022-10-05T06:31:07Z", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_parse_created_at(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "created_at string")
    got = [r[0] for r in df.select(parse_created_at("created_at")).collect()]
    assert got == [want for _, want in TIMES]


def test_sql_function_matches_column_function(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "created_at string")
    df.createOrReplaceTempView("times")
    via_sql = [r[0] for r in spark.sql("SELECT tweet_time(created_at) FROM times").collect()]
    via_col = [r[0] for r in df.select(hour_label(post_hour("created_at"))).collect()]
    assert via_sql == via_col
    assert via_sql[0] == "2022-10-1 6:00"


def test_hour_labels_parse_back(spark):
    labels = ["2022-10-5 6:00", "2022-10-05 06:00", "2022-1-9 23:00", "2022-10-5 6:30",
              "2022-10-5 24:00", "2022-2-30 1:00", "2022-10-5", "6:00", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(parse_hour_label("label")).collect()]
    assert got == [dt.datetime(2022, 10, 5, 6), dt.datetime(2022, 10, 5, 6),
                   dt.datetime(2022, 1, 9, 23), dt.datetime(2022, 10, 5, 6),
                   None, None, None, None, None]


def test_bucket_key_parts(spark):
    keys = ["rain-----2022-11-25", "a------2022-11-25", "x-----y-----2022-1-2", "nokey", "-----2022-1-1"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(bucket_keyword("k"), bucket_day_label("k"), bucket_day("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("rain", "2022-11-25", dt.date(2022, 11, 25)), ("a", "-2022-11-25", None),
        ("x", "y-----2022-1-2", None), ("nokey", None, None), ("", "2022-1-1", dt.date(2022, 1, 1))]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab-", min_size=1, max_size=12), min_size=1, max_size=6),
       st.lists(st.text(alphabet="ab-", min_size=1, max_size=4), min_size=1, max_size=6))
def test_prefix_candidates_equal_containment(spark, buckets, keys):
    df = spark.createDataFrame([(b,) for b in buckets], "k string")
    cands = [set(r[0]) for r in df.select(key_prefixes_before_separator("k")).collect()]
    for bucket, found in zip(buckets, cands):
        for key in keys:
            assert (key in found) == ((key + "-----") in bucket)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2000), st.integers(1, 10**9)), max_size=30, unique_by=lambda p: p[0]))
def test_json_series_round_trip(spark, points):
    start = dt.datetime(2022, 10, 1)
    series = sorted((start + dt.timedelta(hours=h), n) for h, n in points)
    df = spark.createDataFrame([(series,)], "s array<struct<hour_ts:timestamp_ntz,n:bigint>>")
    pairs, obj = df.select(series_to_pairs_json("s"), series_to_object_json("s")).first()
    assert json.loads(pairs) == [[f"{t.year}-{t.month}-{t.day} {t.hour}:00", n] for t, n in series]
    assert list(json.loads(obj).items()) == [(f"{t.year}-{t.month}-{t.day} {t.hour}:00", n) for t, n in series]
    for text in (pairs, obj):
        back = spark.createDataFrame([(text,)], "p string").select(
            label_points(decode_series_json("p"))).first()[0]
        assert [(p["hour_ts"], p["n"]) for p in back] == series


def test_decode_odd_payloads(spark):
    # made-up payloads: repeated label, cut short, empty, another JSON value
    payloads = ['{"2022-11-29 6:00":2,"2022-11-29 6:00":5}', '[["2022-11-29 6:00", 2], ["2022',
                "", "[]", "42", ' [["2022-11-29 7:00", "3"]]']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r[0] for r in df.select(label_points(decode_series_json("p"))).collect()]
    assert [[(p["pos"], p["n"]) for p in g] if g is not None else None for g in got] == [
        [(0, 2), (1, 5)], None, None, [], None, [(0, 3)]]
