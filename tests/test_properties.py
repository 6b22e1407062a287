"""Property tests: the Spark pipeline against a plain-Python brute force.

Posts are generated at random, with repeats, case variants, suffix-sharing
tags, other languages and malformed times; all of it is made up.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashpulse.functions.time import ntz_literal, utc_literal
from hashpulse.operators import posts
from hashpulse.plans import tiers
from tests.fixtures import TWEET_DDL, UTC

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
GOOD_TIMES = ["Wed Aug 21 06:31:07 +0000 2019", "Wed Aug 21 06:59:59 +0000 2019",
              "Wed Aug 21 07:00:00 -0300 2019", "Thu Aug 22 23:10:00 +0000 2019",
              "Sat Feb 29 00:00:00 +0000 2020"]
BAD_TIMES = [None, "", "junk", "Wed Aug 21 6:31:07 +0000 2019", "Wed Aug 21 06:31:07 2019",
             "Fri Feb 30 00:00:00 +0000 2019"]
TAGS = ["rain", "Rain", "train", "RAIN", "ráin", None]

post_rows = st.lists(st.tuples(
    st.integers(1, 12),
    st.sampled_from(GOOD_TIMES + BAD_TIMES),
    st.sampled_from(["en", "en", "es", None, "EN"]),
    st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=4)),
    st.sampled_from(["hose_a.tar", "hose_b.tar"])), max_size=40)


def _hour(text):
    if text is None or len(text) != 30:
        return None
    try:
        parsed = dt.datetime.strptime(text[4:19] + " " + text[26:30], "%b %d %H:%M:%S %Y")
    except ValueError:
        return None
    if text[:3] not in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun") or text[19] != " ":
        return None
    return parsed.replace(minute=0, second=0)


def _expected(rows, per_run=False):
    seen, counts = set(), collections.Counter()
    for id_, created, lang, names, archive in rows:
        if lang != "en" or not names:
            continue
        key = (archive if per_run else None, id_, created, lang, tuple(names))
        if key in seen:
            continue
        seen.add(key)
        hour = _hour(created)
        if hour is None:
            continue
        for name in names:
            if name is not None:
                counts[(archive if per_run else None, name, hour)] += 1
    return counts


def _frame(spark, rows):
    data = [(i, c, l, None if t is None else
             {"hashtags": [{"indices": [0, 1], "text": x} for x in t]},
             dt.datetime(2019, 8, 23, tzinfo=UTC), f"{a}/x.json.bz2")
            for i, c, l, t, a in rows]
    ddl = TWEET_DDL.replace("user_id bigint, text string, ", "")
    return spark.createDataFrame(data, ddl)


@settings(max_examples=15, deadline=None)
@given(post_rows)
def test_hourly_counts_equal_brute_force(spark, rows):
    got = {(None, r["keyword"], r["hour_ts"]): r["n"]
           for r in posts.hourly_counts(_frame(spark, rows)).collect()}
    assert got == dict(_expected(rows))


@settings(max_examples=10, deadline=None)
@given(post_rows)
def test_run_counts_equal_brute_force(spark, rows):
    run_counts = posts.run_hourly_counts(_frame(spark, rows),
                                         F.substring_index("source_file", "/", 1))
    got = {(r["batch_id"], r["keyword"], r["hour_ts"]): r["n"] for r in run_counts.collect()}
    assert got == dict(_expected(rows, per_run=True))


def test_disjoint_runs_loaded_apart_equal_one_load(spark, scratch):
    rows = [(i, GOOD_TIMES[i % 4], "en", ["rain", "train"][: 1 + i % 2],
             "hose_a.tar" if i < 10 else "hose_b.tar") for i in range(20)]
    tweets = _frame(spark, rows)
    as_of = ntz_literal("2019-08-30 00:00")
    together = tiers.TierLayout(os.path.join(scratch, "together"))
    tiers.load_tiers(tweets, together, as_of, utc_literal("2019-08-30 00:00"), tiers=("history",))
    apart = tiers.TierLayout(os.path.join(scratch, "apart"))
    for archive in ("hose_a.tar", "hose_b.tar"):
        part = tweets.where(F.col("source_file").startswith(archive))
        tiers.load_tiers(part, apart, as_of, utc_literal("2019-08-30 00:00"), tiers=("history",))
    view = lambda layout: sorted(tuple(r) for r in
                                 tiers.summed(tiers.read_runs(spark, layout.history)).collect())
    assert view(apart) == view(together)
