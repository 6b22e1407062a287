"""Small post tables built by the tests, with the awkward rows real streams carry.

All post ids, texts and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TWEET_DDL = ("id bigint, created_at string, lang string, user_id bigint, text string, "
             "entities struct<hashtags:array<struct<indices:array<bigint>,text:string>>>, "
             "received_at timestamp, source_file string")

UTC = dt.timezone.utc


def tags(*names: str) -> dict:
    return {"hashtags": [{"indices": [i * 10, i * 10 + len(n) + 1], "text": n}
                         for i, n in enumerate(names)]}


def post(id_, created_at, lang, entities, received=None, archive="hose_2019_08_21.tar"):
    received = received or dt.datetime(2019, 8, 21, 12, 0, tzinfo=UTC)
    return (id_, created_at, lang, 1, "made-up text", entities, received,
            f"{archive}/2019/08/21/06/00-00.json.bz2")


def edge_posts(spark: SparkSession) -> DataFrame:
    """The edge cases: repeats, redelivery, hour boundaries, case and suffix
    keywords, another language, empty and missing hashtags, an offset and a
    bad time."""
    rows = [
        post(1, "Wed Aug 21 06:31:07 +0000 2019", "en", tags("rain", "rain", "radar")),
        post(1, "Wed Aug 21 06:31:07 +0000 2019", "en", tags("rain", "rain", "radar"),
             received=dt.datetime(2019, 8, 21, 13, 0, tzinfo=UTC), archive="hose_2019_08_22.tar"),
        post(2, "Wed Aug 21 09:05:00 +0000 2019", "en", tags("rain")),
        post(3, "Wed Aug 21 10:59:59 +0000 2019", "en", tags("rain", "Rain", "train")),
        post(4, "Wed Aug 21 10:00:00 +0000 2019", "en", tags("rain", "rain")),
        post(5, "Wed Aug 21 06:00:00 +0000 2019", "es", tags("rain")),
        post(6, "Wed Aug 21 06:00:00 +0000 2019", "en", tags()),
        post(7, "Wed Aug 21 06:00:00 +0000 2019", "en", None),
        post(8, "Thu Aug 22 01:30:00 +0530 2019", "en", tags("radar")),
        post(9, "junk", "en", tags("rain")),
        post(10, None, "en", tags("rain")),
        post(11, "Wed Aug 21 06:31:60 +0000 2019", "en", tags("rain")),
    ]
    return spark.createDataFrame(rows, TWEET_DDL)


# hourly series each keyword must get from edge_posts
EDGE_SERIES = {
    "rain": [(dt.datetime(2019, 8, 21, 6), 2), (dt.datetime(2019, 8, 21, 9), 1),
             (dt.datetime(2019, 8, 21, 10), 3)],
    "radar": [(dt.datetime(2019, 8, 21, 6), 1), (dt.datetime(2019, 8, 22, 1), 1)],
    "Rain": [(dt.datetime(2019, 8, 21, 10), 1)],
    "train": [(dt.datetime(2019, 8, 21, 10), 1)],
}

# (points, base_n, last_n, percent, direction, holding) per keyword
EDGE_TRENDS = {
    "rain": (3, 1, 3, 200.0, "increased", True),
    "radar": (2, 1, 1, 0.0, "decreased", True),
    "Rain": (1, None, 1, None, "decreased", False),
    "train": (1, None, 1, None, "decreased", False),
}
