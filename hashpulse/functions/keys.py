"""Bucket keys of the seven-day store.

The seven-day store keeps one record per keyword and day under the key
``keyword-----day`` (five dashes, unpadded day label).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashpulse.functions.time import as_column, day_label, parse_day_label

BUCKET_SEPARATOR = "-----"


def bucket_key(keyword: Column | str, hour_ts: Column | str) -> Column:
    """``keyword-----yyyy-M-d`` for the day of ``hour_ts``; the keyword is kept exactly."""
    return F.concat(as_column(keyword), F.lit(BUCKET_SEPARATOR), day_label(hour_ts))


def bucket_keyword(key: Column | str) -> Column:
    """The keyword part of a bucket key: the text before the first separator."""
    key = as_column(key)
    return F.when(F.instr(key, BUCKET_SEPARATOR) > 0,
                  F.substring_index(key, BUCKET_SEPARATOR, 1)).otherwise(key)


def bucket_day_label(key: Column | str) -> Column:
    """The day label part of a bucket key: everything after the first separator."""
    key = as_column(key)
    pos = F.instr(key, BUCKET_SEPARATOR)
    return F.when(pos > 0, key.substr(pos + len(BUCKET_SEPARATOR), F.length(key)))


def bucket_day(key: Column | str) -> Column:
    """The calendar day of a bucket key, NULL when its day label does not parse."""
    return parse_day_label(bucket_day_label(key))


def key_prefixes_before_separator(key: Column | str) -> Column:
    """Every non-empty text that, followed by the separator, occurs inside ``key``.

    A pattern lookup matches a bucket when the bucket key contains
    ``keyword + '-----'`` anywhere.  Listing the candidate keywords of each
    bucket (all substrings that end right before an occurrence of the
    separator) turns that containment test into an equi-join, so it scales
    with the number of buckets instead of buckets times keywords.
    """
    key = as_column(key)
    width = len(BUCKET_SEPARATOR)
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length(key) - (width - 1), F.lit(1))),
                    lambda p: key.substr(p, F.lit(width)) == F.lit(BUCKET_SEPARATOR))
    candidates = F.transform(
        ends, lambda p: F.transform(
            F.filter(F.sequence(F.lit(1), F.greatest(p - 1, F.lit(1))), lambda s: s < p),
            lambda s: key.substr(s, p - s)))
    return F.array_distinct(F.flatten(candidates))
