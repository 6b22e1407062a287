"""Declared schemas of posts and stored tiers.

Reading JSON with a declared schema avoids a second pass for inference and
keeps 64-bit post ids exact (they exceed 2^53, so they must never travel as
doubles).
"""

from __future__ import annotations

from pyspark.sql import types as T

HASHTAG = T.StructType([
    T.StructField("indices", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
])

HASHTAGS = T.ArrayType(HASHTAG)

# The four fields of a raw post that the trend work reads.
POST_FIELDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("entities", T.StructType([T.StructField("hashtags", HASHTAGS)])),
])

CLEAN_POST_DDL = ("id bigint, created_at string, lang string, "
                  "hashtags array<struct<indices:array<bigint>,text:string>>")
