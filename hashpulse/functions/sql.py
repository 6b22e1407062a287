"""Functions callable from SQL text.

``tweet_time(created_at)`` gives the unpadded hour label of a post time and
``get_hash_tag(entity)`` the text of a hashtag entity.  They are registered
as SQL functions whose bodies are built-in expressions, so a statement that
calls them plans exactly like one written with the DataFrame API: no Python
worker, no serialisation, full code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hashpulse.functions.time import HOUR_LABEL_FORMAT, MONTHS, POST_TIME_PATTERN

TWEET_TIME_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION tweet_time(created_at STRING)
RETURNS STRING
RETURN CASE WHEN created_at RLIKE '{POST_TIME_PATTERN}'
  AND try_cast(substring(created_at, 15, 2) AS INT) <= 59
  AND try_cast(substring(created_at, 18, 2) AS INT) <= 59 THEN date_format(
  try_make_timestamp_ntz(
    try_cast(substring(created_at, 27, 4) AS INT),
    CAST((instr('{MONTHS}', substring(created_at, 5, 3)) + 2) DIV 3 AS INT),
    try_cast(substring(created_at, 9, 2) AS INT),
    try_cast(substring(created_at, 12, 2) AS INT),
    try_cast(substring(created_at, 15, 2) AS INT),
    try_cast(substring(created_at, 18, 2) AS INT)),
  '{HOUR_LABEL_FORMAT}') END
"""

GET_HASH_TAG_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION get_hash_tag(
  entity STRUCT<indices: ARRAY<BIGINT>, text: STRING>)
RETURNS STRING
RETURN entity.text
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``tweet_time`` and ``get_hash_tag`` for this session."""
    spark.sql(TWEET_TIME_SQL)
    spark.sql(GET_HASH_TAG_SQL)
