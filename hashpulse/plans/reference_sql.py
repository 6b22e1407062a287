"""Reference SQL for the catalog's jobs, in DuckDB's dialect.

Each constant is an independent statement over the input tables registered
as views under their own names (``tweets``, ``week_docs``, ...).  It states
what the job of the same name returns, written the plainest way, so the
test suite can compare every Spark plan against it on small data.  Times
of day are ``TIMESTAMP`` (wall clock); instants are returned as UTC wall
clock as well.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------

_POST_TIME = ("'^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$'")
_HOUR_LABEL = "'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$'"


def _parsed(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, {_POST_TIME}) THEN try_strptime("
            f"substr({col}, 5, 15) || ' ' || substr({col}, 27, 4), '%b %d %H:%M:%S %Y') END)")


def _label_hour(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, {_HOUR_LABEL}) THEN "
            f"date_trunc('hour', try_strptime({col}, '%Y-%m-%d %H:%M')) END)")


def _label(col: str) -> str:
    return f"strftime({col}, '%Y-%-m-%-d %-H:00')"


_CLEAN = """clean AS (
  SELECT DISTINCT id, created_at, lang, entities.hashtags AS hashtags
  FROM tweets WHERE lang = 'en' AND len(entities.hashtags) > 0)"""

_MENTIONS = f"""mentions AS (
  SELECT tag.text AS keyword, date_trunc('hour', {_parsed('created_at')}) AS hour_ts
  FROM (SELECT created_at, unnest(hashtags) AS tag FROM clean)
  WHERE tag.text IS NOT NULL AND {_parsed('created_at')} IS NOT NULL)"""

_HOURLY = """hourly AS (
  SELECT keyword, hour_ts, count(*)::BIGINT AS n FROM mentions GROUP BY keyword, hour_ts)"""

_POSTS_TO_HOURLY = f"{_CLEAN},\n{_MENTIONS},\n{_HOURLY}"

_HISTORY = f"""runs AS (
  SELECT DISTINCT doc_id, keyword, list_sort(r) AS run
  FROM (SELECT doc_id, keyword, unnest(occurance) AS r FROM history_docs)),
hist_entries AS (
  SELECT keyword, {_label_hour('e.time')} AS hour_ts, e.count AS n
  FROM (SELECT keyword, unnest(run) AS e FROM runs)),
history AS (
  SELECT keyword, hour_ts, sum(n)::BIGINT AS n FROM hist_entries
  WHERE hour_ts IS NOT NULL AND n IS NOT NULL AND keyword IS NOT NULL
  GROUP BY keyword, hour_ts)"""

_WEEK = f"""buckets AS (
  SELECT doc_id, bucket_key,
         CASE WHEN instr(bucket_key, '-----') > 0 THEN split_part(bucket_key, '-----', 1)
              ELSE bucket_key END AS keyword,
         CASE WHEN instr(bucket_key, '-----') > 0
              THEN substr(bucket_key, instr(bucket_key, '-----') + 5) END AS day_label,
         unnest(map_keys(hours)) AS hour_key, unnest(map_values(hours)) AS n
  FROM week_docs),
bucket_points AS (
  SELECT doc_id, bucket_key, keyword, n,
         {_label_hour("concat_ws(' ', day_label, hour_key)")} AS hour_ts
  FROM buckets),
week AS (
  SELECT keyword, hour_ts, n FROM bucket_points
  WHERE hour_ts IS NOT NULL AND n IS NOT NULL AND keyword IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY keyword, hour_ts
                             ORDER BY bucket_key DESC, doc_id DESC) = 1)"""


def _decoded(source: str, keys: str) -> str:
    """Hourly rows of each entry of ``source``; a repeated hour keeps its last count."""
    return f"""valid AS (
  SELECT {keys}, payload, left(ltrim(payload), 1) AS head FROM {source}
  WHERE json_valid(payload) AND left(ltrim(payload), 1) IN ('[', '{{')),
points AS (
  SELECT {', '.join('v.' + k.strip() for k in keys.split(','))}, j.id AS pos,
         CASE WHEN v.head = '[' THEN json_extract_string(j.value, '$[0]') ELSE j.key END AS label,
         TRY_CAST(CASE WHEN v.head = '[' THEN json_extract_string(j.value, '$[1]')
                       ELSE json_extract_string(j.value, '$') END AS BIGINT) AS n
  FROM valid v, json_each(v.payload) j),
decoded AS (
  SELECT {keys}, {_label_hour('label')} AS hour_ts, arg_max(n, pos) AS n FROM points
  WHERE {_label_hour('label')} IS NOT NULL AND n IS NOT NULL
  GROUP BY {keys}, {_label_hour('label')})"""


def _trend(source: str, keys: str) -> str:
    """Endpoints and measures of every group of ``source(keys, hour_ts, n)``."""
    return f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY hour_ts) AS rk FROM {source}),
ends AS (
  SELECT {keys}, count(*)::BIGINT AS points,
         max(CASE WHEN rk = 2 THEN hour_ts END) AS base_hour,
         max(CASE WHEN rk = 2 THEN n END)::BIGINT AS base_n,
         max(hour_ts) AS last_hour, arg_max(n, hour_ts)::BIGINT AS last_n
  FROM ranked GROUP BY {keys}),
trend AS (
  SELECT *,
         CASE WHEN base_n IS NOT NULL AND base_n <> 0 THEN
           ((CASE WHEN last_n < base_n THEN -1 ELSE 1 END)
            * ((2000 * abs(last_n - base_n) + base_n) // (2 * base_n)))::DOUBLE / 10 END AS percent,
         CASE WHEN last_n > base_n THEN 'increased' ELSE 'decreased' END AS direction,
         coalesce(last_n >= base_n, false) AS holding
  FROM ends)"""


_AS_OF = "TIMESTAMP '2022-11-30 00:00:00'"
_CACHE_AS_OF = "TIMESTAMPTZ '2022-11-30 12:00:00+00'"
_TREND_COLS = "points, base_n, last_n, percent, direction, holding"
_LIVE = f"written_at <= {_CACHE_AS_OF} AND (expires_at IS NULL OR expires_at > {_CACHE_AS_OF})"

_CURRENT = f"""live AS (SELECT * FROM day_cache WHERE {_LIVE}),
winners AS (
  SELECT key, payload, written_at FROM live
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC, payload DESC) = 1),
{_decoded('winners', 'key')},
current AS (SELECT key AS keyword, hour_ts, n FROM decoded)"""

_KEYS = "keys AS (SELECT DISTINCT keyword FROM searches WHERE keyword IS NOT NULL)"

# --- posts to hourly counts ---------------------------------------------------------

HASHTAG_TEXT_SQL = """
SELECT id, (u.pos - 1)::INTEGER AS pos, u.tag.text AS keyword
FROM (SELECT id, unnest(entities.hashtags) AS tag,
             unnest(range(1, len(entities.hashtags) + 1)) AS pos FROM tweets) AS u
"""

SQL_GET_HASH_TAG_SQL = HASHTAG_TEXT_SQL

PARSE_CREATED_AT_SQL = f"""
SELECT id, created_at, {_parsed('created_at')} AS created_ts FROM tweets
"""

HOUR_LABEL_SQL = f"""
WITH t AS (SELECT id, created_at, date_trunc('hour', {_parsed('created_at')}) AS hour_ts FROM tweets)
SELECT id, created_at, hour_ts, {_label('hour_ts')} AS label FROM t WHERE hour_ts IS NOT NULL
"""

SQL_TWEET_TIME_SQL = f"""
SELECT id, created_at, {_label(_parsed('created_at'))} AS label FROM tweets
"""

EXPLODE_HASHTAGS_SQL = f"""
WITH {_CLEAN}
SELECT id, created_at, (pos - 1)::INTEGER AS pos, tag.text AS tag_text,
       tag.indices[1] AS tag_start, tag.indices[2] AS tag_end
FROM (SELECT id, created_at, unnest(hashtags) AS tag,
             unnest(range(1, len(hashtags) + 1)) AS pos FROM clean)
"""

MENTIONS_SQL = f"""
WITH {_CLEAN},
{_MENTIONS}
SELECT keyword, hour_ts FROM mentions
"""

HOURLY_COUNTS_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, hour_ts, n FROM hourly
"""

KEYWORD_COUNT_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT count(DISTINCT keyword)::BIGINT AS keywords FROM hourly
"""

DAY_LABEL_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, hour_ts, strftime(hour_ts, '%Y-%-m-%-d') AS day_label FROM hourly
"""

BUCKET_KEY_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, hour_ts, keyword || '-----' || strftime(hour_ts, '%Y-%-m-%-d') AS bucket_key
FROM hourly
"""

HORIZON_SCAN_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, hour_ts, n FROM hourly
WHERE hour_ts >= {_AS_OF} - INTERVAL 7 DAY AND hour_ts < {_AS_OF}
"""

PLOT_SERIES_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, count(*)::BIGINT AS points,
       string_agg('''' || {_label('hour_ts')} || '''', ',' ORDER BY hour_ts) AS x,
       string_agg(n::VARCHAR, ',' ORDER BY hour_ts) AS y
FROM hourly GROUP BY keyword
"""

SERIES_TO_JSON_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword,
       '[' || string_agg('["' || {_label('hour_ts')} || '", ' || n::VARCHAR || ']', ', '
                         ORDER BY hour_ts) || ']' AS pairs,
       '{{' || string_agg('"' || {_label('hour_ts')} || '":' || n::VARCHAR, ','
                          ORDER BY hour_ts) || '}}' AS object
FROM hourly GROUP BY keyword
"""

# --- trends from raw posts -----------------------------------------------------------

TREND_ENDPOINTS_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_trend('hourly', 'keyword')}
SELECT keyword, points, base_hour, base_n, last_hour, last_n FROM trend
"""

TREND_PERCENT_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_trend('hourly', 'keyword')}
SELECT keyword, base_n, last_n, percent FROM trend
"""

TREND_DIRECTION_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_trend('hourly', 'keyword')}
SELECT keyword, direction FROM trend
"""

TREND_HOLDING_FLAG_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_trend('hourly', 'keyword')}
SELECT keyword, holding FROM trend
"""

_HORIZON_ROWS = f"""tagged AS (
  SELECT 'day' AS horizon, keyword, hour_ts, n FROM hourly
  WHERE hour_ts >= {_AS_OF} - INTERVAL 1 DAY AND hour_ts < {_AS_OF}
  UNION ALL
  SELECT 'week', keyword, hour_ts, n FROM hourly
  WHERE hour_ts >= {_AS_OF} - INTERVAL 7 DAY AND hour_ts < {_AS_OF}
  UNION ALL
  SELECT 'history', keyword, hour_ts, n FROM hourly WHERE hour_ts < {_AS_OF})"""

MULTI_HORIZON_TREND_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_HORIZON_ROWS},
{_trend('tagged', 'keyword, horizon')}
SELECT keyword, horizon, {_TREND_COLS} FROM trend
"""

SINGLE_KEYWORD_TREND_SQL = f"""
WITH {_POSTS_TO_HOURLY},
top AS (SELECT keyword FROM hourly GROUP BY keyword ORDER BY sum(n) DESC, keyword ASC LIMIT 1),
{_HORIZON_ROWS},
{_trend('tagged', 'keyword, horizon')}
SELECT keyword, horizon, {_TREND_COLS} FROM trend WHERE keyword IN (SELECT keyword FROM top)
"""

TOP_RISING_KEYWORDS_SQL = f"""
WITH {_POSTS_TO_HOURLY},
{_HORIZON_ROWS},
{_trend('tagged', 'keyword, horizon')},
ranked_trend AS (
  SELECT horizon, row_number() OVER (PARTITION BY horizon
           ORDER BY percent DESC, last_n DESC, keyword ASC)::INTEGER AS rank,
         keyword, percent, base_n, last_n, direction
  FROM trend WHERE percent IS NOT NULL)
SELECT * FROM ranked_trend WHERE rank <= 20
"""

# --- stored tiers ----------------------------------------------------------------------

HISTORY_DOCS_MERGE_SQL = f"""
WITH {_HISTORY}
SELECT keyword, hour_ts, n FROM history
"""

MERGE_DAY_BUCKETS_SQL = f"""
WITH {_WEEK}
SELECT keyword, hour_ts, n FROM week
"""

SPLIT_BUCKET_KEY_SQL = """
WITH b AS (
  SELECT doc_id,
         CASE WHEN instr(bucket_key, '-----') > 0 THEN split_part(bucket_key, '-----', 1)
              ELSE bucket_key END AS keyword,
         CASE WHEN instr(bucket_key, '-----') > 0
              THEN substr(bucket_key, instr(bucket_key, '-----') + 5) END AS day_label
  FROM week_docs)
SELECT doc_id, keyword, day_label,
       CASE WHEN regexp_matches(day_label, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN try_strptime(day_label, '%Y-%m-%d')::DATE END AS day
FROM b
"""

CHRONOLOGICAL_ORDER_SQL = f"""
WITH {_HISTORY}
SELECT keyword, hour_ts, {_label('hour_ts')} AS label,
       row_number() OVER (PARTITION BY keyword ORDER BY hour_ts)::INTEGER AS pos
FROM history
"""

HISTORY_TREND_SQL = f"""
WITH {_HISTORY},
{_trend('history', 'keyword')}
SELECT keyword, {_TREND_COLS} FROM trend
"""

WEEK_TREND_SQL = f"""
WITH {_WEEK},
{_trend('week', 'keyword')}
SELECT keyword, {_TREND_COLS} FROM trend
"""

DAY_EXPIRY_SQL = f"""
SELECT key, payload, timezone('UTC', written_at) AS written_at,
       timezone('UTC', expires_at) AS expires_at
FROM day_cache WHERE {_LIVE}
"""

DAY_CACHE_CURRENT_SQL = f"""
WITH {_CURRENT}
SELECT keyword, hour_ts, n FROM current
"""

SERIES_FROM_JSON_SQL = f"""
WITH {_decoded('day_cache', 'key, written_at')}
SELECT key, timezone('UTC', written_at) AS written_at, hour_ts, n FROM decoded
"""

DAY_TREND_SQL = f"""
WITH {_CURRENT},
{_trend('current', 'keyword')}
SELECT keyword, {_TREND_COLS} FROM trend
"""

TIER_RECONCILE_SQL = f"""
WITH {_WEEK},
{_HISTORY},
w AS (SELECT * FROM week
      WHERE hour_ts >= {_AS_OF} - INTERVAL 7 DAY AND hour_ts < {_AS_OF}),
h AS (SELECT * FROM history
      WHERE hour_ts >= {_AS_OF} - INTERVAL 7 DAY AND hour_ts < {_AS_OF})
SELECT coalesce(w.keyword, h.keyword) AS keyword, coalesce(w.hour_ts, h.hour_ts) AS hour_ts,
       w.n AS week_n, h.n AS history_n,
       CASE WHEN w.n IS NULL THEN 'history_only' WHEN h.n IS NULL THEN 'week_only'
            WHEN w.n = h.n THEN 'match' ELSE 'mismatch' END AS status
FROM w FULL OUTER JOIN h ON w.keyword = h.keyword AND w.hour_ts = h.hour_ts
"""

# --- lookups ----------------------------------------------------------------------------

DAY_LOOKUP_SQL = f"""
WITH {_CURRENT},
{_KEYS}
SELECT keyword, hour_ts, n FROM current WHERE keyword IN (SELECT keyword FROM keys)
"""

WEEK_LOOKUP_SQL = f"""
WITH {_WEEK},
{_KEYS}
SELECT keyword, hour_ts, n FROM week WHERE keyword IN (SELECT keyword FROM keys)
"""

HISTORY_LOOKUP_SQL = f"""
WITH {_HISTORY},
{_KEYS}
SELECT keyword, hour_ts, n FROM history WHERE keyword IN (SELECT keyword FROM keys)
"""

WEEK_REGEX_LOOKUP_SQL = f"""
WITH keys AS (SELECT DISTINCT keyword FROM searches WHERE keyword IS NOT NULL AND keyword <> ''),
matched AS (
  SELECT k.keyword, d.doc_id, d.bucket_key,
         substr(d.bucket_key, instr(d.bucket_key, '-----') + 5) AS day_label,
         unnest(map_keys(d.hours)) AS hour_key, unnest(map_values(d.hours)) AS n
  FROM keys k JOIN week_docs d ON contains(d.bucket_key, k.keyword || '-----')),
pts AS (
  SELECT keyword, doc_id, bucket_key, n,
         {_label_hour("concat_ws(' ', day_label, hour_key)")} AS hour_ts
  FROM matched)
SELECT keyword, hour_ts, n FROM pts
WHERE hour_ts IS NOT NULL AND n IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY keyword, hour_ts ORDER BY bucket_key DESC, doc_id DESC) = 1
"""

MISSING_KEYWORDS_SQL = f"""
WITH {_CURRENT},
{_WEEK},
{_HISTORY},
held AS (
  SELECT DISTINCT 'day' AS horizon, keyword FROM current
  UNION ALL SELECT DISTINCT 'week', keyword FROM week
  UNION ALL SELECT DISTINCT 'history', keyword FROM history)
SELECT s.keyword, s.horizon, count(*)::BIGINT AS searches
FROM searches s
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.horizon = s.horizon AND h.keyword = s.keyword)
GROUP BY s.keyword, s.horizon
"""

SEARCH_TRENDS_SQL = f"""
WITH {_WEEK},
{_HISTORY},
{_decoded('day_cache', 'key, payload, written_at')},
{_trend('decoded', 'key, payload, written_at')},
entry_trend AS (SELECT * FROM trend),
week_ranked AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY hour_ts) AS rk FROM week),
week_trend AS (
  SELECT keyword, count(*)::BIGINT AS points, max(CASE WHEN rk = 2 THEN n END)::BIGINT AS base_n,
         arg_max(n, hour_ts)::BIGINT AS last_n FROM week_ranked GROUP BY keyword),
hist_ranked AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY hour_ts) AS rk FROM history),
hist_trend AS (
  SELECT keyword, count(*)::BIGINT AS points, max(CASE WHEN rk = 2 THEN n END)::BIGINT AS base_n,
         arg_max(n, hour_ts)::BIGINT AS last_n FROM hist_ranked GROUP BY keyword),
day_pick AS (
  SELECT s.search_id, c.key, c.payload, c.written_at
  FROM searches s JOIN day_cache c
    ON s.horizon = 'day' AND s.keyword <> '' AND c.key = s.keyword AND c.written_at <= s.asked_at
   AND (c.expires_at IS NULL OR c.expires_at > s.asked_at)
  QUALIFY row_number() OVER (PARTITION BY s.search_id ORDER BY c.written_at DESC, c.payload DESC) = 1),
answers AS (
  SELECT p.search_id, t.points, t.base_n, t.last_n FROM day_pick p
  JOIN entry_trend t ON t.key = p.key AND t.payload = p.payload AND t.written_at = p.written_at
  UNION ALL
  SELECT s.search_id, w.points, w.base_n, w.last_n FROM searches s
  JOIN week_trend w ON s.horizon = 'week' AND s.keyword <> '' AND w.keyword = s.keyword
  UNION ALL
  SELECT s.search_id, h.points, h.base_n, h.last_n FROM searches s
  JOIN hist_trend h ON s.horizon = 'history' AND s.keyword <> '' AND h.keyword = s.keyword)
SELECT s.search_id, s.keyword, s.horizon, a.points IS NOT NULL AS found, a.points, a.base_n, a.last_n,
       CASE WHEN a.base_n IS NOT NULL AND a.base_n <> 0 THEN
         ((CASE WHEN a.last_n < a.base_n THEN -1 ELSE 1 END)
          * ((2000 * abs(a.last_n - a.base_n) + a.base_n) // (2 * a.base_n)))::DOUBLE / 10 END AS percent,
       CASE WHEN a.points IS NULL THEN NULL WHEN a.last_n > a.base_n THEN 'increased'
            ELSE 'decreased' END AS direction,
       CASE WHEN a.points IS NULL THEN NULL ELSE coalesce(a.last_n >= a.base_n, false) END AS holding
FROM searches s LEFT JOIN answers a ON a.search_id = s.search_id
"""

# --- nested outputs (compared in the test suite) -------------------------------------

NESTED_PROJECTION_SQL = """
SELECT id, created_at, lang, entities.hashtags AS hashtags FROM tweets
"""

LANGUAGE_FILTER_SQL = """
SELECT id, created_at, lang, entities.hashtags AS hashtags FROM tweets WHERE lang = 'en'
"""

HAS_HASHTAGS_SQL = """
SELECT id, created_at, lang, entities.hashtags AS hashtags FROM tweets
WHERE len(entities.hashtags) > 0
"""

DISTINCT_POSTS_SQL = f"""
WITH {_CLEAN}
SELECT * FROM clean
"""

SQL_VIEW_SQL = DISTINCT_POSTS_SQL

KEYWORD_SERIES_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, count(*)::BIGINT AS points,
       list({{'hour_ts': hour_ts, 'n': n}} ORDER BY hour_ts) AS series
FROM hourly GROUP BY keyword
"""

TWEET_SERIES_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword, list({{'time': {_label('hour_ts')}, 'count': n}} ORDER BY hour_ts) AS occurances
FROM hourly GROUP BY keyword
"""

PARQUET_REPORT_SQL = TWEET_SERIES_SQL

DAY_BUCKETS_SQL = f"""
WITH {_POSTS_TO_HOURLY}
SELECT keyword || '-----' || strftime(hour_ts::DATE, '%Y-%-m-%-d') AS bucket_key, keyword,
       hour_ts::DATE AS day, strftime(hour_ts::DATE, '%Y-%-m-%-d') AS day_label,
       map_from_entries(list({{'k': hour(hour_ts)::VARCHAR || ':00', 'v': n}} ORDER BY hour_ts)) AS hours
FROM hourly GROUP BY keyword, hour_ts::DATE
"""

REJECTED_TWEETS_SQL = f"""
WITH {_CLEAN}
SELECT id, created_at, lang, hashtags,
       CASE WHEN created_at IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM clean WHERE {_parsed('created_at')} IS NULL
"""

# --- tiers ----------------------------------------------------------------------------------

_RUN_COUNTS = f"""run_clean AS (
  SELECT DISTINCT split_part(source_file, '/', 1) AS batch_id, id, created_at, lang,
         entities.hashtags AS hashtags
  FROM tweets WHERE lang = 'en' AND len(entities.hashtags) > 0),
run_mentions AS (
  SELECT batch_id, tag.text AS keyword, date_trunc('hour', {_parsed('created_at')}) AS hour_ts
  FROM (SELECT batch_id, created_at, unnest(hashtags) AS tag FROM run_clean)
  WHERE tag.text IS NOT NULL AND {_parsed('created_at')} IS NOT NULL),
runs_hourly AS (
  SELECT batch_id, keyword, hour_ts, count(*)::BIGINT AS n FROM run_mentions
  GROUP BY batch_id, keyword, hour_ts)"""

_IN_WEEK = f"hour_ts >= {_AS_OF} - INTERVAL 7 DAY AND hour_ts < {_AS_OF}"
_IN_DAY = f"hour_ts >= {_AS_OF} - INTERVAL 1 DAY AND hour_ts < {_AS_OF}"

LOAD_HISTORY_TIER_SQL = f"""
WITH {_RUN_COUNTS}
SELECT batch_id, keyword, hour_ts, n FROM runs_hourly
"""

HISTORY_BY_KEYWORD_SQL = f"""
WITH {_RUN_COUNTS},
hours AS (SELECT keyword, hour_ts, sum(n)::BIGINT AS n FROM runs_hourly GROUP BY keyword, hour_ts)
SELECT keyword, map(list(strftime(hour_ts, '%Y-%-m-%-d %-H:00')), list(n)) AS hours FROM hours GROUP BY keyword
"""

RUN_EDGE_TRENDS_SQL = f"""
WITH {_RUN_COUNTS},
hours AS (SELECT keyword, hour_ts, sum(n)::BIGINT AS n FROM runs_hourly GROUP BY keyword, hour_ts),
{_trend('hours', 'keyword')}
SELECT keyword, base_n, last_n, percent, direction, holding FROM trend
"""

LOAD_WEEK_TIER_SQL = f"""
WITH {_RUN_COUNTS}
SELECT batch_id, keyword, hour_ts, n FROM runs_hourly WHERE {_IN_WEEK}
"""

LOAD_TIERS_SQL = f"""
WITH {_RUN_COUNTS},
{_POSTS_TO_HOURLY}
SELECT 'history' AS tier, keyword, hour_ts, sum(n)::BIGINT AS n FROM runs_hourly
GROUP BY keyword, hour_ts
UNION ALL
SELECT 'week', keyword, hour_ts, sum(n)::BIGINT FROM runs_hourly WHERE {_IN_WEEK}
GROUP BY keyword, hour_ts
UNION ALL
SELECT 'day', keyword, hour_ts, n FROM hourly WHERE {_IN_DAY}
"""

TIER_COMPRESSION_SQL = f"""
WITH {_RUN_COUNTS}
SELECT 'history' AS tier, 'gzip' AS codec, count(*)::BIGINT AS "rows" FROM runs_hourly
UNION ALL
SELECT 'week', 'uncompressed', count(*)::BIGINT FROM runs_hourly WHERE {_IN_WEEK}
"""

_DAY_LOAD = f"""{_POSTS_TO_HOURLY},
day_entries AS (
  SELECT keyword,
         '{{' || string_agg('"' || {_label('hour_ts')} || '":' || n::VARCHAR, ','
                            ORDER BY hour_ts) || '}}' AS payload,
         TIMESTAMP '2022-11-30 00:00:00' AS written_at,
         TIMESTAMP '2022-11-30 00:00:00' + INTERVAL 1 DAY AS expires_at
  FROM hourly WHERE {_IN_DAY} GROUP BY keyword)"""

LOAD_DAY_TIER_SQL = f"""
WITH {_DAY_LOAD}
SELECT keyword, payload, written_at, expires_at FROM day_entries
"""

KEYED_EXPORT_SQL = f"""
WITH {_DAY_LOAD}
SELECT keyword AS key, payload AS value, 86400::BIGINT AS ttl_seconds FROM day_entries
"""

DAY_SNAPSHOT_SQL = f"""
WITH {_DAY_LOAD},
old AS (
  SELECT key, payload, timezone('UTC', written_at) AS written_at,
         timezone('UTC', expires_at) AS expires_at FROM day_cache
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC, payload DESC) = 1)
SELECT keyword AS key, payload, written_at, expires_at FROM day_entries
UNION ALL
SELECT * FROM old WHERE key NOT IN (SELECT keyword FROM day_entries)
"""

HISTORY_UPSERT_SQL = f"""
WITH {_HISTORY},
{_POSTS_TO_HOURLY},
both_sides AS (SELECT keyword, hour_ts, n FROM history UNION ALL SELECT keyword, hour_ts, n FROM hourly)
SELECT keyword, hour_ts, sum(n)::BIGINT AS n FROM both_sides GROUP BY keyword, hour_ts
"""

WEEK_UPSERT_SQL = f"""
WITH {_WEEK},
{_POSTS_TO_HOURLY},
both_sides AS (SELECT keyword, hour_ts, n FROM week WHERE {_IN_WEEK}
               UNION ALL SELECT keyword, hour_ts, n FROM hourly WHERE {_IN_WEEK})
SELECT keyword, hour_ts, sum(n)::BIGINT AS n FROM both_sides GROUP BY keyword, hour_ts
"""

WEEK_RETENTION_SQL = f"""
WITH {_WEEK}
SELECT keyword, hour_ts, n FROM week
WHERE hour_ts >= TIMESTAMP '2022-12-02 00:00:00' - INTERVAL 7 DAY
"""

# --- operations reports ------------------------------------------------------------------

TIER_FRESHNESS_SQL = f"""
WITH {_HISTORY},
{_WEEK},
{_CURRENT}
SELECT 'history' AS tier, count(DISTINCT keyword)::BIGINT AS keywords,
       min(hour_ts) AS oldest_hour, max(hour_ts) AS newest_hour FROM history
UNION ALL
SELECT 'week', count(DISTINCT keyword)::BIGINT, min(hour_ts), max(hour_ts) FROM week
UNION ALL
SELECT 'day', count(DISTINCT keyword)::BIGINT, min(hour_ts), max(hour_ts) FROM current
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH c AS (
  SELECT id, split_part(source_file, '/', 1) AS archive, received_at,
         date_trunc('hour', {_parsed('created_at')}) AS hour_ts
  FROM tweets WHERE lang = 'en' AND len(entities.hashtags) > 0 AND hour_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, archive, hour_ts) = 1)
SELECT archive, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE timezone('UTC', received_at) >= hour_ts + INTERVAL 3 HOUR)::BIGINT
         AS late_posts,
       round(count(*) FILTER (WHERE timezone('UTC', received_at) >= hour_ts + INTERVAL 3 HOUR)
             / count(*), 6) AS late_share
FROM c WHERE hour_ts IS NOT NULL GROUP BY archive
"""

KEYWORD_GAP_REPORT_SQL = f"""
WITH {_POSTS_TO_HOURLY},
gaps AS (
  SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY hour_ts) AS pos,
         date_diff('hour', lag(hour_ts) OVER (PARTITION BY keyword ORDER BY hour_ts), hour_ts) AS gap
  FROM hourly)
SELECT keyword, count(*)::BIGINT AS points,
       max(CASE WHEN pos = 2 THEN gap END)::BIGINT AS baseline_gap_hours,
       max(gap)::BIGINT AS max_gap_hours, median(gap)::DOUBLE AS median_gap_hours
FROM gaps GROUP BY keyword
"""
