"""Column expressions of the trend engine: times, labels, keys and JSON series."""

from hashpulse.functions.keys import (
    BUCKET_SEPARATOR, bucket_day, bucket_day_label, bucket_key, bucket_keyword,
    key_prefixes_before_separator)
from hashpulse.functions.series_json import (
    decode_series_json, label_points, series_to_object_json, series_to_pairs_json)
from hashpulse.functions.sql import register_sql_functions
from hashpulse.functions.time import (
    day_label, hour_key, hour_label, ntz_micros, parse_created_at, parse_day_label,
    parse_hour_label, post_hour)

__all__ = [
    "BUCKET_SEPARATOR", "bucket_day", "bucket_day_label", "bucket_key", "bucket_keyword",
    "key_prefixes_before_separator", "decode_series_json", "label_points",
    "series_to_object_json", "series_to_pairs_json", "register_sql_functions", "day_label",
    "hour_key", "hour_label", "ntz_micros", "parse_created_at", "parse_day_label",
    "parse_hour_label", "post_hour",
]
