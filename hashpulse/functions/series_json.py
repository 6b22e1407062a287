"""JSON encodings of an hourly series, as the one-day cache stores them.

Two shapes are in use: the writer's list of pairs
``[["2022-11-29 6:00", 2], ["2022-11-29 9:00", 1]]`` and the reader's object
``{"2022-11-29 6:00":2,"2022-11-29 9:00":1}``.  Both are built and decoded
with built-in functions on whole arrays, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashpulse.functions.time import as_column, hour_label, parse_hour_label

_ENTRY = "struct<label:string,n:bigint>"


def series_to_pairs_json(series: Column | str) -> Column:
    """Encode ``array<struct<hour_ts, n>>`` (already in order) as the pair form."""
    items = F.transform(as_column(series), lambda p: F.concat(
        F.lit('["'), hour_label(p["hour_ts"]), F.lit('", '), p["n"].cast("string"), F.lit("]")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def series_to_object_json(series: Column | str) -> Column:
    """Encode ``array<struct<hour_ts, n>>`` (already in order) as the object form."""
    items = F.transform(as_column(series), lambda p: F.concat(
        F.lit('"'), hour_label(p["hour_ts"]), F.lit('":'), p["n"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))


def decode_series_json(payload: Column | str) -> Column:
    """Decode a cached payload into ``array<struct<label, n>>`` in written order.

    The pair form and the object form are both accepted; anything else
    (empty, cut short, another JSON value) gives NULL.  Entries keep their
    order and repeats, so callers can let the last of a repeated label win.
    """
    payload = as_column(payload)
    head = F.substring(F.ltrim(payload), 1, 1)
    pairs = F.transform(
        F.from_json(payload, "array<array<string>>"),
        lambda p: F.struct(F.get(p, 0).alias("label"), F.get(p, 1).try_cast("bigint").alias("n")))
    entries = F.transform(
        F.map_entries(F.from_json(payload, "map<string,string>")),
        lambda e: F.struct(e["key"].alias("label"), e["value"].try_cast("bigint").alias("n")))
    return (F.when(head == "[", pairs)
            .when(head == "{", entries)
            .cast(f"array<{_ENTRY}>"))


def label_points(decoded: Column | str) -> Column:
    """``array<struct<pos, hour_ts, n>>`` of decoded entries whose label and count read."""
    with_pos = F.transform(as_column(decoded), lambda e, i: F.struct(
        i.alias("pos"), parse_hour_label(e["label"]).alias("hour_ts"), e["n"].alias("n")))
    return F.filter(with_pos, lambda p: p["hour_ts"].isNotNull() & p["n"].isNotNull())
