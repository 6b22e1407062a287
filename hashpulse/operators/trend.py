"""Trend measures over hourly series, for every keyword at once.

A keyword's trend compares its **second** observed hour (the baseline)
with its **last** observed hour.  Silent hours are never points, so the
baseline count is never zero for counted data.  The rules:

* ``percent`` = 100 * (last - base) / base, rounded to one decimal with
  halves away from zero, computed exactly in integer arithmetic; NULL with
  fewer than two points or a zero baseline; never ``-0.0``.
* ``direction`` is ``increased`` when last > base, otherwise ``decreased``
  (a flat series and a one-point series are ``decreased``).
* ``holding`` is last >= base, the chart colour's reading, so a flat series
  is ``decreased`` yet holding; false with fewer than two points.

The endpoints come from one window pass per group over the hourly rows,
which are already aggregated, so a group holds at most one row per hour of
the span however popular the keyword is.  The aggregate that follows
reuses the window's partitioning, so there is a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREND_COLUMNS = ["points", "base_n", "last_n", "percent", "direction", "holding"]


def trend_endpoints(hourly: DataFrame, keys: tuple[str, ...] = ("keyword",),
                    baseline: int = 2) -> DataFrame:
    """Per group: ``points``, the baseline hour and count, the last hour and count.

    ``baseline`` is the 1-based position of the baseline point among the
    observed hours: the second one by default, the first with ``baseline=1``.
    """
    order = Window.partitionBy(*keys).orderBy("hour_ts")
    ranked = hourly.select(*keys, "hour_ts", "n", F.row_number().over(order).alias("_rank"))
    second = F.col("_rank") == baseline
    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.when(second, F.col("hour_ts"))).alias("base_hour"),
        F.max(F.when(second, F.col("n"))).alias("base_n"),
        F.max("hour_ts").alias("last_hour"),
        F.max_by("n", "hour_ts").alias("last_n"))


def trend_percent(base_n: str = "base_n", last_n: str = "last_n") -> Column:
    """Exact signed percent change with one decimal, halves away from zero.

    ``round(1000 * |last - base| / base)`` with halves up is the integer
    ``(2000 * |last - base| + base) div (2 * base)``; the sign is applied
    afterwards, so a zero change is ``0.0``, never ``-0.0``.
    """
    base, last = F.col(base_n), F.col(last_n)
    tenths = F.expr(f"(2000 * abs(`{last_n}` - `{base_n}`) + `{base_n}`) div nullif(2 * `{base_n}`, 0)")
    signed = F.when(last < base, -tenths).otherwise(tenths)
    return F.when(base.isNotNull() & (base != 0), signed.cast("double") / F.lit(10.0))


def trend_direction(base_n: str = "base_n", last_n: str = "last_n",
                    flat_label: str | None = None) -> Column:
    """``increased`` when the last count exceeds the baseline, else ``decreased``.

    With ``flat_label`` set, a series whose last count equals its baseline
    gets that label (such as ``not changed``) instead of ``decreased``.
    """
    rising = F.when(F.col(last_n) > F.col(base_n), F.lit("increased"))
    if flat_label is not None:
        rising = rising.when(F.col(last_n) == F.col(base_n), F.lit(flat_label))
    return rising.otherwise(F.lit("decreased"))


def trend_holding(base_n: str = "base_n", last_n: str = "last_n") -> Column:
    """The last count is at least the baseline; false without a baseline."""
    return F.coalesce(F.col(last_n) >= F.col(base_n), F.lit(False))


def with_trend_measures(endpoints: DataFrame, flat_label: str | None = None) -> DataFrame:
    """Add ``percent``, ``direction`` and ``holding`` to endpoint rows."""
    return endpoints.select(
        "*",
        trend_percent("base_n", "last_n").alias("percent"),
        trend_direction("base_n", "last_n", flat_label).alias("direction"),
        trend_holding("base_n", "last_n").alias("holding"))


def trend_table(hourly: DataFrame, keys: tuple[str, ...] = ("keyword",), baseline: int = 2,
                flat_label: str | None = None) -> DataFrame:
    """One trend row per group of ``(*keys, hour_ts, n)`` rows."""
    measured = with_trend_measures(trend_endpoints(hourly, keys, baseline), flat_label)
    return measured.select(*keys, *TREND_COLUMNS)


def top_by_percent(trends: DataFrame, k: int, group: str = "horizon") -> DataFrame:
    """The ``k`` rows with the greatest percent per group, ranked 1..k.

    Ties go to the greater last count, then the smaller keyword.  The filter
    on ``row_number`` lets Spark cut each task's candidates to ``k`` per
    group before the shuffle, so no task ever receives a whole group.
    """
    order = Window.partitionBy(group).orderBy(
        F.desc("percent"), F.desc("last_n"), F.asc("keyword"))
    ranked = (trends.where(F.col("percent").isNotNull())
              .withColumn("rank", F.row_number().over(order)))
    return ranked.where(F.col("rank") <= k)
