"""Plan shape: filters reach the scan, no Python in the hot path, bounded top-k."""

from __future__ import annotations

import contextlib
import io
import os

from hashpulse.plans import catalog


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_language_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(catalog.hourly_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "text:string>>>>" in scan and "user_id" not in scan and "received_at" not in scan


def test_core_jobs_run_without_python(spark, sf001):
    for job in (catalog.hourly_counts, catalog.multi_horizon_trend, catalog.search_trends,
                catalog.history_trend, catalog.week_regex_lookup, catalog.day_trend):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.top_rising_keywords(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_regex_lookup_is_an_equi_join(spark, sf001):
    plan = _plan(catalog.week_regex_lookup(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_work_folders_live_under_the_checkpoint_root(spark):
    from hashpulse.sources.tables import new_work_dir, shared_root
    path = new_work_dir(spark, "probe")
    assert path.startswith(shared_root(spark)) and os.path.isdir(path.removeprefix("file:"))


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    jobs = (catalog.hourly_counts, catalog.multi_horizon_trend, catalog.day_trend,
            catalog.day_expiry, catalog.search_trends, catalog.parse_created_at_job)

    def run(job):
        return sorted(tuple(r) for r in job(spark, sf0001).collect())

    before = [run(job) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [run(job) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
