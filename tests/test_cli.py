"""The command-line entry runs a catalog job and stores its result."""

from __future__ import annotations

import os

import pytest

from hashpulse.__main__ import jobs, main


def test_cli_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "keywords")
    main(["keyword_count", sf0001, out])
    assert spark.read.parquet(out).first()["keywords"] > 0
    with pytest.raises(Exception):
        main(["keyword_count", sf0001, out])


def test_cli_lists_every_catalog_job():
    assert {"hourly_counts", "multi_horizon_trend", "load_tiers", "search_trends"} <= set(jobs())
