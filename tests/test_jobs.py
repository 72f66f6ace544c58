"""The spark-submit entry fills a store and refreshes a range of it."""

from __future__ import annotations

import pytest

from chronofeat import jobs
from chronofeat.session import new_run_dir
from chronofeat.plans.storage import read_features


def test_backfill_and_refresh_of_a_range(spark, data_root):
    store = new_run_dir(spark, "test-jobs")
    place = ["--data", f"{data_root}/sf0.001", "--store", store]
    n = jobs.run(spark, jobs.parse(["backfill", *place])).count()
    part = jobs.run(spark, jobs.parse(["backfill", *place, "--start", "2022-01-01", "--end", "2022-03-31"])).count()
    assert 0 < part < n == read_features(spark, store).count()


def test_a_range_needs_both_dates():
    with pytest.raises(SystemExit):
        jobs.parse(["backfill", "--data", "x", "--store", "y", "--start", "2022-01-01"])
