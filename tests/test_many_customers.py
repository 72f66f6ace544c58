"""Jobs whose intermediate rows must not multiply, or pass through the driver, as customers grow in number."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from chronofeat.config import Windows
from chronofeat.operators import features, labels, rolling
from chronofeat.operators.cleaning import clean_transactions
from chronofeat.plans import storage
from chronofeat.session import new_run_dir
from chronofeat.sources.tables import INVOICE_LINES
from tests.frames import assert_frames_equal


@pytest.fixture(scope="module")
def cleaned(spark):
    """Lines made up for the test: invoice A comes back after 9 and 150 days, one line has no invoice number."""
    bought = [("A", 1, "2021-01-01 10:00"), ("A", 1, "2021-01-10 09:00"), ("A", 1, "2021-06-09 11:00"), ("B", 1, "2021-03-02 10:00"),
              (None, 1, "2021-04-11 10:00"), ("G", 2, "2021-02-01 10:00"), ("G", 2, "2021-05-02 10:00"), ("D", 2, "2021-12-30 10:00"),
              ("CX", 2, "2021-03-01 10:00"), ("E", 3, "2021-04-01 10:00"), ("E", 3, "2021-04-01 10:00"), ("F", 3, "2021-04-28 09:00")]
    rows = [(no, "P1", None, 2, datetime.fromisoformat(ts), 1.5, float(customer), "UK", datetime.fromisoformat(ts)) for no, customer, ts in bought]
    return clean_transactions(spark.createDataFrame(rows, INVOICE_LINES)).localCheckpoint()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("windows", [Windows(90, 30, 1), Windows(30, 10, 7), Windows(10, 10, 15)])
def test_features_of_close_cutoffs_equal_those_of_the_plain_grid(cleaned, windows):
    assert_frames_equal(features.rfm_features_dense(cleaned, windows).toPandas(), features.rfm_features(cleaned, windows).toPandas())


def test_features_of_close_cutoffs_are_copied_to_them_last(cleaned):
    plan = _plan(features.rfm_features_dense(cleaned, Windows(90, 30, 1)))
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")


@pytest.mark.parametrize("windows", [Windows(90, 30, 30), Windows(30, 10, 7), Windows(10, 10, 15)])
def test_features_of_reduced_lines_equal_those_of_copied_lines(cleaned, windows):
    reduced, first = features.windowed_lines(cleaned, windows), features.customer_first_purchase(cleaned)
    copied = features.Windowed(reduced.lines, reduced.stamp)
    assert_frames_equal(features.snapshot_features(reduced, first).toPandas(), features.snapshot_features(copied, first).toPandas())


@pytest.mark.parametrize("job", [features.behavior_features, labels.training_spine])
def test_lines_are_reduced_before_they_are_copied_to_cutoffs(cleaned, job):
    copies = _plan(job(cleaned)).split("Generate explode(sequence")[1:]
    assert copies and all("Exchange" in below.split("Scan")[0] for below in copies)


def test_buyers_are_not_shuffled_for_each_cutoff(cleaned):
    plan = _plan(rolling.product_rolling_aggregates(cleaned))
    assert not re.search(r"hashpartitioning\([^)]*cutoff_index[^)]*customer_id", plan)


def test_buyers_count_once_in_each_window(cleaned):
    got = {r["event_timestamp"]: r for r in rolling.product_rolling_aggregates(cleaned).collect()}
    row = got[datetime(2021, 5, 1, 10)]
    assert (row["units_7d"], row["units_30d"], row["units_90d"]) == (2, 8, 12)
    assert (row["buyers_7d"], row["buyers_30d"], row["buyers_90d"]) == (1, 2, 3)


def test_stored_cutoffs_broadcast_no_customers(spark, cleaned, monkeypatch):
    plans = []
    monkeypatch.setattr(storage, "materialize", lambda df: (plans.append(_plan(df)), df)[1])
    storage.store_cutoffs(cleaned, new_run_dir(spark, "test-cutoff"), [datetime(2021, 5, 1, 10)])
    assert plans and not any("BroadcastExchange" in p for p in plans)
