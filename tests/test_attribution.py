"""Purchases are credited to the last touch before them, once, within the time allowed."""

from __future__ import annotations

from datetime import datetime

import pytest

from chronofeat.operators.attribution import campaign_attribution
from chronofeat.plans import attribution
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(attribution.campaign_attribution(spark, data_dir), data_dir, attribution.CAMPAIGN_ATTRIBUTION_SQL)


def test_bounds_ties_and_campaigns_without_purchases(spark):
    def at(text: str) -> datetime:
        return datetime.fromisoformat(text)

    # Requests and purchases made up for the test.
    requests = spark.createDataFrame(
        [(1, 7, at("2022-01-01 10:00"), " Spring "), (2, 7, at("2022-01-10 10:00"), "spring"), (3, 7, at("2022-01-10 10:00"), "mail"),
         (4, 8, at("2022-01-01 00:00"), None), (5, 9, at("2022-01-01 00:00"), "idle"), (6, None, at("2022-01-01 00:00"), "lost"),
         (7, 8, None, "lost")],
        "request_id long, customer_id long, request_ts timestamp_ntz, campaign string")
    purchases = spark.createDataFrame(
        [(7, at("2022-01-01 09:59"), 1.0), (7, at("2022-01-01 10:00"), 2.0), (7, at("2022-01-10 10:00"), 4.0),
         (7, at("2022-02-09 09:59"), 8.0), (7, at("2022-02-09 10:00"), 16.0), (8, at("2022-01-05 00:00"), None),
         (8, at("2022-01-05 00:00"), None), (8, None, 32.0)],
        "customer_id long, invoice_ts timestamp_ntz, revenue double")
    found = {r[0]: tuple(r)[1:] for r in campaign_attribution(purchases, requests).collect()}
    assert found == {"spring": (2, 1, 1, 1, 2.0), "mail": (1, 1, 2, 1, 12.0), None: (1, 1, 2, 1, 0.0), "idle": (1, 1, 0, 0, 0.0)}
