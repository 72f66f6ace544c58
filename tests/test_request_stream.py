"""Requests answered as they arrive equal the batch as-of join; activity snapshots equal direct sums."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chronofeat.operators.asof import asof_join
from chronofeat.operators.views import LOYALTY_VIEW
from chronofeat.session import new_run_dir
from chronofeat.sources.tables import ENTITY_REQUESTS, INTERACTIONS, LOYALTY_SNAPSHOTS
from chronofeat.streaming import activity, requests
from tests.frames import assert_frames_equal

START = datetime(2022, 1, 1)


def test_requests_wait_for_their_snapshots(spark):
    # Made-up requests and loyalty rows: requests run ahead, some can't match, one match is too old.
    def snapshot(customer, day, points):
        return (customer, START + timedelta(days=day), START + timedelta(days=day, hours=1), points, 1, 0.5)

    def request(k, customer, day):
        return (k, customer, None if day is None else START + timedelta(days=day), "c")

    asked = [[request(1, 1, 10), request(2, 1, 20), request(3, None, 5), request(4, 2, None), request(5, 9, 3)],
             [request(6, 1, 60), request(7, 2, 40), request(1, 1, 10)], []]
    known = [[snapshot(1, 1, 10), snapshot(2, 2, 5)], [snapshot(1, 9, 11), snapshot(1, 19, 12)], [snapshot(3, 45, 1), snapshot(1, 59, 13)]]
    run = new_run_dir(spark, "test-requests")
    for k, (new_requests, new_snapshots) in enumerate(zip(asked, known, strict=True)):
        spark.createDataFrame(new_requests, ENTITY_REQUESTS).write.parquet(f"{run}/requests/{k}")
        spark.createDataFrame(new_snapshots, LOYALTY_SNAPSHOTS).write.parquet(f"{run}/snapshots/{k}")
        requests.start_request_stream(spark, f"{run}/requests/*", f"{run}/snapshots/*", f"{run}/answers", f"{run}/checkpoint").awaitTermination()
    every = spark.createDataFrame(sum(asked, []), ENTITY_REQUESTS).drop("campaign")
    expected = asof_join(every, spark.createDataFrame(sum(known, []), LOYALTY_SNAPSHOTS), ["customer_id"], "request_ts", "event_timestamp",
                         LOYALTY_VIEW.feature_names, tie_breaker="created_ts", ttl_days=30)
    assert_frames_equal(requests.read_answers(spark, f"{run}/answers").toPandas(), expected.toPandas())


def test_activity_snapshots(spark):
    # Made-up events of two customers; the second is silent after January but stays in the snapshots for 90 days.
    days = [(1, 0, 2.0), (1, 30.5, None), (2, 15, 4.0), (1, 40, 1.0), (1, 62, 8.0), (1, 100, 1.0), (1, 125, 1.0), (None, 50, 1.0)]
    run = new_run_dir(spark, "test-activity")
    for k, (customer, day, amount) in enumerate(days):
        at = START + timedelta(days=day)
        spark.createDataFrame([(k, customer, "s", "view", None, at, at, amount, "web", None)], INTERACTIONS).write.parquet(f"{run}/landing/{k}")
        if k in (2, 4, 7):  # stopped and started again
            activity.start_activity_stream(spark, f"{run}/landing/*", f"{run}/activity", f"{run}/checkpoint", files_per_batch=1).awaitTermination()
    got = {(r.customer_id, r.event_timestamp): tuple(r)[2:] for r in activity.read_activity(spark, f"{run}/activity").collect()}
    expected = {}
    for month in (datetime(2022, m, 1) for m in (2, 3, 4, 5)):
        for customer in (1, 2):
            ages = [((month - START).days - day, amount or 0) for c, day, amount in days if c == customer and 0 < (month - START).days - day <= 90]
            if ages:
                expected[customer, month] = (len(ages), sum(0.5 ** (a / 14) for a, _ in ages), sum(x * 0.5 ** (a / 14) for a, x in ages))
    assert set(got) == set(expected)
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures)
    assert spark.read.parquet(f"{run}/activity/sums").where(F.col("customer_id").isNull()).count() == 0
