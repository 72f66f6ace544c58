"""Exact values on small hand-built tables, including edge rows (bounds, nulls, odd prefixes)."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chronofeat.config import Windows
from chronofeat.functions.time import ts_literal
from chronofeat.operators import asof, features, grid, labels, metrics
from chronofeat.operators.cleaning import clean_transactions
from chronofeat.sources.tables import INVOICE_LINES


def _raw(spark, rows):
    """Raw invoice lines from (customer, invoice, stock, 'YYYY-MM-DD HH:MM', qty, price)."""
    data = [
        (inv, stock, None, qty, datetime.fromisoformat(ts), price, None if cust is None else float(cust), "UK",
         datetime.fromisoformat(ts))
        for cust, inv, stock, ts, qty, price in rows
    ]
    df = spark.createDataFrame(data, "invoice_no string, stock_code string, description string, quantity long, "
                                     "invoice_ts timestamp, unit_price double, customer_id double, country string, "
                                     "received_ts timestamp")
    return df.select([F.col(f.name).cast(f.dataType) for f in INVOICE_LINES.fields])


def test_grid_starts_at_the_first_line_and_leaves_room_for_the_horizon(spark):
    lines = clean_transactions(_raw(spark, [(8, "31", "P", "2023-09-20 17:30", 2, 4.0), (9, "30", "Q", "2023-03-05 08:00", 1, 2.0)]))
    got = [r["cutoff"] for r in grid.rolling_cutoffs(lines, Windows(60, 20, 25)).orderBy("cutoff_index").collect()]
    assert got == [datetime(2023, 5, 4, 8), datetime(2023, 5, 29, 8), datetime(2023, 6, 23, 8), datetime(2023, 7, 18, 8),
                   datetime(2023, 8, 12, 8)]


def test_short_log_has_no_cutoffs(spark):
    lines = clean_transactions(_raw(spark, [(1, "1", "A", "2023-01-01 10:00", 1, 1.0),
                                            (1, "2", "A", "2023-02-01 10:00", 1, 1.0)]))
    assert grid.rolling_cutoffs(lines).count() == 0
    assert features.rfm_features(lines).count() == 0


EDGE_ROWS = [
    (1, "100", "A", "2022-12-01 09:00", 1, 10.0),
    (1, "101", "A", "2023-01-31 12:00", 2, 5.0),
    (1, "101", "B", "2023-01-31 12:00", 1, 20.0),
    (1, "102", "A", "2023-02-02 11:00", 3, 5.0),
    (1, "C104", "A", "2023-03-01 10:00", -1, 5.0),
    (1, "103", "C", "2023-03-31 13:00", 1, 7.5),
    (1, "105", "A", "2023-04-01 12:00", 1, 5.0),
    (2, "200", "A", "2023-03-10 08:00", 4, 2.5),
    (2, "C201", "A", "2023-04-05 00:00", -4, 2.5),
    (2, "202", "A", "2023-05-01 12:00", 1, 2.5),
    (3, "C300", "B", "2023-03-15 00:00", -1, 20.0),
    (3, "301", "B", "2023-04-10 00:00", 1, 20.0),
    (4, "400", "A", "2023-01-31 11:59", 1, 5.0),
    (None, "500", "A", "2023-03-01 00:00", 1, 5.0),
    (5, "c600", "D", "2023-02-10 00:00", -2, 3.0),
    (5, "601", None, "2023-02-10 06:00", 1, None),
    (6, None, "A", "2023-03-20 12:00", 2, 4.0),
    (7, "700", "A", "2023-04-01 11:59", 1, 3.0),
    (7, "700", "B", "2023-04-01 12:01", 1, 9.0),
]


@pytest.fixture(scope="module")
def edges(spark):
    return clean_transactions(_raw(spark, EDGE_ROWS))


def test_edge_rfm_and_labels(edges):
    c = ts_literal("2023-04-01 12:00:00")
    snap = {r["customer_id"]: r for r in features.feature_snapshot(edges, c, 60).collect()}
    lab = {r["customer_id"]: r["purchased"] for r in labels.purchase_labels(edges, c, 60, 30).collect()}
    expected = {1: (0, 3, 52.5, 121, 1), 2: (22, 1, 10.0, 22, 0), 5: (50, 2, -6.0, 50, 0),
                6: (12, 0, 8.0, 12, 0), 7: (0, 1, 3.0, 0, 1)}
    assert sorted(snap) == sorted(expected) == sorted(lab)
    for cust, (rec, freq, mon, ten, bought) in expected.items():
        r = snap[cust]
        assert (r["recency_days"], r["frequency"], r["tenure_days"], lab[cust]) == (rec, freq, ten, bought)
        assert r["monetary"] == pytest.approx(mon)


def test_edge_behaviour(edges):
    c = ts_literal("2023-04-01 12:00:00")
    snap = {r["customer_id"]: r for r in features.feature_snapshot(edges, c, 60).collect()}
    expected = {1: (17.5, 7 / 3, 3, 0.25, 29.0), 2: (10.0, 4.0, 1, 0.0, 0.0), 5: (-3.0, -0.5, 1, 0.0, 0.0),
                7: (3.0, 1.0, 1, 0.0, 0.0)}
    assert snap[6]["avg_order_value"] is None and snap[6]["n_unique_products"] is None
    for cust, (aov, basket, prods, rr, cad) in expected.items():
        r = snap[cust]
        assert r["avg_order_value"] == pytest.approx(aov)
        assert r["avg_basket_size"] == pytest.approx(basket)
        assert (r["n_unique_products"], r["return_rate"], r["avg_days_between_purchases"]) == (prods, rr, cad)


def test_edge_cleaning(edges):
    rows = {(r["customer_id"], r["invoice_no"]): r for r in edges.collect()}
    assert edges.count() == 18 and (None, "500") not in rows
    assert rows[(5, "c600")]["is_cancellation"] is False
    assert rows[(6, None)]["is_cancellation"] is False
    assert rows[(1, "C104")]["is_cancellation"] is True
    assert rows[(5, "601")]["revenue"] is None


@pytest.fixture(scope="module")
def asof_inputs(spark):
    view = spark.createDataFrame(
        [(1, datetime(2023, 1, 1), 10), (1, datetime(2023, 2, 1), None), (1, datetime(2023, 3, 1), 30),
         (2, datetime(2023, 2, 1), 7)],
        "customer_id long, event_timestamp timestamp, value long",
    ).withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp_ntz"))
    spine_rows = [(0, 1, datetime(2022, 12, 31)), (1, 1, datetime(2023, 1, 1)), (2, 1, datetime(2023, 1, 11)),
                  (3, 1, datetime(2023, 2, 15)), (4, 1, datetime(2023, 3, 1)), (5, 1, datetime(2023, 3, 1)),
                  (6, 2, datetime(2024, 1, 1)), (7, 3, datetime(2023, 3, 1)), (8, None, datetime(2023, 3, 1)),
                  (9, 1, None)]
    spine = spark.createDataFrame(spine_rows, "row long, customer_id long, ts timestamp").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    return spine, view


D = datetime


@pytest.mark.parametrize("strict,ttl,expected", [
    (False, 0, [None, D(2023, 1, 1), D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1), D(2023, 3, 1), D(2023, 2, 1), None, None, None]),
    (True, 0, [None, None, D(2023, 1, 1), D(2023, 2, 1), D(2023, 2, 1), D(2023, 2, 1), D(2023, 2, 1), None, None, None]),
    (False, 10, [None, D(2023, 1, 1), D(2023, 1, 1), None, D(2023, 3, 1), D(2023, 3, 1), None, None, None, None]),
])
def test_asof_matches(asof_inputs, strict, ttl, expected):
    spine, view = asof_inputs
    out = asof.asof_join(spine, view, ["customer_id"], "ts", "event_timestamp", ["value"], strict=strict, ttl_days=ttl)
    rows = sorted(out.collect(), key=lambda r: r["row"])
    assert [r["feature_ts"] for r in rows] == expected
    by_ts = {r["feature_ts"]: r["value"] for r in rows if r["customer_id"] == 1 and r["feature_ts"]}
    if D(2023, 2, 1) in by_ts:
        assert by_ts[D(2023, 2, 1)] is None


def test_asof_rejects_colliding_names(asof_inputs):
    spine, view = asof_inputs
    with pytest.raises(ValueError):
        asof.asof_join(spine.withColumn("value", F.lit(1)), view, ["customer_id"], "ts", "event_timestamp", ["value"])
    with pytest.raises(ValueError):
        asof.asof_join(spine, view, ["customer_id"], "ts", "event_timestamp", ["missing"])


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up scores for the metric checks.
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.5), (0, 0.4), (0, 0.2), (0, 0.1)]
    return spark.createDataFrame([(i, "m", y, p) for i, (y, p) in enumerate(rows)],
                                 "customer_id long, model_version string, purchased long, purchase_probability double")


def test_metrics_on_hand_checked_scores(scored):
    g = ["model_version"]
    c = metrics.confusion_counts(scored, g).collect()[0]
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 1, 4)
    assert metrics.accuracy(scored, g).collect()[0]["accuracy"] == pytest.approx(0.75)
    assert metrics.positive_class_f1(scored, g).collect()[0]["f1"] == pytest.approx(2 / 3)
    assert metrics.roc_auc(scored, g).collect()[0]["roc_auc"] == pytest.approx(0.8)
    assert metrics.log_loss(scored, g).collect()[0]["log_loss"] == pytest.approx(0.497656, abs=1e-6)
    report = {r["label"]: r for r in metrics.classification_report(scored, g).collect()}
    assert report["1"]["f1_score"] == pytest.approx(2 / 3) and report["1"]["support"] == 3
    assert report["0"]["precision_score"] == pytest.approx(0.8) and report["0"]["support"] == 5
    assert report["macro avg"]["f1_score"] == pytest.approx(11 / 15)
    assert report["weighted avg"]["f1_score"] == pytest.approx(0.75)


def test_request_time_rfm_counts_repeated_invoices_once(spark):
    from chronofeat.operators.request_time import rfm_at_requests
    # Made-up lines: invoice X of customer 1 recurs at three times, Y once, Z is a cancellation.
    rows = [
        (1, "X", "A", "2023-01-01 10:00", 1, 2.0), (1, "X", "B", "2023-02-01 10:00", 2, 3.0),
        (1, "X", "A", "2023-03-20 10:00", 1, 4.0), (1, "Y", "A", "2023-03-01 00:00", 5, None),
        (1, "CZ", "A", "2023-03-05 00:00", -1, 2.0), (1, None, "A", "2023-03-10 00:00", 1, 1.5),
        (2, "X", "A", "2023-03-01 00:00", 1, 9.0),
    ]
    lines = clean_transactions(_raw(spark, rows))
    times = ["2023-01-01 10:00", "2023-01-15 00:00", "2023-02-01 10:00", "2023-03-02 00:00", "2023-03-20 10:00",
             "2023-04-01 00:00", "2023-05-02 10:00", "2023-06-20 00:00", "2023-06-18 10:00"]
    pairs = spark.createDataFrame([(c, datetime.fromisoformat(t)) for c in (1, 2, 3) for t in times],
                                  "customer_id long, request_ts timestamp").withColumn(
        "request_ts", F.col("request_ts").cast("timestamp_ntz"))
    got = {(r["customer_id"], r["request_ts"]): r for r in rfm_at_requests(lines, pairs, 90).collect()}
    buys = [(c, inv, datetime.fromisoformat(ts), q * p if p is not None else None)
            for c, inv, _, ts, q, p in rows if not (inv or "").startswith("C")]
    expected = {}
    for c in (1, 2, 3):
        first = min((t for cc, _, t, _ in buys if cc == c), default=None)
        for t in times:
            C = datetime.fromisoformat(t)
            win = [(inv, ts, rev) for cc, inv, ts, rev in buys if cc == c and C - timedelta(days=90) <= ts < C]
            if not win:
                continue
            expected[(c, C)] = ((C - max(ts for _, ts, _ in win)).days, len({i for i, _, _ in win if i is not None}),
                                sum(r for _, _, r in win if r is not None), (C - first).days)
    assert set(got) == set(expected)
    for k, (rec, freq, mon, ten) in expected.items():
        r = got[k]
        assert (r["recency_days"], r["frequency"], r["tenure_days"]) == (rec, freq, ten), k
        assert r["monetary"] == pytest.approx(mon), k
