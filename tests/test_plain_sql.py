"""Each job with a plain-SQL statement of its result equals DuckDB's answer, on clean and dirty tables."""

from __future__ import annotations

import pytest

from chronofeat.plans import features, labels
from tests.frames import assert_matches_sql

CASES = [
    ("clean_transactions", features.clean_transactions, features.CLEAN_TRANSACTIONS_SQL),
    ("time_extent", features.time_extent, features.TIME_EXTENT_SQL),
    ("rolling_cutoffs", features.rolling_cutoffs, features.ROLLING_CUTOFFS_SQL),
    ("assign_cutoffs", features.assign_cutoffs, features.ASSIGN_CUTOFFS_SQL),
    ("customer_first_purchase", features.customer_first_purchase, features.CUSTOMER_FIRST_PURCHASE_SQL),
    ("rfm_features", features.rfm_features, features.RFM_FEATURES_SQL),
    ("behavior_features", features.behavior_features, features.BEHAVIOR_FEATURES_SQL),
    ("feature_snapshot", features.feature_snapshot, features.FEATURE_SNAPSHOT_SQL),
    ("invoice_rollup", features.invoice_rollup, features.INVOICE_ROLLUP_SQL),
    ("order_gaps", features.order_gaps, features.ORDER_GAPS_SQL),
    ("daily_feature_backfill", features.daily_feature_backfill, features.DAILY_FEATURE_BACKFILL_SQL),
    ("purchase_labels", labels.purchase_labels, labels.PURCHASE_LABELS_SQL),
    ("training_spine", labels.training_spine, labels.TRAINING_SPINE_SQL),
    ("cutoff_population", labels.cutoff_population, labels.CUTOFF_POPULATION_SQL),
    ("temporal_split", labels.temporal_split, labels.TEMPORAL_SPLIT_SQL),
    ("split_summary", labels.split_summary, labels.SPLIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["cutoff"]: r for r in labels.cutoff_population(spark, data_dir).collect()}
    approx = {r["cutoff"]: r for r in labels.approx_cutoff_population(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert a["lookback_purchase_lines"] == e["lookback_purchase_lines"]
        for x, y in (("active_customers_approx", "active_customers"), ("horizon_buyers_approx", "horizon_buyers")):
            assert abs(a[x] - e[y]) <= max(1, 0.05 * e[y])
    behavior = {(r["customer_id"], r["event_timestamp"]): r["n_unique_products"]
                for r in features.behavior_features(spark, data_dir).collect()}
    products = {(r["customer_id"], r["event_timestamp"]): r["n_unique_products_approx"]
                for r in features.approx_unique_products(spark, data_dir).collect()}
    assert set(products) == set(behavior)
    for k, v in behavior.items():
        assert abs(products[k] - v) <= max(1, 0.05 * v)
