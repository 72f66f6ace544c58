"""Feature-view declarations: stored schemas are checked before rows are read; references resolve strictly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronofeat.operators.views import LOYALTY_VIEW, FeatureView, resolve_feature_refs
from chronofeat.plans import retrieval
from chronofeat.session import new_run_dir
from pyspark.sql import types as T


def test_conform_keeps_rows_and_declared_columns(spark, sf001):
    got = retrieval.conform_feature_view(spark, sf001)
    assert got.columns == ["customer_id", "event_timestamp", "points_balance", "lifetime_orders", "redemption_rate"]
    assert got.count() == spark.read.parquet(f"{sf001}/loyalty_snapshots.parquet").count()


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_conform_fails_on_stored_mismatch(spark, sf001, change):
    rows = spark.read.parquet(f"{sf001}/loyalty_snapshots.parquet")
    bad = rows.drop("lifetime_orders") if change == "drop" else rows.withColumn("points_balance", F.col("points_balance").cast("double"))
    folder = new_run_dir(spark, "test-view")
    bad.write.parquet(f"{folder}/loyalty_snapshots.parquet")
    with pytest.raises(ValueError):
        retrieval.conform_feature_view(spark, folder)


def test_field_repeating_the_key_is_rejected():
    view = FeatureView("v", "customer_id", T.LongType(), "event_timestamp",
                       T.StructType([T.StructField("customer_id", T.LongType())]))
    with pytest.raises(ValueError):
        view.validate_declaration()


def test_feature_references_resolve_or_fail():
    assert resolve_feature_refs(["loyalty:points_balance", "customer_rfm_features:frequency"]) == {
        "loyalty": ["points_balance"], "customer_rfm_features": ["frequency"]}
    for refs in (["loyalty:nope"], ["nope:frequency"], ["frequency"],
                 ["loyalty:points_balance", "loyalty:points_balance"]):
        with pytest.raises(ValueError):
            resolve_feature_refs(refs)
    assert LOYALTY_VIEW.tie_breaker == "created_ts"
