"""Stored tables follow their input exactly; model jobs write what they return; approximations stay close."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronofeat.operators import features, grid, metrics
from chronofeat.plans import retrieval, storage
from chronofeat.plans.common import cleaned_lines
from chronofeat.session import new_run_dir
from tests.frames import assert_frames_equal


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_withdrawn_lines_leave_no_rows(spark, small):
    cleaned, root = cleaned_lines(spark, small), new_run_dir(spark, "test-withdrawn")
    storage.backfill(cleaned, root)
    origin = cleaned.agg(F.min("invoice_ts")).first()[0].isoformat(sep=" ")
    left = cleaned.where("invoice_ts < timestamp_ntz'2021-12-01' or invoice_ts >= timestamp_ntz'2022-07-01'")
    storage.refresh_range(left, root, "2022-01-01", "2022-09-30", origin=origin)
    windowed = features.windowed_lines(left, anchor=grid.grid_anchor(left, origin=origin))
    want = features.snapshot_features(windowed, features.customer_first_purchase(left))
    in_range = F.to_date("event_timestamp").between("2022-01-01", "2022-09-30")
    got = storage.read_features(spark, root).where(in_range)
    assert_frames_equal(got.toPandas(), want.where(in_range).select(*storage.FEATURE_COLUMNS).toPandas())


def test_only_customers_of_late_lines_are_computed_anew(spark, sf001):
    cleaned, root = cleaned_lines(spark, sf001), new_run_dir(spark, "test-late")
    origin = cleaned.agg(F.min("invoice_ts")).first()[0].isoformat(sep=" ")
    late = (F.col("customer_id") % 3 == 0) & F.col("invoice_ts").between("2022-02-01", "2022-03-01")
    storage.backfill(cleaned.where(~late), root, origin=origin)
    customers = cleaned.where(late).select("customer_id").distinct()
    assert customers.count() > 1
    # Lines of other customers are withheld, so their rows can only be those stored before.
    theirs = cleaned.join(customers, "customer_id", "left_semi")
    last = storage.read_features(spark, root).agg(F.max("event_timestamp")).first()[0]
    storage.refresh_range(theirs, root, "2022-02-01", "2022-12-31", origin=origin, last_cutoff=last, customers=customers)
    want = features.all_features(cleaned).select(*storage.FEATURE_COLUMNS)
    assert_frames_equal(storage.read_features(spark, root).toPandas(), want.toPandas())


def test_stopped_backfill_leaves_nothing_committed(spark, small, monkeypatch):
    cleaned, root = cleaned_lines(spark, small), new_run_dir(spark, "test-stopped")
    storage.backfill(cleaned, root)
    assert storage.read_committed_features(spark, root).count() == storage.read_features(spark, root).count()

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_feature_tables", stop)
        with pytest.raises(RuntimeError):
            storage.backfill(cleaned, root)
    assert storage.read_committed_features(spark, root).count() == 0


def test_auc_of_rare_events(spark):
    rows = spark.range(4000).select(
        F.lit("m").alias("model_version"), F.col("id").alias("customer_id"), (F.col("id") % 50 == 0).cast("long").alias("purchased"),
        ((F.when(F.col("id") % 50 == 0, 0.4).otherwise(0.0) + F.pmod(F.xxhash64("id"), F.lit(600)) / 1000) * 0.001)
        .alias("purchase_probability"))
    exact = metrics.roc_auc(rows, ["model_version"]).first().roc_auc
    assert abs(metrics.binned_roc_auc(rows, ["model_version"]).first().roc_auc_approx - exact) < 0.005


def test_leaks_are_found(spark, small):
    honest = retrieval.training_set(spark, small)
    assert retrieval.label_leakage_check(spark, small, honest).isEmpty()
    row = honest.orderBy("customer_id", "event_timestamp").first()
    leaked = honest.withColumn("monetary", F.when(
        (F.col("customer_id") == row.customer_id) & (F.col("event_timestamp") == row.event_timestamp), F.col("monetary") + 0.01)
        .otherwise(F.col("monetary")))
    found = retrieval.label_leakage_check(spark, small, leaked).collect()
    assert [(r.customer_id, r.event_timestamp) for r in found] == [(row.customer_id, row.event_timestamp)]
    assert found[0].asDict().keys() == row.asDict().keys()
