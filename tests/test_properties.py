"""Properties of the pipeline: no look-ahead, order independence, and agreement between equivalent jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chronofeat.functions.time import ts_literal
from chronofeat.operators import asof, features, grid, labels
from chronofeat.plans.common import cleaned_lines
from chronofeat.sources.tables import read_named
from tests.frames import assert_frames_equal


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def cleaned(spark, small):
    return cleaned_lines(spark, small)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rows_at_or_after_cutoff_never_change_features(cleaned, seed):
    rng = random.Random(seed)
    cut = "2022-0{}-15 0{}:30:00".format(rng.randint(3, 9), rng.randint(0, 9))
    c = ts_literal(cut)
    before = features.feature_snapshot(cleaned, c, 90).toPandas()
    # Rewrite every line at or after C: other quantities, prices, invoices and an extra copy.
    later = cleaned.where(F.col("invoice_ts") >= c)
    changed = later.withColumn("quantity", F.col("quantity") * 7).withColumn("revenue", F.col("revenue") * 7) \
        .withColumn("invoice_no", F.concat(F.lit("X"), F.col("invoice_no")))
    edited = cleaned.where(F.col("invoice_ts") < c).unionByName(changed).unionByName(later)
    after = features.feature_snapshot(edited, c, 90).toPandas()
    assert_frames_equal(after, before)
    spine_before = labels.purchase_labels(cleaned, c).select("customer_id").toPandas()
    spine_after = labels.purchase_labels(edited, c).select("customer_id").toPandas()
    assert_frames_equal(spine_after, spine_before)


def test_partitioning_and_row_order_do_not_matter(cleaned):
    one = features.all_features(cleaned.coalesce(1)).toPandas()
    many = features.all_features(cleaned.repartition(13).orderBy(F.rand(5))).toPandas()
    assert_frames_equal(many, one)


def test_grid_backfill_equals_single_cutoff_runs(cleaned):
    full = features.all_features(cleaned).toPandas()
    cutoffs = [r["cutoff"] for r in grid.rolling_cutoffs(cleaned).collect()]
    parts = None
    for c in cutoffs[:4] + cutoffs[-2:]:
        one = features.feature_snapshot(cleaned, ts_literal(c.isoformat(sep=" ")), 90)
        parts = one if parts is None else parts.unionByName(one)
    picked = full[full["event_timestamp"].isin(cutoffs[:4] + cutoffs[-2:])]
    assert_frames_equal(parts.toPandas(), picked)


def test_latest_values_equal_asof_join_at_the_same_time(spark, small):
    rows = read_named(spark, small, "loyalty_snapshots")
    as_of = "2022-06-30 00:00:00"
    latest = asof.latest_rows(rows, ["customer_id"], "event_timestamp", "created_ts", as_of=ts_literal(as_of))
    spine = rows.select("customer_id").distinct().withColumn("t", ts_literal(as_of))
    joined = asof.asof_join(spine, rows, ["customer_id"], "t", "event_timestamp",
                            ["points_balance", "lifetime_orders", "redemption_rate"], tie_breaker="created_ts")
    matched = joined.where(F.col("feature_ts").isNotNull()).select(
        "customer_id", F.col("feature_ts").alias("event_timestamp"), "points_balance", "lifetime_orders",
        "redemption_rate")
    assert_frames_equal(matched.toPandas(), latest.drop("created_ts").toPandas())


def test_asof_join_keeps_every_spine_row(spark, small):
    requests = read_named(spark, small, "entity_requests")
    dup = requests.unionByName(requests)
    rows = read_named(spark, small, "loyalty_snapshots")
    out = asof.asof_join(dup, rows, ["customer_id"], "request_ts", "event_timestamp", ["points_balance"],
                         tie_breaker="created_ts")
    assert out.count() == dup.count()


def test_embargo_drops_training_rows_whose_horizon_reaches_the_test_cutoff(spark, cleaned):
    from datetime import timedelta
    from chronofeat.config import Windows
    from chronofeat.plans.labels import split_by_time
    spine = labels.training_spine(cleaned, Windows(90, 30, 15))
    plain = split_by_time(spine).toPandas()
    kept = split_by_time(spine, embargo_horizon_days=30).toPandas()
    test_cut = plain["event_timestamp"].max()
    assert (kept["split"] == "test").sum() == (plain["split"] == "test").sum()
    train = kept[kept["split"] == "train"]
    assert (train["event_timestamp"] + timedelta(days=30) <= test_cut).all()
    dropped = plain[(plain["split"] == "train") & (plain["event_timestamp"] + timedelta(days=30) > test_cut)]
    assert len(dropped) > 0 and len(kept) == len(plain) - len(dropped)


def test_materialize_writes_under_the_storage_root_and_keeps_rows(spark, cleaned):
    from chronofeat.session import materialize, storage_root
    df = features.rfm_features(cleaned)
    written = materialize(df)
    files = written.inputFiles()
    assert files and all(storage_root(spark).split(":")[-1] in f for f in files)
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in df.schema]
    assert_frames_equal(written.toPandas(), df.toPandas())
