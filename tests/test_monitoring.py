"""Monitoring, declared features, embargoed splits and walk-forward validation."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronofeat.config import ALL_FEATURES
from chronofeat.functions.time import ts_literal
from chronofeat.operators import features, grid
from chronofeat.operators.cleaning import clean_transactions
from chronofeat.operators.declared import DeclaredFeature
from chronofeat.plans import declared, evaluation, labels, monitoring
from chronofeat.plans.common import cleaned_lines
from chronofeat.sources.tables import read_named
from tests.frames import assert_frames_equal, assert_matches_sql

CASES = [
    ("embargoed_split", labels.embargoed_split, labels.EMBARGOED_SPLIT_SQL),
    ("serving_skew", monitoring.serving_skew, monitoring.SERVING_SKEW_SQL),
    ("feature_freshness", monitoring.feature_freshness, monitoring.FEATURE_FRESHNESS_SQL),
    ("revenue_reconciliation", monitoring.revenue_reconciliation, monitoring.REVENUE_RECONCILIATION_SQL),
    ("declared_features", declared.declared_features, declared.DECLARED_FEATURES_SQL),
    ("purchase_lift", evaluation.purchase_lift, evaluation.PURCHASE_LIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_restatements_equal_snapshots_of_the_lines_received_by_then(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cleaned = cleaned_lines(spark, data_dir).cache()
    expected = []
    for row in grid.rolling_cutoffs(cleaned).collect():
        c = ts_literal(str(row["cutoff"]))
        final = features.feature_snapshot(cleaned, c).toPandas()
        known = features.feature_snapshot(cleaned.where(F.col("received_ts") < c), c).toPandas()
        both = final.merge(known, on="customer_id", how="left", suffixes=("", "_known"))
        for f in ALL_FEATURES:
            a, b = both[f"{f}_known"].astype(float), both[f].astype(float)
            changed = both[(a.isna() != b.isna()) | ((a - b).abs() > 1e-6)]
            expected += [(r["customer_id"], row["cutoff"], f, r[f"{f}_known"], r[f]) for _, r in changed.iterrows()]
    got = monitoring.late_line_restatements(spark, data_dir).toPandas()
    assert len(got) > 0 and got["final_value"].notna().all()
    assert_frames_equal(got, pd.DataFrame(expected, columns=got.columns))


def test_decimal_prices_stay_decimal(spark, data_root):
    raw = read_named(spark, f"{data_root}/odd", "invoice_lines")
    lines = clean_transactions(raw.withColumn("unit_price", F.lit("0.1000").cast("decimal(18,4)")))
    assert lines.schema["revenue"].dataType.simpleString() == "decimal(38,4)"
    assert lines.where(F.col("revenue") * 10 != F.col("quantity")).count() == 0


def test_training_retrieves_further_declared_features_by_name(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    more = [*declared.DECLARATIONS, DeclaredFeature("lines_30d", "all", "invoice_ts", "count", 30)]
    stored = declared.declared_features(spark, data_dir, more)
    assert_matches_sql(stored.drop("lines_30d"), data_dir, declared.DECLARED_FEATURES_SQL)
    rows = declared.training_set_with(spark, data_dir, stored, ["lines_30d"])
    assert rows.columns == ["customer_id", "event_timestamp", "purchased", *ALL_FEATURES, "lines_30d"]
    assert rows.where(F.col("lines_30d") > 0).count() > 0
    with pytest.raises(ValueError):
        DeclaredFeature("x", "returns", "quantity", "sum", 30)
