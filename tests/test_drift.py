"""Approximate comparisons of cutoffs stay within their bounds of exact ones."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from chronofeat.config import ALL_FEATURES
from chronofeat.operators import drift
from chronofeat.plans import labels, monitoring, storage


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_overlap(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    active = labels.training_spine(spark, data_dir).toPandas().groupby("event_timestamp")["customer_id"].agg(set)
    rows = monitoring.audience_overlap(spark, data_dir).collect()
    cutoffs = sorted(r["cutoff"] for r in labels.cutoff_population(spark, data_dir).select("cutoff").collect())
    assert {(r[0], r[1]) for r in rows} == set(combinations(cutoffs, 2))
    for r in rows:
        a, b = (active.get(pd.Timestamp(t), set()) for t in r[:2])
        for got, exact in zip(r[2:], (len(a & b), len(a - b), len(b - a)), strict=True):
            assert got >= 0 and abs(got - exact) <= max(1, 0.03 * len(a | b))


def test_large_and_empty_audiences(spark):
    # Made-up audiences: 200,000 customers, half of them new at the next cutoff, then nobody.
    ids = spark.range(300_000).selectExpr("case when id < 200000 then id end as a", "case when id >= 100000 then id end as b")
    sketch = ids.selectExpr("theta_sketch_agg(a, 15) as a", "theta_sketch_agg(b, 15) as b").selectExpr(
        "stack(3, 0, timestamp_ntz'2022-01-01', a, 1, timestamp_ntz'2022-02-01', b, 2, timestamp_ntz'2022-03-01', cast(null as binary)) "
        "as (cutoff_index, cutoff, audience)")
    got = {tuple(t.month for t in r[:2]): r[2:] for r in drift.audience_overlap(sketch).collect()}
    assert np.abs(np.array(got[1, 2]) - 100_000).max() < 9_000
    assert got[1, 3][0] == got[1, 3][2] == 0 and abs(got[1, 3][1] - 200_000) < 6_000


def exact_drift(a: pd.Series, b: pd.Series) -> float | None:
    a, b = np.sort(a.dropna().astype(float)), np.sort(b.dropna().astype(float))
    if not len(a) or not len(b):
        return None
    x = np.concatenate([a, b])
    return float(np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_drift(spark, data_root, folder):
    rows = monitoring.feature_drift(spark, f"{data_root}/{folder}").collect()
    stored = dict(list(storage.feature_backfill(spark, f"{data_root}/{folder}").toPandas().groupby("event_timestamp")))
    assert len(rows) == len(ALL_FEATURES) * len(stored) * (len(stored) - 1) // 2
    for r in rows:
        a, b = (stored[pd.Timestamp(t)][r["feature"]] for t in r[1:3])
        exact = exact_drift(a, b)
        assert (r["n_reference"], r["n_current"]) == (a.count(), b.count())
        assert (r["drift"] is None) == (exact is None) and abs((r["drift"] or 0) - (exact or 0)) <= 0.02


def test_shift_and_new_cutoff(spark, tmp_path):
    # Made-up values: 40,000 a month, moved by a tenth of their range in the second and wholly apart in the third.
    base = spark.range(40_000).selectExpr("(id * 7919) % 40000 / 40000.0 as x")
    month = [base.selectExpr(f"timestamp_ntz'2022-0{k + 1}-01' as event_timestamp", f"x + {by} as x") for k, by in enumerate((0, 0.1, 5))]
    got = drift.feature_drift(drift.value_sketches(month[0].union(month[1]).union(month[2]), ["x"])).collect()
    assert {tuple(t.month for t in r[1:3]): round(r["drift"], 1) for r in got} == {(1, 2): 0.1, (1, 3): 1.0, (2, 3): 1.0}


def test_stored_sketches_are_kept(spark, odd, tmp_path):
    root, path = str(tmp_path / "store"), str(tmp_path / "sketches")
    storage.feature_backfill(spark, odd, root)
    once = storage.refresh_value_sketches(spark, root, path).count()
    assert storage.refresh_value_sketches(spark, root, path).count() == once > 0
