"""Intervals cover the known AUC at the stated rate; calibration equals a direct isotonic fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from chronofeat.operators import calibration
from chronofeat.plans import evaluation


def test_intervals_cover_the_true_auc(spark):
    # Made-up scores: buyers' are normal around 1, others' around 0, so the AUC is Phi(1 / sqrt(2)) = 0.7602.
    draw, rows = np.random.default_rng(5), []
    for version in range(200):
        label = np.arange(300) % 3 == 0
        score = 1 / (1 + np.exp(-(draw.normal(size=300) + label)))
        rows.append(pd.DataFrame({"model_version": f"v{version}", "purchase_probability": score, "purchased": label.astype(int)}))
    found = calibration.auc_intervals(spark.createDataFrame(pd.concat(rows)), "model_version").collect()
    covered = [r.auc_low <= 0.7602 <= r.auc_high for r in found]
    assert len(found) == 200 and 0.9 <= np.mean(covered) <= 0.99
    assert all(0 <= r.auc_low <= r.roc_auc <= r.auc_high <= 1 and r.n_rows == 300 for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intervals_of_stored_scores(spark, data_root, folder):
    exact = {r.model_version: r.roc_auc for r in evaluation.roc_auc(spark, f"{data_root}/{folder}").collect() if r.roc_auc is not None}
    found = evaluation.auc_intervals(spark, f"{data_root}/{folder}").collect()
    assert {r.model_version: r.roc_auc for r in found} == exact
    assert all(r.auc_low <= r.roc_auc <= r.auc_high for r in found)


def isotonic(scores: np.ndarray, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least-squares non-decreasing fit, by the greatest slope of all averages from below and above."""
    x = np.unique(scores)
    n, total = (np.array([f(outcomes[scores == v]) for v in x], float) for f in (len, np.sum))
    n, total = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(total)])
    fit = [max(min((total[b] - total[a]) / (n[b] - n[a]) for b in range(k + 1, len(x) + 1)) for a in range(k + 1)) for k in range(len(x))]
    return x, np.array(fit)


def test_calibration_equals_direct_fit(spark):
    # Made-up scores of two versions, with ties, a missing version, and rows without a score.
    draw, frames = np.random.default_rng(6), []
    for version in ("a", None):
        score = draw.integers(0, 60, 800) / 60
        frames.append(pd.DataFrame({"v": version, "purchase_probability": score, "purchased": (draw.random(800) < score ** 2).astype(int)}))
    fitted = pd.concat(frames)
    curves = calibration.fit_calibration(spark.createDataFrame(fitted, "v string, purchase_probability double, purchased long"), "v")
    asked = [(v, s) for v in ("a", None, "unknown") for s in (0.0, 0.013, 0.5, 0.512, 0.99, 1.0, None, float("nan"))]
    got = calibration.calibrated(spark.createDataFrame(asked, "v string, purchase_probability double"), curves, "v").collect()
    for (v, s), r in zip(asked, got, strict=True):
        if v == "unknown" or s is None or s != s:
            assert r.calibrated_probability is None
            continue
        own = fitted[fitted["v"].isna() if v is None else fitted["v"] == v]
        want = np.clip(np.interp(s, *isotonic(own["purchase_probability"].to_numpy(), own["purchased"].to_numpy())), 1 / 802, 801 / 802)
        assert r.calibrated_probability == pytest.approx(want, abs=1e-12)


def test_calibration_lowers_later_loss(spark, sf001):
    rows = evaluation.calibrated_scores(spark, sf001).toPandas()
    known = rows.dropna(subset=["purchase_probability", "calibrated_probability"])
    assert len(known) > 0

    def loss(p):
        p, y = p.clip(1e-4, 1 - 1e-4), known["purchased"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    assert loss(known["calibrated_probability"]) <= loss(known["purchase_probability"]) + 1e-3
    for _, own in known.groupby("model_version"):
        assert (own.sort_values("purchase_probability")["calibrated_probability"].diff().dropna() >= 0).all()
