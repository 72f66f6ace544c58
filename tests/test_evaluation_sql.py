"""Evaluation metrics and RFM scores equal DuckDB's answers (AUC by brute force over all pairs)."""

from __future__ import annotations

import pytest

from chronofeat.plans import evaluation, features
from tests.frames import assert_matches_sql

CASES = [
    ("predict_class", evaluation.predict_class, evaluation.PREDICT_CLASS_SQL),
    ("confusion_counts", evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    ("accuracy", evaluation.accuracy, evaluation.ACCURACY_SQL),
    ("positive_class_f1", evaluation.positive_class_f1, evaluation.POSITIVE_CLASS_F1_SQL),
    ("roc_auc", evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    ("classification_report", evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    ("log_loss", evaluation.log_loss, evaluation.LOG_LOSS_SQL),
    ("prediction_summary", evaluation.prediction_summary, evaluation.PREDICTION_SUMMARY_SQL),
    ("backtest_by_cutoff", evaluation.backtest_by_cutoff, evaluation.BACKTEST_BY_CUTOFF_SQL),
    ("rfm_scores", features.rfm_scores, features.RFM_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_is_close_to_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["model_version"]: r for r in evaluation.roc_auc(spark, data_dir).collect()}
    approx = evaluation.binned_roc_auc(spark, data_dir).collect()
    assert approx
    for r in approx:
        e = exact[r["model_version"]]
        assert (r["n_pos"], r["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert abs(r["roc_auc_approx"] - e["roc_auc"]) <= 0.005
