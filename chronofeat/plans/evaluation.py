"""Evaluation jobs over stored model scores: one row per model version (or version and cutoff)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.time import add_days, ts_literal
from chronofeat.operators import calibration, metrics
from chronofeat.sources.tables import read_named

VERSION = ["model_version"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "scored_outcomes")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored row with its hard prediction at the 0.5 threshold."""
    return metrics.predict_class(_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix per model version."""
    return metrics.confusion_counts(_scores(spark, data_dir), VERSION)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct hard predictions per model version."""
    return metrics.accuracy(_scores(spark, data_dir), VERSION)


def positive_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the purchase class per model version."""
    return metrics.positive_class_f1(_scores(spark, data_dir), VERSION)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model version."""
    return metrics.roc_auc(_scores(spark, data_dir), VERSION)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means, per model version."""
    return metrics.classification_report(_scores(spark, data_dir), VERSION)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped logistic loss per model version."""
    return metrics.log_loss(_scores(spark, data_dir), VERSION)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, scored rows, customers and predicted purchasers per model version."""
    return metrics.prediction_summary(_scores(spark, data_dir), VERSION)


def backtest_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, base rate, accuracy and exact ROC AUC per model version and scoring cutoff."""
    return metrics.backtest(_scores(spark, data_dir), ["model_version", "event_timestamp"])


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-based ROC AUC per model version with both classes."""
    return metrics.binned_roc_auc(_scores(spark, data_dir), VERSION)


COUNTED_CTE = """
counted AS (
  SELECT *, CASE WHEN purchase_probability > 0.5 THEN 1 ELSE 0 END AS pred
  FROM scored_outcomes WHERE purchase_probability IS NOT NULL)
"""

PREDICT_CLASS_SQL = """
SELECT *, CASE WHEN purchase_probability IS NULL THEN NULL
               WHEN purchase_probability > 0.5 THEN 1 ELSE 0 END::BIGINT AS purchase_predicted
FROM scored_outcomes
"""

CONFUSION_CTE = f"""
{COUNTED_CTE},
cm AS (
  SELECT model_version,
         count(*) FILTER (WHERE purchased = 1 AND pred = 1) AS tp,
         count(*) FILTER (WHERE purchased = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE purchased = 1 AND pred = 0) AS fn,
         count(*) FILTER (WHERE purchased = 0 AND pred = 0) AS tn
  FROM counted GROUP BY 1)
"""

CONFUSION_COUNTS_SQL = f"WITH {CONFUSION_CTE} SELECT * FROM cm"

ACCURACY_SQL = f"""
WITH {COUNTED_CTE}
SELECT model_version, count(*) AS n, avg(CASE WHEN pred = purchased THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM counted GROUP BY 1
"""

POSITIVE_CLASS_F1_SQL = f"""
WITH {CONFUSION_CTE}
SELECT model_version, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END::DOUBLE AS f1 FROM cm
"""

# Exact AUC by brute force over all positive/negative pairs.
ROC_AUC_SQL = f"""
WITH {COUNTED_CTE},
pos AS (SELECT model_version, purchase_probability AS s FROM counted WHERE purchased = 1),
neg AS (SELECT model_version, purchase_probability AS s FROM counted WHERE purchased = 0),
pairs AS (
  SELECT p.model_version, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u
  FROM pos p JOIN neg n USING (model_version) GROUP BY 1),
counts AS (SELECT model_version, count(*) FILTER (WHERE purchased = 1) AS n_pos,
                  count(*) FILTER (WHERE purchased = 0) AS n_neg FROM counted GROUP BY 1)
SELECT c.model_version, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN pairs.u / (c.n_pos * c.n_neg) END::DOUBLE AS roc_auc
FROM counts c LEFT JOIN pairs USING (model_version)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {CONFUSION_CTE},
r AS (
  SELECT model_version,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         tp + fn AS s1, tn + fp AS s0
  FROM cm),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r)
SELECT model_version, '0' AS label, p0::DOUBLE AS precision_score, r0::DOUBLE AS recall_score, f0::DOUBLE AS f1_score, s0::BIGINT AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
"""

LOG_LOSS_SQL = f"""
WITH {COUNTED_CTE},
c AS (SELECT *, least(greatest(purchase_probability, 1e-16), 1 - 1e-16) AS p FROM counted)
SELECT model_version, count(*) AS n, avg(-(purchased * ln(p) + (1 - purchased) * ln(1 - p)))::DOUBLE AS log_loss
FROM c GROUP BY 1
"""

PREDICTION_SUMMARY_SQL = """
SELECT model_version, count(*) AS n_rows, count(purchase_probability) AS n_scored,
       count(DISTINCT CASE WHEN purchase_probability IS NOT NULL THEN customer_id END) AS n_customers,
       count(*) FILTER (WHERE purchase_probability > 0.5) AS n_predicted_purchasers,
       CASE WHEN count(purchase_probability) > 0
            THEN (count(*) FILTER (WHERE purchase_probability > 0.5)) / count(purchase_probability) END::DOUBLE AS predicted_rate
FROM scored_outcomes GROUP BY 1
"""

BACKTEST_BY_CUTOFF_SQL = f"""
WITH {COUNTED_CTE},
pos AS (SELECT model_version, event_timestamp, purchase_probability AS s FROM counted WHERE purchased = 1),
neg AS (SELECT model_version, event_timestamp, purchase_probability AS s FROM counted WHERE purchased = 0),
pairs AS (
  SELECT p.model_version, p.event_timestamp, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u
  FROM pos p JOIN neg n USING (model_version, event_timestamp) GROUP BY 1, 2),
g AS (
  SELECT model_version, event_timestamp, count(*) AS n, avg(purchased)::DOUBLE AS purchase_rate,
         avg(CASE WHEN pred = purchased THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
         count(*) FILTER (WHERE purchased = 1) AS n_pos, count(*) FILTER (WHERE purchased = 0) AS n_neg
  FROM counted GROUP BY 1, 2)
SELECT g.model_version, g.event_timestamp, g.n, g.purchase_rate, g.accuracy,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN pairs.u / (n_pos * n_neg) END::DOUBLE AS roc_auc
FROM g LEFT JOIN pairs USING (model_version, event_timestamp)
"""


def purchase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate, lift and share of buyers reached per score decile of each model version."""
    return metrics.purchase_lift(_scores(spark, data_dir), VERSION)


PURCHASE_LIFT_SQL = """
WITH ranked AS (
  SELECT model_version, purchased, count(*) OVER (PARTITION BY model_version) AS n,
         rank() OVER (PARTITION BY model_version ORDER BY purchase_probability DESC) - 1 AS above
  FROM scored_outcomes WHERE purchase_probability IS NOT NULL AND NOT isnan(purchase_probability)),
deciles AS (
  SELECT model_version, (1 + 10 * above // n)::INTEGER AS decile, count(*) AS n_rows,
         count(*) FILTER (WHERE purchased = 1) AS buyers
  FROM ranked GROUP BY 1, 2),
totals AS (
  SELECT *, sum(buyers) OVER (PARTITION BY model_version) AS all_buyers,
         sum(n_rows) OVER (PARTITION BY model_version) AS all_rows,
         sum(buyers) OVER (PARTITION BY model_version ORDER BY decile) AS reached
  FROM deciles)
SELECT model_version, decile, n_rows, buyers, buyers / n_rows AS purchase_rate,
       CASE WHEN all_buyers > 0 THEN (buyers / n_rows) / (all_buyers / all_rows) END AS lift,
       CASE WHEN all_buyers > 0 THEN reached / all_buyers END AS buyers_reached
FROM totals
"""


def auc_intervals(spark: SparkSession, data_dir: str, level: float = 0.95, resamples: int = 2000) -> DataFrame:
    """Exact ROC AUC per model version with a confidence interval from resampled rows."""
    return calibration.auc_intervals(_scores(spark, data_dir), "model_version", level, resamples)


def calibrated_scores(spark: SparkSession, data_dir: str, since: str = "2022-01-01 00:00:00", horizon_days: int = 30) -> DataFrame:
    """Scores from ``since`` on, with purchase probabilities learned from outcomes that were known by then."""
    scored, start = _scores(spark, data_dir), ts_literal(since)
    known = scored.where(add_days(F.col("event_timestamp"), horizon_days) <= start)
    curves = calibration.fit_calibration(known, "model_version")
    return calibration.calibrated(scored.where(F.col("event_timestamp") >= start), curves, "model_version")
