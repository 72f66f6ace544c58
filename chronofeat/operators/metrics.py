"""Evaluation of scored rows: hard predictions, confusion counts and quality metrics per group.

Input rows carry a 0/1 label (``purchased``) and a probability
(``purchase_probability``); rows without a probability are left out of every
metric. All metrics are aggregations per group (a model version, a cutoff),
so they scale with the rows, not with a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.config import DECISION_THRESHOLD
from chronofeat.functions.ranking import log_odds_buckets, prefix_sums

LABEL = "purchased"
SCORE = "purchase_probability"
CLIP = 1e-16


def predict_class(scored: DataFrame, threshold: float = DECISION_THRESHOLD, score: str = SCORE) -> DataFrame:
    """Add ``purchase_predicted``: 1 above the threshold, 0 at or below it, null without a score."""
    p = F.col(score)
    return scored.withColumn("purchase_predicted", F.when(p.isNull(), None).otherwise((p > threshold).cast("long")))


def counted(scored: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Rows with a score, with the hard prediction in ``_pred``."""
    return scored.where(F.col(SCORE).isNotNull()).withColumn("_pred", (F.col(SCORE) > threshold).cast("long"))


def _cells():
    y, p = F.col(LABEL), F.col("_pred")
    return {
        "tp": F.count_if((y == 1) & (p == 1)),
        "fp": F.count_if((y == 0) & (p == 1)),
        "fn": F.count_if((y == 1) & (p == 0)),
        "tn": F.count_if((y == 0) & (p == 0)),
    }


def confusion_counts(scored: DataFrame, group: list[str]) -> DataFrame:
    """True/false positives and negatives per group."""
    return counted(scored).groupBy(*group).agg(*[v.alias(k) for k, v in _cells().items()])


def accuracy(scored: DataFrame, group: list[str]) -> DataFrame:
    """Counted rows and the share predicted correctly, per group."""
    return counted(scored).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("_pred") == F.col(LABEL)).cast("double")).alias("accuracy"),
    )


def positive_class_f1(scored: DataFrame, group: list[str]) -> DataFrame:
    """F1 of class 1 per group: 2tp / (2tp + fp + fn), 0 when nothing is positive."""
    c = confusion_counts(scored, group)
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return c.select(*group, F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0)).alias("f1"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, group: list[str]) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1 with macro and weighted means, per group."""
    c = confusion_counts(scored, group)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    per = c.select(
        *group,
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"),
    ).select(
        "*",
        _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"),
        _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
    )
    n = F.col("s0") + F.col("s1")

    def wmean(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision_score"), F.col("r0").alias("recall_score"),
                 F.col("f0").alias("f1_score"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision_score"), F.col("r1").alias("recall_score"),
                 F.col("f1").alias("f1_score"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision_score"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall_score"),
                 ((F.col("f0") + F.col("f1")) / 2).alias("f1_score"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wmean("p0", "p1").alias("precision_score"),
                 wmean("r0", "r1").alias("recall_score"), wmean("f0", "f1").alias("f1_score"), n.alias("support")),
    )
    return per.select(*group, F.explode(rows).alias("_r")).select(
        *group, "_r.label",
        *[F.col(f"_r.{c}").cast("double").alias(c) for c in ("precision_score", "recall_score", "f1_score")],
        F.col("_r.support").cast("long").alias("support"),
    )


def log_loss(scored: DataFrame, group: list[str], eps: float = CLIP) -> DataFrame:
    """Mean logistic loss per group with probabilities clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(F.col(SCORE), F.lit(eps)), F.lit(1 - eps))
    y = F.col(LABEL).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return counted(scored).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def roc_auc(scored: DataFrame, group: list[str]) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Computed as ``sum(pos_at_score * (neg_below + neg_at_score / 2)) / (P * N)``
    from exact per-score counts; the running count of negatives below each
    score comes from ``prefix_sums``. Null when a class is absent.
    """
    rows = counted(scored)
    sums = prefix_sums(
        rows, group, SCORE,
        {"pos": (F.col(LABEL) == 1).cast("long"), "neg": (F.col(LABEL) == 0).cast("long")},
        log_odds_buckets(),
    )
    agg = sums.groupBy(*group).agg(
        F.sum("pos_eq").alias("n_pos"),
        F.sum("neg_eq").alias("n_neg"),
        F.sum(F.col("pos_eq").cast("double") * (F.col("neg_below") + F.col("neg_eq") / 2.0)).alias("_u"),
    )
    return agg.select(
        *group, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
    )


def binned_roc_auc(scored: DataFrame, group: list[str], bins_per_unit: int = 5000) -> DataFrame:
    """ROC AUC per group from a histogram over a bounded number of score thresholds, for very large scored sets.

    Thresholds lie at equal steps of the score's log-odds, so scores of rare
    events, all close to 0, are told apart as well as others. Pairs inside
    one bin count one half, so the error is at most the share of
    positive/negative pairs sharing a bin. Groups lacking a class are left out.
    """
    tiny = 1e-15
    score = F.least(F.greatest(F.col(SCORE).cast("double"), F.lit(tiny)), F.lit(1 - tiny))
    rows = counted(scored).withColumn("_bin", F.floor(F.log(score / (1 - score)) * bins_per_unit))
    hist = rows.groupBy(*group, "_bin").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    sums = prefix_sums(hist, group, "_bin", {"p": F.col("pos"), "q": F.col("neg")}, lambda b: F.floor(b / 64).cast("long"))
    agg = sums.groupBy(*group).agg(
        F.sum("p_eq").alias("n_pos"), F.sum("q_eq").alias("n_neg"),
        F.sum(F.col("p_eq").cast("double") * (F.col("q_below") + F.col("q_eq") / 2.0)).alias("_u"),
    )
    return agg.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *group, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
        (F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc_approx"),
    )


def purchase_lift(scored: DataFrame, group: list[str], parts: int = 10) -> DataFrame:
    """Per group and score decile (1 holds the highest scores): buyers, purchase rate, lift and buyers reached so far.

    A row's decile comes from the exact number of greater scores, so equal scores share one.
    """
    rows = scored.where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE))
    sums = prefix_sums(rows, group, SCORE, {"n": F.lit(1), "buy": (F.col(LABEL) == 1).cast("long")}, log_odds_buckets())
    above = F.col("n_total") - F.col("n_below") - F.col("n_eq")
    deciles = sums.groupBy(*group, (F.floor(parts * above / F.col("n_total")) + 1).cast("int").alias("decile")).agg(
        F.sum("n_eq").alias("n_rows"), F.sum("buy_eq").alias("buyers"),
        F.max("n_total").alias("_n"), F.max("buy_total").alias("_buyers"))
    so_far = Window.partitionBy(*group).orderBy("decile")  # at most one row a decile
    rate, any_buyers = F.col("buyers") / F.col("n_rows"), F.col("_buyers") > 0
    return deciles.select(
        *group, "decile", "n_rows", "buyers", rate.alias("purchase_rate"),
        F.when(any_buyers, rate / (F.col("_buyers") / F.col("_n"))).alias("lift"),
        F.when(any_buyers, F.sum("buyers").over(so_far) / F.col("_buyers")).alias("buyers_reached"))


def prediction_summary(scored: DataFrame, group: list[str]) -> DataFrame:
    """Rows, scored rows, distinct scored customers and predicted purchasers per group."""
    has = F.col(SCORE).isNotNull()
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has).alias("n_scored"),
        F.count_distinct(F.when(has, F.col("customer_id"))).alias("n_customers"),
        F.count_if(F.col(SCORE) > DECISION_THRESHOLD).alias("n_predicted_purchasers"),
    ).withColumn("predicted_rate", F.when(F.col("n_scored") > 0, F.col("n_predicted_purchasers") / F.col("n_scored")))


def backtest(scored: DataFrame, group: list[str]) -> DataFrame:
    """Volume, base rate, accuracy and exact ROC AUC per group (e.g. model version and cutoff)."""
    base = counted(scored).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("purchase_rate"),
        F.avg((F.col("_pred") == F.col(LABEL)).cast("double")).alias("accuracy"),
    )
    return base.join(roc_auc(scored, group).select(*group, "roc_auc"), group, "left")
