"""Permutation importance: what a fitted classifier loses when one feature's values are shuffled among all rows.

A shuffle is a sort by random numbers followed by a join of positions, so no task holds more than its part
of the rows. All features share the donor rows of a shuffle; only one feature at a time takes their values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.operators import metrics, model
from chronofeat.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's number within its partition in these bits


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` in their present order with ``position``, counted from 0 without gaps."""
    kept = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS)
    sizes = kept.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return kept.withColumn("_part", part).join(starts, "_part").withColumn("position", F.col("_start") + within).drop("_id", "_part", "_start")


def shuffled_features(rows: DataFrame, features: list[str], shuffles: int, seed: int = 42) -> DataFrame:
    """Every row once for each shuffle and feature, with that ``feature``'s value taken from a random row.

    Each value is given away exactly once per shuffle. Returns feature, shuffle and the columns of ``rows``.
    """
    receivers = numbered(rows)
    n = receivers.count()
    each = F.explode(F.sequence(F.lit(0), F.lit(shuffles - 1))).alias("shuffle")
    donors = rows.select(F.struct(*features).alias("donor"), each).withColumn("_random", F.rand(seed))
    donors = numbered(donors.orderBy("shuffle", "_random").drop("_random")).withColumn(
        "position", F.col("position") - F.col("shuffle") * F.lit(n))
    pairs = receivers.select("*", each).join(donors, ["shuffle", "position"])
    others = [c for c in rows.columns if c not in features]
    variants = F.array(*[
        F.struct(F.lit(name).alias("feature"), *[(F.col(f"donor.{c}") if c == name else F.col(c)).alias(c) for c in features])
        for name in features])
    return pairs.select("shuffle", *others, F.explode(variants).alias("_v")).select("_v.feature", "shuffle", *others, *[f"_v.{c}" for c in features])


def feature_importance(fitted: PipelineModel, rows: DataFrame, features: list[str], shuffles: int = 5, seed: int = 42) -> DataFrame:
    """Exact ROC AUC on ``rows`` (purchased and ``features``), its mean with each feature shuffled, and the difference.

    One row per feature. All three are null when ``rows`` lack a class.
    """
    rows = materialize(rows.select("purchased", *features))
    plain = metrics.roc_auc(model.score(fitted, rows).withColumn("_all", F.lit(1)), ["_all"]).first()  # one row
    auc = F.lit(plain and plain["roc_auc"]).cast("double")
    scored = model.score(fitted, shuffled_features(rows, features, shuffles, seed))
    scored = materialize(scored.select("feature", "shuffle", "purchased", "purchase_probability"))
    # Averaging the losses keeps an unused feature at exactly 0.
    loss = metrics.roc_auc(scored, ["feature", "shuffle"]).groupBy("feature").agg(F.avg(auc - F.col("roc_auc")).alias("importance"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(loss, "feature", "left").select(
        "feature", F.lit(rows.count()).cast("long").alias("n_test"), auc.alias("roc_auc"), (auc - F.col("importance")).alias("shuffled_roc_auc"),
        "importance")
