"""RFM scores: quintile-like scores of 1 to 5 relative to all customers at the same cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.ranking import log_buckets, prefix_sums

MEASURES = {"r": ("recency_days", -1.0), "f": ("frequency", 1.0), "m": ("monetary", 1.0)}


def rfm_scores(rfm: DataFrame, buckets: int = 5) -> DataFrame:
    """Scores ``1 + floor(buckets * b / n)`` per cutoff, ``b`` counting rows with a worse value.

    Frequency and monetary value score high when large; recency scores high
    when small (recent). Equal values always get equal scores. The three
    measures are ranked in one pass: rows are unpivoted to (cutoff, measure,
    value), exact counts below each value come from ``prefix_sums``, and the
    scores are pivoted back per customer.
    """
    long = rfm.select(
        "customer_id", "event_timestamp",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("measure"), (F.col(c).cast("double") * F.lit(sign)).alias("value"))
            for k, (c, sign) in MEASURES.items()
        ])).alias("_m"),
    ).select("customer_id", "event_timestamp", "_m.measure", "_m.value")
    ranks = prefix_sums(long, ["event_timestamp", "measure"], "value", {"n": F.lit(1)}, log_buckets())
    score = (F.lit(1) + F.floor(F.lit(float(buckets)) * F.col("n_below") / F.col("n_total"))).cast("int")
    scored = long.join(ranks.select("event_timestamp", "measure", "value", score.alias("score")),
                       ["event_timestamp", "measure", "value"])
    wide = scored.groupBy("customer_id", "event_timestamp").agg(
        *[F.max(F.when(F.col("measure") == k, F.col("score"))).alias(f"{k}_score") for k in MEASURES]
    )
    return rfm.select("customer_id", "event_timestamp", "recency_days", "frequency", "monetary").join(
        wide, ["customer_id", "event_timestamp"]
    ).withColumn("rfm_segment", F.concat(*[F.col(f"{k}_score").cast("string") for k in MEASURES]))
