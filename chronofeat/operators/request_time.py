"""RFM features computed at arbitrary request times, without pairing requests with lines.

A range join of requests to each customer's lines costs (requests x lines)
per customer, which a busy customer makes explode. Instead every sum over
``[C - W, C)`` is a difference of per-customer prefix sums looked up as of
``C`` and ``C - W`` (strict as-of joins, bounded windows):

* monetary = P(C) - P(C - W), with P(t) the revenue of purchases before t,
  summed as decimals so the difference is exact;
* recency = days from the latest purchase before C (the strict match) to C;
  the customer is active when that purchase is at or after C - W;
* frequency = N(C) - N(C - W) - G, where N counts invoice occurrences
  (distinct invoice and time) before t, and G counts occurrences in the
  window whose previous occurrence of the same invoice is also in it. Of
  repeats less than W apart, let S(t) be those whose later time lies before
  t and Q(t) those whose earlier time does. One that began before C - W has
  ended before C, so G = S(C) - Q(C - W): two more running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.time import MICROS_PER_DAY, add_micros, elapsed_days, sort_bucket
from chronofeat.operators.asof import AsOfView, asof_join_views
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.features import customer_first_purchase
from chronofeat.session import materialize

MONEY = "decimal(38,12)"


def _running_totals(events: DataFrame, value_cols: list[str]) -> DataFrame:
    """Inclusive running sums per customer in time order, via hour buckets (no whole-customer window)."""
    ev = events.withColumn("_day", sort_bucket(F.col("ts")))
    days = ev.groupBy("customer_id", "_day").agg(*[F.sum(c).alias(f"_d_{c}") for c in value_cols])
    before = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("customer_id", "_day",
                          *[F.coalesce(F.sum(f"_d_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    inside = Window.partitionBy("customer_id", "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    running = ev.select("customer_id", "_day", "ts", *[F.sum(c).over(inside).alias(f"_r_{c}") for c in value_cols])
    return running.join(offsets, ["customer_id", "_day"]).select(
        "customer_id", "ts", *[(F.col(f"_o_{c}") + F.col(f"_r_{c}")).alias(f"cum_{c}") for c in value_cols])


def rfm_at_requests(cleaned: DataFrame, pairs: DataFrame, window_days: int = 90) -> DataFrame:
    """RFM features of each (customer_id, request_ts) pair with a purchase in its lookback."""
    p = purchases(cleaned)
    occurrences = p.where(F.col("invoice_no").isNotNull()).select("customer_id", "invoice_no", "invoice_ts").distinct()
    per_ts_occ = occurrences.groupBy("customer_id", F.col("invoice_ts").alias("ts")).agg(F.count(F.lit(1)).alias("occ"))
    per_ts_rev = p.groupBy("customer_id", F.col("invoice_ts").alias("ts")).agg(
        F.coalesce(F.sum(F.col("revenue").cast(MONEY)), F.lit(0).cast(MONEY)).alias("rev"))
    lookback = -window_days * MICROS_PER_DAY
    same_invoice = Window.partitionBy("customer_id", "invoice_no").orderBy("invoice_ts")
    repeats = occurrences.select("customer_id", F.col("invoice_ts").alias("later"),
                                 F.lag("invoice_ts").over(same_invoice).alias("earlier"))
    repeats = repeats.where(F.col("later") < add_micros(F.col("earlier"), -lookback))
    ends = repeats.select("customer_id", F.explode(F.array(
        F.struct(F.col("later").alias("ts"), F.lit(1).alias("ended"), F.lit(0).alias("begun")),
        F.struct(F.col("earlier").alias("ts"), F.lit(0).alias("ended"), F.lit(1).alias("begun")))).alias("end"))
    per_ts_ends = ends.groupBy("customer_id", F.col("end.ts").alias("ts")).agg(
        F.sum("end.ended").alias("ended"), F.sum("end.begun").alias("begun"))
    counts = ["occ", "ended", "begun"]
    events = per_ts_rev.join(per_ts_occ, ["customer_id", "ts"], "left").join(per_ts_ends, ["customer_id", "ts"], "left").select(
        "customer_id", "ts", "rev", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
    # The running totals feed two as-of lookups; write them once.
    totals = materialize(_running_totals(events, ["rev", *counts]))

    spine = pairs.select("customer_id", "request_ts").withColumn("_from", add_micros(F.col("request_ts"), lookback))
    at_c = AsOfView(totals, ("customer_id",), "ts", ("ts", "cum_rev", "cum_occ", "cum_ended"), name="at_c",
                    feature_names=("_last_ts", "_rev_c", "_occ_c", "_ended_c"))
    joined = asof_join_views(spine, ["customer_id"], "request_ts", [at_c], strict=True)
    active = joined.where(F.col("_last_ts") >= F.col("_from"))
    at_from = AsOfView(totals, ("customer_id",), "ts", ("cum_rev", "cum_occ", "cum_begun"), name="at_from",
                       feature_names=("_rev_from", "_occ_from", "_begun_from"))
    joined = asof_join_views(active, ["customer_id"], "_from", [at_from], strict=True)

    first = customer_first_purchase(cleaned).select("customer_id", "first_purchase_ts")
    out = joined.join(first, "customer_id", "left")
    zero_rev = F.lit(0).cast(MONEY)
    return out.select(
        "customer_id", "request_ts",
        elapsed_days(F.col("_last_ts"), F.col("request_ts")).alias("recency_days"),
        (F.col("_occ_c") - F.coalesce(F.col("_occ_from"), F.lit(0))
         - F.col("_ended_c") + F.coalesce(F.col("_begun_from"), F.lit(0)))
        .cast("long").alias("frequency"),
        (F.col("_rev_c") - F.coalesce(F.col("_rev_from"), zero_rev)).cast("double").alias("monetary"),
        elapsed_days(F.col("first_purchase_ts"), F.col("request_ts")).alias("tenure_days"),
    )
