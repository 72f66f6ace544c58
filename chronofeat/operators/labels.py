"""Forward-looking purchase labels and the label population per cutoff.

A customer is in the population at cutoff ``C`` with a purchase in
``[C - W, C)`` and is labelled 1 with a purchase in ``[C, C + H)``. Both
facts come from one aggregation over lines assigned to their lookback and
horizon cutoffs, so no join between population and buyers is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import add_days
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.grid import HORIZON, LOOKBACK, GridAnchor, assign_cutoffs, grid_anchor, rolling_cutoffs

KEYS = ["customer_id", "event_timestamp"]


def activity_flags(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, anchor: GridAnchor | None = None) -> DataFrame:
    """Per customer and grid cutoff: lookback purchase lines and whether they bought in the horizon.

    The cutoffs whose horizon holds a purchase come right before those whose lookback does. A customer's
    lines with the same cutoffs are counted before they are copied to them.
    """
    anchor = anchor or grid_anchor(cleaned, windows)
    w, ts, k = anchor.windows, F.col("invoice_ts"), F.col("_k")
    counted = purchases(cleaned).groupBy(
        "customer_id", anchor.next_index(ts, -w.horizon_days).alias("_first"), anchor.next_index(ts).alias("_next"),
        anchor.next_index(ts, w.window_days).alias("_end")).agg(F.count(F.lit(1)).alias("_lines"))
    first, last = F.greatest(F.col("_first"), F.lit(0)), F.least(F.col("_end") - 1, anchor.k_max)
    copied = counted.where(first <= last).withColumn("_k", F.explode(F.sequence(first, last)))
    return copied.groupBy("customer_id", "_k").agg(
        F.coalesce(F.sum(F.when(k >= F.col("_next"), F.col("_lines"))), F.lit(0)).alias("lookback_lines"),
        F.max(k < F.col("_next")).alias("bought"),
    ).select("customer_id", anchor.cutoff(k).alias("event_timestamp"), "lookback_lines", "bought")


def training_spine(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, anchor: GridAnchor | None = None) -> DataFrame:
    """Every active customer at every grid cutoff, labelled 1 if they buy within the horizon."""
    flags = activity_flags(cleaned, windows, anchor)
    return flags.where(F.col("lookback_lines") > 0).select(*KEYS, F.col("bought").cast("long").alias("purchased"))


def purchase_labels(cleaned: DataFrame, cutoff, window_days: int = 90, horizon_days: int = 30) -> DataFrame:
    """Label of every active customer at one cutoff ``C`` (a timestamp column)."""
    lines = purchases(cleaned).where(
        (F.col("invoice_ts") >= add_days(cutoff, -window_days)) & (F.col("invoice_ts") < add_days(cutoff, horizon_days))
    )
    agg = lines.groupBy("customer_id").agg(
        F.count_if(F.col("invoice_ts") < cutoff).alias("_lookback"),
        F.count_if(F.col("invoice_ts") >= cutoff).alias("_horizon"),
    )
    return agg.where(F.col("_lookback") > 0).select(
        "customer_id", cutoff.alias("event_timestamp"), (F.col("_horizon") > 0).cast("long").alias("purchased"),
    )


def cutoff_population(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per grid cutoff: active customers, horizon buyers, both, and lookback purchase lines."""
    anchor = grid_anchor(cleaned, windows)
    flags = activity_flags(cleaned, windows, anchor)
    active = F.col("lookback_lines") > 0
    per_cutoff = flags.groupBy("event_timestamp").agg(
        F.count_if(active).alias("active_customers"),
        F.count_if(F.col("bought")).alias("horizon_buyers"),
        F.count_if(active & F.col("bought")).alias("active_buyers"),
        F.sum("lookback_lines").alias("lookback_purchase_lines"),
    )
    grid = rolling_cutoffs(cleaned, windows, anchor=anchor)
    return grid.join(per_cutoff, grid["cutoff"] == per_cutoff["event_timestamp"], "left").select(
        "cutoff",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("active_customers", "horizon_buyers", "active_buyers", "lookback_purchase_lines")],
    )


def approx_cutoff_population(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, rsd: float = 0.01) -> DataFrame:
    """Like ``cutoff_population`` with HyperLogLog distinct counts in a single aggregation per cutoff.

    Skips the exact per-customer stage: each task keeps one sketch per
    cutoff, so the shuffle carries a few kilobytes per cutoff whatever the
    number of customers.
    """
    anchor = grid_anchor(cleaned, windows)
    lines = purchases(cleaned).select("customer_id", "invoice_ts")
    assigned = assign_cutoffs(lines, anchor, roles=(LOOKBACK, HORIZON), keep_role=True)
    is_lb = F.col("role") == LOOKBACK
    per_cutoff = assigned.groupBy("cutoff_index").agg(
        F.approx_count_distinct(F.when(is_lb, F.col("customer_id")), rsd).alias("active_customers_approx"),
        F.approx_count_distinct(F.when(~is_lb, F.col("customer_id")), rsd).alias("horizon_buyers_approx"),
        F.count_if(is_lb).alias("lookback_purchase_lines"),
    ).withColumn("event_timestamp", anchor.cutoff(F.col("cutoff_index")))
    grid = rolling_cutoffs(cleaned, windows, anchor=anchor)
    return grid.join(per_cutoff, grid["cutoff"] == per_cutoff["event_timestamp"], "left").select(
        "cutoff",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("active_customers_approx", "horizon_buyers_approx", "lookback_purchase_lines")],
    )
