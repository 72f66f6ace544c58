"""Comparison of cutoffs by small summaries: which customers stayed, and how feature values moved.

Each cutoff is summarised once, customers by a Theta sketch and the values of each feature by a KLL quantile
sketch. Pairs of cutoffs are compared by their sketches alone, whatever the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.config import ALL_FEATURES, DEFAULT_WINDOWS, Windows
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.grid import assign_cutoffs, grid_anchor, rolling_cutoffs

# 2**15 customers are kept of a larger audience: a standard error of 0.6 % of the customers active at either cutoff.
AUDIENCE_BITS = 15
# A share of values is off by 0.3 % at most in 99 of 100 cases; distributions are compared at 400 quantiles of each side.
VALUES_KEPT, PLACES = 1500, 400
# Stored sketches: see ``value_sketches``.
SKETCHES = "event_timestamp timestamp_ntz, feature string, n long, values binary"


def audience_sketches(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """``cutoff_index``, ``cutoff`` and a sketch of the customers with a lookback purchase (null if there is none)."""
    anchor = grid_anchor(cleaned, windows)
    active = assign_cutoffs(purchases(cleaned).select("customer_id", "invoice_ts"), anchor).groupBy("cutoff_index").agg(
        F.theta_sketch_agg("customer_id", AUDIENCE_BITS).alias("audience"))
    return rolling_cutoffs(cleaned, windows, anchor=anchor).join(active, "cutoff_index", "left")


def _earlier(index: str) -> Column:
    """All indices before one of them, to pair cutoffs by an equal join."""
    return F.when(F.col(index) > 0, F.sequence(F.lit(0), F.col(index) - 1)).otherwise(F.array().cast("array<int>"))


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Customers active at both, only the earlier and only the later one of any two cutoffs, approximately."""
    before = sketches.select("cutoff_index", F.col("cutoff").alias("reference_timestamp"), F.col("audience").alias("before"))
    pairs = sketches.select(F.col("cutoff").alias("event_timestamp"), F.col("audience").alias("after"),
                            F.explode(_earlier("cutoff_index")).alias("cutoff_index")).join(before, "cutoff_index")

    def size(*sketches: Column) -> Column:
        return F.coalesce(*map(F.theta_sketch_estimate, sketches), F.lit(0)).cast("long")

    # An operation with nobody's null sketch is null; then the other side counts whole.
    return pairs.select(
        "reference_timestamp", "event_timestamp",
        size(F.theta_intersection("before", "after")).alias("retained_approx"),
        size(F.theta_difference("before", "after"), F.col("before")).alias("lost_approx"),
        size(F.theta_difference("after", "before"), F.col("after")).alias("gained_approx"))


def value_sketches(rows: DataFrame, features: list[str] = ALL_FEATURES) -> DataFrame:
    """Per ``event_timestamp`` and feature: ``n`` values that aren't null, and their quantile sketch."""
    values = rows.select("event_timestamp", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ["event_timestamp"], features, "feature", "value")
    return values.groupBy("event_timestamp", "feature").agg(
        F.count("value").alias("n"), F.when(F.count("value") > 0, F.kll_sketch_agg_double("value", VALUES_KEPT)).alias("values"))


def _greatest_difference(before: Column, after: Column) -> Column:
    """Of two lists of evenly spaced quantiles, the greatest difference between the shares up to any number.

    All quantiles are passed in order, those of one side adding to the difference and those of the other taking from it; it
    counts once all equal numbers are passed.
    """
    both = F.array_sort(F.concat(F.transform(before, lambda x: F.struct(x.alias("x"), F.lit(1).alias("step"))),
                                 F.transform(after, lambda x: F.struct(x.alias("x"), F.lit(-1).alias("step")))))
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0).alias("apart"), F.lit(0).alias("most"))

    def passed(state: Column, one: Column) -> Column:
        most = F.when(state["x"] == one["x"], state["most"]).otherwise(F.greatest(state["most"], F.abs(state["apart"])))
        return F.struct(one["x"].alias("x"), (state["apart"] + one["step"]).alias("apart"), most.alias("most"))

    return F.aggregate(both, start, passed, lambda state: state["most"] / PLACES)


def feature_drift(sketches: DataFrame) -> DataFrame:
    """The greatest difference between the cumulative shares of a feature's values at any two timestamps.

    That is the Kolmogorov-Smirnov distance: 0 for equal distributions, 1 for separate ones, and null if either side
    has no values.
    """
    ranks = F.array(*[F.lit(k / PLACES) for k in range(1, PLACES + 1)])
    sketches = sketches.select("event_timestamp", "feature", "n", F.kll_sketch_get_quantile_double("values", ranks).alias("places"))
    # Timestamps are numbered in order; there are as many as cutoffs.
    numbers = sketches.select("event_timestamp").distinct().select(
        "event_timestamp", (F.row_number().over(Window.orderBy("event_timestamp")) - 1).alias("number"))
    sketches = sketches.join(numbers, "event_timestamp")
    reference = sketches.select("feature", "number", F.col("event_timestamp").alias("reference_timestamp"),
                                F.col("n").alias("n_reference"), F.col("places").alias("before"))
    pairs = sketches.select("feature", "event_timestamp", F.col("n").alias("n_current"), F.col("places").alias("after"),
                            F.explode(_earlier("number")).alias("number")).join(reference, ["feature", "number"])
    return pairs.select("feature", "reference_timestamp", "event_timestamp", "n_reference", "n_current",
                        _greatest_difference(F.col("before"), F.col("after")).alias("drift"))
