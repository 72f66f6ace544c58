"""Feature values as they were known at each cutoff, before late lines arrived.

Only a customer's snapshots with a line sold before the cutoff and received
at or after it can have changed, so both versions are computed for those
snapshots alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.config import ALL_FEATURES
from chronofeat.functions.compare import values_differ
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.features import GROUP, KEYS, LINE_COLUMNS
from chronofeat.operators.grid import GridAnchor, assign_cutoffs


def late_snapshots(cleaned: DataFrame, anchor: GridAnchor) -> DataFrame:
    """Customers and cutoff indices with a line sold before the cutoff but received at or after it."""
    first = F.greatest(anchor.next_index(F.col("invoice_ts")), F.lit(0))
    last = F.least(anchor.next_index(F.col("received_ts")) - 1, anchor.k_max)
    spans = cleaned.select("customer_id", first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    return spans.distinct().select(
        "customer_id", F.explode(F.sequence("_first", "_last").cast("array<int>")).alias("cutoff_index")).distinct()


def lines_of_snapshots(cleaned: DataFrame, anchor: GridAnchor, snapshots: DataFrame) -> DataFrame:
    """The lookback lines of the given snapshots, with their time of receipt."""
    return assign_cutoffs(cleaned.select(*LINE_COLUMNS, "received_ts"), anchor).join(snapshots, GROUP, "left_semi")


def first_purchase_known(cleaned: DataFrame, anchor: GridAnchor) -> DataFrame:
    """Per customer and cutoff index: the first purchase among lines received before the cutoff.

    Lines are reduced to one row per customer and cutoff at which they became
    known; the running window holds at most one row per cutoff.
    """
    known_from = F.greatest(anchor.next_index(F.col("received_ts")), F.lit(0))
    news = purchases(cleaned).select("customer_id", "invoice_ts", known_from.alias("_from")).where(
        F.col("_from") <= anchor.k_max).groupBy("customer_id", "_from").agg(F.min("invoice_ts").alias("_ts"))
    by_news = Window.partitionBy("customer_id").orderBy("_from")
    held = news.select(
        "customer_id", "_from",
        F.coalesce(F.lead("_from").over(by_news) - 1, anchor.k_max).alias("_until"),
        F.min("_ts").over(by_news).alias("first_purchase_ts"))
    return held.select("customer_id", "first_purchase_ts",
                       F.explode(F.sequence("_from", "_until").cast("array<int>")).alias("cutoff_index"))


def changed_values(known: DataFrame, final: DataFrame, features: list[str] = ALL_FEATURES) -> DataFrame:
    """One row per customer, cutoff and feature whose known and final values differ."""
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"k.{f}").cast("double").alias("known_value"),
                 F.col(f"f.{f}").cast("double").alias("final_value")) for f in features])
    both = final.alias("f").join(known.alias("k"), KEYS, "left").select(*KEYS, F.explode(pairs).alias("_pair"))
    return both.select(*KEYS, "_pair.*").where(values_differ(F.col("known_value"), F.col("final_value")))
