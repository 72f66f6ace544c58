"""Features and labels at any list of cutoffs, without a grid.

Lines and cutoffs are joined by equal time buckets: each cutoff is copied to the few buckets that its windows
touch, each line lies in one bucket, and the exact bounds are checked on the pairs that meet. The
list may be of any length; Spark sends a short one to all tasks and shuffles a long one.

A cutoff's index is its time in microseconds since 1970, so the feature code of the grid runs unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import MICROS_PER_DAY, add_days, add_micros, elapsed_micros, floor_div, ts_literal
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.features import LINE_COLUMNS, Windowed, customer_first_purchase, snapshot_features

BUCKET_DAYS = 8


def _epoch() -> Column:
    return ts_literal("1970-01-01 00:00:00")


def _bucket(ts: Column) -> Column:
    return floor_div(elapsed_micros(_epoch(), ts), BUCKET_DAYS * MICROS_PER_DAY)


def assign_listed_cutoffs(lines: DataFrame, cutoffs: DataFrame, lookback_days: int, horizon_days: int = 0,
                          ts_col: str = "invoice_ts") -> DataFrame:
    """Pair each line with every distinct ``cutoff`` whose span ``[C - lookback, C + horizon)`` holds it.

    Adds ``cutoff`` and ``cutoff_index``. Null cutoffs are ignored.
    """
    low, high = add_days(F.col("cutoff"), -lookback_days), add_days(F.col("cutoff"), horizon_days)
    spans = cutoffs.select("cutoff").where("cutoff is not null").distinct().select(
        "cutoff", elapsed_micros(_epoch(), F.col("cutoff")).alias("cutoff_index"),
        F.explode(F.sequence(_bucket(low), _bucket(add_micros(high, -1)))).alias("_bucket"))
    ts = F.col(ts_col)
    return lines.withColumn("_bucket", _bucket(ts)).join(spans, "_bucket").where((ts >= low) & (ts < high)).drop("_bucket")


def training_set_at(cleaned: DataFrame, cutoffs: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Label and nine features of every customer with a purchase in a listed cutoff's lookback.

    The rows of one cutoff don't depend on the others.
    """
    lookback = assign_listed_cutoffs(cleaned.select(*LINE_COLUMNS), cutoffs, windows.window_days)
    rows = snapshot_features(Windowed(lookback, lambda k: add_micros(_epoch(), k)), customer_first_purchase(cleaned))
    buyers = assign_listed_cutoffs(purchases(cleaned).select("customer_id", "invoice_ts"), cutoffs, 0, windows.horizon_days).select(
        "customer_id", F.col("cutoff").alias("event_timestamp"), F.lit(1).cast("long").alias("purchased")).distinct()
    features = [c for c in rows.columns if c not in ("customer_id", "event_timestamp")]
    return rows.join(buyers, ["customer_id", "event_timestamp"], "left").select(
        "customer_id", "event_timestamp", F.coalesce("purchased", F.lit(0)).cast("long").alias("purchased"), *features)
