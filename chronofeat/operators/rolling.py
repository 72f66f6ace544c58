"""Multi-window aggregates at grid cutoffs: 7/30/90-day sums, counts, distinct counts and decay.

Lines are assigned once to the cutoffs of the widest window; each narrower
window is a condition inside the same aggregation (``ts >= C - w``), so all
windows cost one shuffle. A distinct member (buyer, session) is in window
``w`` when its latest time before the cutoff is ``>= C - w``. Sessions are
first aggregated to one row each with that time. Buyers are many per product
and cutoff, so instead each purchase learns, before it is copied to cutoffs,
when the same buyer's next one replaces it. Aggregation starts before the
shuffle, so a product or customer with a large share of rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import MICROS_PER_DAY
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.grid import GridAnchor, assign_cutoffs, grid_anchor

SPANS = (7, 30, 90)
EVENT_TYPES = ("view", "search", "add_to_basket", "remove_from_basket", "wishlist", "checkout", "review")


def _in_window(anchor: GridAnchor, offset: str, days: int) -> Column:
    """``ts >= C - days`` as arithmetic on microsecond offsets from the grid origin."""
    return F.col(offset) >= anchor.cutoff_offset(F.col("cutoff_index")) - F.lit(days * MICROS_PER_DAY)


def _stamp(anchor: GridAnchor, df: DataFrame, key: str) -> DataFrame:
    rest = [c for c in df.columns if c not in (key, "cutoff_index")]
    return df.select(key, anchor.cutoff(F.col("cutoff_index")).alias("event_timestamp"), *rest)


def rolling_aggregates(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, spans=SPANS) -> DataFrame:
    """Per customer and grid cutoff: sum, mean and count of purchase revenue over each span."""
    anchor = grid_anchor(cleaned, windows)
    lines = purchases(cleaned).select("customer_id", "invoice_ts", "revenue")
    a = assign_cutoffs(lines, anchor, lookback_days=max(spans))
    aggs = []
    for w in spans:
        inside = _in_window(anchor, "_u", w)
        aggs += [
            F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0.0)).alias(f"revenue_sum_{w}d"),
            F.avg(F.when(inside, F.col("revenue"))).alias(f"revenue_mean_{w}d"),
            F.count_if(inside).alias(f"line_count_{w}d"),
        ]
    return _stamp(anchor, a.groupBy("customer_id", "cutoff_index").agg(*aggs), "customer_id")


def product_rolling_aggregates(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, spans=SPANS) -> DataFrame:
    """Per product and grid cutoff: units, revenue and distinct buyers over each span."""
    anchor = grid_anchor(cleaned, windows)
    lines = purchases(cleaned).where(F.col("stock_code").isNotNull()).select(
        "stock_code", "customer_id", "invoice_ts", "quantity", "revenue")
    # A buyer counts by their newest purchase before the cutoff, so by the one whose successor comes at or after it.
    in_order = Window.partitionBy("stock_code", "customer_id").orderBy("invoice_ts")
    lines = lines.withColumn("_replaced_from", F.lead(anchor.next_index(F.col("invoice_ts"))).over(in_order))
    a = assign_cutoffs(lines, anchor, lookback_days=max(spans))
    newest = F.col("_replaced_from").isNull() | (F.col("_replaced_from") > F.col("cutoff_index"))

    def inside(w: int) -> Column:
        return _in_window(anchor, "_u", w)

    return _stamp(anchor, a.groupBy("stock_code", "cutoff_index").agg(
        *[F.coalesce(F.sum(F.when(inside(w), F.col("quantity"))), F.lit(0)).cast("long").alias(f"units_{w}d") for w in spans],
        *[F.coalesce(F.sum(F.when(inside(w), F.col("revenue"))), F.lit(0.0)).alias(f"revenue_{w}d") for w in spans],
        *[F.count_if(newest & inside(w)).alias(f"buyers_{w}d") for w in spans],
    ), "stock_code")


def delivered_once(events: DataFrame, id_col: str = "event_id", received_col: str = "received_ts") -> DataFrame:
    """Customer events with redeliveries removed: each event id keeps its earliest delivery."""
    known = events.where(F.col("customer_id").isNotNull())
    return known.groupBy(id_col).agg(
        F.min_by(F.struct(*[F.col(c) for c in events.columns]), F.col(received_col)).alias("_e")
    ).select("_e.*")


def interaction_windows(events: DataFrame, anchor: GridAnchor, lookback_days: int, *columns: str) -> DataFrame:
    """Deduplicated customer events, with the ``columns`` needed, assigned to the invoice grid's cutoffs by event time."""
    needed = events.select("event_id", "customer_id", "event_ts", "received_ts", *columns)
    return assign_cutoffs(delivered_once(needed), anchor, ts_col="event_ts", lookback_days=lookback_days)


def interaction_rolling_counts(events: DataFrame, cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS,
                               spans=SPANS) -> DataFrame:
    """Per customer and grid cutoff: events, distinct sessions and summed amount over each span."""
    anchor = grid_anchor(cleaned, windows)
    a = interaction_windows(events, anchor, max(spans), "session_id", "amount")
    per_session = a.groupBy("customer_id", "cutoff_index", "session_id").agg(
        F.max("_u").alias("_last_u"),
        *[F.count_if(_in_window(anchor, "_u", w)).alias(f"_n{w}") for w in spans],
        *[F.sum(F.when(_in_window(anchor, "_u", w), F.col("amount"))).alias(f"_a{w}") for w in spans],
    )
    return _stamp(anchor, per_session.groupBy("customer_id", "cutoff_index").agg(
        *[F.sum(f"_n{w}").cast("long").alias(f"events_{w}d") for w in spans],
        *[F.count_if(_in_window(anchor, "_last_u", w)).alias(f"sessions_{w}d") for w in spans],
        *[F.coalesce(F.sum(f"_a{w}"), F.lit(0.0)).alias(f"amount_{w}d") for w in spans],
    ), "customer_id")


def decayed_activity(events: DataFrame, cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS,
                     window_days: int = 90, half_life_days: float = 14.0) -> DataFrame:
    """Per customer and grid cutoff: event counts by type and totals weighted by ``0.5 ** (age / half_life)``."""
    anchor = grid_anchor(cleaned, windows)
    a = interaction_windows(events, anchor, window_days, "event_type", "amount")
    kind = F.lower(F.trim(F.col("event_type")))
    age_days = (anchor.cutoff_offset(F.col("cutoff_index")) - F.col("_u")) / F.lit(float(MICROS_PER_DAY))
    weight = F.pow(F.lit(0.5), age_days / F.lit(half_life_days))
    return _stamp(anchor, a.groupBy("customer_id", "cutoff_index").agg(
        *[F.count_if(kind == t).alias(f"n_{t}") for t in EVENT_TYPES],
        F.sum(weight).alias("decayed_events"),
        F.coalesce(F.sum(F.col("amount") * weight), F.lit(0.0)).alias("decayed_amount"),
    ), "customer_id")
