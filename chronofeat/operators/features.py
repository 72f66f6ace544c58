"""Recency/frequency/monetary and behavioural features per customer and cutoff.

All functions take *windowed lines* (``Windowed``): cleaned lines copied to
every cutoff whose lookback holds them, keyed by an integer
``cutoff_index``, together with the rule that turns that index into the
cutoff's timestamp. Aggregations group by ``(customer_id, cutoff_index)``
and stamp ``event_timestamp`` on their (much smaller) output, so one
cutoff and a full backfill run the same code.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import MICROS_PER_DAY, elapsed_days, floor_div, sort_bucket
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.grid import GridAnchor, assign_cutoffs, grid_anchor, lines_at_cutoff

GROUP = ["customer_id", "cutoff_index"]
KEYS = ["customer_id", "event_timestamp"]
LINE_COLUMNS = ["customer_id", "invoice_no", "stock_code", "invoice_ts", "quantity", "revenue", "is_cancellation"]


@dataclass(frozen=True)
class Windowed:
    """Lines keyed by ``cutoff_index`` and the rule stamping an index with its cutoff time.

    On a grid, ``spans`` has the same lines once each, with the first and last index (``_from``, ``_to``) of the
    cutoffs that hold them. Aggregations can then reduce the lines before they copy them.
    """

    lines: DataFrame
    stamp: Callable[[Column], Column]
    spans: DataFrame | None = None

    def finish(self, df: DataFrame) -> DataFrame:
        """Replace ``cutoff_index`` by ``event_timestamp`` right after the key column."""
        rest = [c for c in df.columns if c not in ("customer_id", "cutoff_index")]
        return df.select("customer_id", self.stamp(F.col("cutoff_index")).alias("event_timestamp"), *rest)


def windowed_lines(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, anchor: GridAnchor | None = None) -> Windowed:
    """Cleaned lines copied to every grid cutoff whose lookback ``[C - W, C)`` holds them."""
    anchor = anchor or grid_anchor(cleaned, windows)
    lines = cleaned.select(*LINE_COLUMNS)
    first, last = anchor.lookback_span(F.col("invoice_ts"), anchor.windows.window_days)
    spans = lines.withColumn("_from", first).withColumn("_to", last).where(F.col("_from") <= F.col("_to"))
    return Windowed(assign_cutoffs(lines, anchor), anchor.cutoff, spans)


def _copied(spans: DataFrame) -> DataFrame:
    """Rows copied to every cutoff from ``_from`` to ``_to``."""
    k = F.explode(F.sequence("_from", "_to"))
    return spans.withColumn("_k", k).withColumn("cutoff_index", F.col("_k").cast("int")).drop("_from", "_to", "_k")


def windowed_lines_at(cleaned: DataFrame, cutoff: Column, window_days: int) -> Windowed:
    """Cleaned lines of one cutoff's lookback, as cutoff index 0."""
    lines = lines_at_cutoff(cleaned.select(*LINE_COLUMNS), cutoff, window_days).withColumn("cutoff_index", F.lit(0))
    return Windowed(lines, lambda k: cutoff)


def customer_first_purchase(cleaned: DataFrame) -> DataFrame:
    """First and last purchase time and purchase line count of every customer over all history."""
    return purchases(cleaned).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase_ts"),
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("n_purchase_lines"),
    )


def _invoices(w: Windowed) -> DataFrame:
    """One row per customer, cutoff index and invoice number: cancellation flag, revenue, units, first and last time.

    An invoice's lines are added up before they are copied to the cutoffs. Only lines with the same
    cutoffs can be, so an invoice that a lookback cuts in two is put together again afterwards.
    """
    def reduced(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "invoice_no").agg(
            F.max("_cancel").alias("_cancel"), F.sum("_rev").alias("_rev"), F.sum("_qty").alias("_qty"),
            F.min("_first_ts").alias("_first_ts"), F.max("_last_ts").alias("_last_ts"))

    lines = (w.lines if w.spans is None else w.spans).withColumns({
        "_cancel": F.col("is_cancellation"), "_rev": F.col("revenue"), "_qty": F.col("quantity"),
        "_first_ts": F.col("invoice_ts"), "_last_ts": F.col("invoice_ts")})
    return reduced(lines if w.spans is None else _copied(reduced(lines, "customer_id", "_from", "_to")), *GROUP)


def _snapshot_aggregates(w: Windowed) -> DataFrame:
    """Per customer and cutoff index, every RFM and behaviour aggregate from one chain of shuffles.

    1. Lines collapse to one row per invoice number (the null number is one
       group of its own): cancellation flag, revenue, units, first and last
       time.
    2. Invoices collapse to one row per calendar day with the day's first
       and last order. Gaps count whole days, so those within a day are 0.
    3. A window over the day rows (at most one per day of the lookback)
       carries the previous day's last order into the day's first gap, and
       the last aggregation adds everything up per customer and cutoff.

    No step sorts a whole customer in one task, and the line-level data is
    shuffled once.
    """
    inv = _invoices(w)
    is_order = F.col("invoice_no").isNotNull() & ~F.col("_cancel")
    inv = inv.withColumn("_order", is_order).withColumn("_day", F.to_date("_first_ts"))
    order_ts = F.when(F.col("_order"), F.col("_first_ts"))
    buy = ~F.col("_cancel")
    days = inv.groupBy(*GROUP, "_day").agg(
        F.min(order_ts).alias("_day_first_order"),
        F.max(order_ts).alias("_day_last_order"),
        F.count_if(F.col("_order")).alias("_orders"),
        F.sum(F.when(F.col("_order"), F.coalesce(F.col("_rev"), F.lit(0.0)))).alias("_order_rev"),
        F.sum(F.when(F.col("_order"), F.col("_qty"))).alias("_order_qty"),
        F.count_if(F.col("invoice_no").isNotNull()).alias("_invoices"),
        F.count_if(F.col("invoice_no").isNotNull() & F.col("_cancel")).alias("_cancelled"),
        F.count_if(buy).alias("_buy_groups"),
        F.max(F.when(buy, F.col("_last_ts"))).alias("_last_buy"),
        F.sum(F.when(buy, F.col("_rev"))).alias("_buy_rev"),
    )
    across = Window.partitionBy(*GROUP).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prev_day_last", F.last("_day_last_order", ignorenulls=True).over(across))
    cross = elapsed_days(F.col("_prev_day_last"), F.col("_day_first_order"))
    return days.groupBy(*GROUP).agg(
        F.sum("_buy_groups").alias("_buy_groups"),
        F.max("_last_buy").alias("_last_ts"),
        F.sum("_orders").alias("_n_orders"),
        F.coalesce(F.sum("_buy_rev"), F.lit(0.0)).alias("monetary"),
        F.sum("_order_rev").alias("_order_rev"),
        F.sum("_order_qty").alias("_order_qty"),
        F.sum("_invoices").alias("_invoices"),
        F.sum("_cancelled").alias("_cancelled"),
        F.coalesce(F.sum(cross), F.lit(0)).alias("_gap_sum"),
    )


def _rfm_columns(c: Column) -> list[Column]:
    return [
        elapsed_days(F.col("_last_ts"), c).alias("recency_days"),
        F.col("_n_orders").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        elapsed_days(F.col("first_purchase_ts"), c).alias("tenure_days"),
    ]


def _behavior_columns() -> list[Column]:
    n = F.col("_n_orders")
    has = n > 0
    return [
        F.when(has, F.col("_order_rev") / n).alias("avg_order_value"),
        F.when(has, F.col("_order_qty") / n).cast("double").alias("avg_basket_size"),
        F.when(has, F.coalesce(F.col("n_unique_products"), F.lit(0))).cast("long").alias("n_unique_products"),
        F.when(has, F.col("_cancelled") / F.col("_invoices")).cast("double").alias("return_rate"),
        F.when(has, F.when(n > 1, F.col("_gap_sum") / (n - 1)).otherwise(F.lit(0.0))).alias("avg_days_between_purchases"),
    ]


def _products(w: Windowed) -> DataFrame:
    """Distinct products bought per customer and cutoff index.

    On a grid a purchase counts until the customer's next one of the same product takes its place, so
    no cutoff sees a product twice and only counts are shuffled by cutoff.
    """
    if w.spans is None:
        return purchases(w.lines).groupBy(*GROUP).agg(F.count_distinct("stock_code").alias("n_unique_products"))
    product = ["customer_id", "stock_code"]
    bought = purchases(w.spans).where(F.col("stock_code").isNotNull()).select(*product, "_from", "_to")
    bought = bought.repartition(*product).groupBy(*product, "_from").agg(F.max("_to").alias("_to"))
    replaced = F.lead("_from").over(Window.partitionBy(*product).orderBy("_from"))
    counted = _copied(bought.withColumn("_to", F.least(F.col("_to"), replaced - 1)).select("customer_id", "_from", "_to"))
    return counted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_unique_products"))


def snapshot_features(w: Windowed, first_purchase: DataFrame) -> DataFrame:
    """Both feature groups per customer with a lookback purchase (behaviour null without orders).

    ``first_purchase`` holds one row per customer, or one per customer and cutoff index.
    """
    agg = _snapshot_aggregates(w).where(F.col("_buy_groups") > 0)
    known_per = [c for c in GROUP if c in first_purchase.columns]
    # Both sides are dealt by the same keys already; sending one to every task through the driver would gain nothing.
    joined = agg.join(_products(w).hint("merge"), GROUP, "left").join(
        first_purchase.select(*known_per, "first_purchase_ts"), known_per, "left")
    c = w.stamp(F.col("cutoff_index"))
    return joined.select("customer_id", c.alias("event_timestamp"), *_rfm_columns(c), *_behavior_columns())


def rfm_from_windowed(w: Windowed, first_purchase: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and tenure of every customer with a lookback purchase.

    ``first_purchase`` holds each customer's ``first_purchase_ts`` over all
    history; it is computed once rather than at every cutoff.
    """
    agg = purchases(w.lines).groupBy(*GROUP).agg(
        F.max("invoice_ts").alias("_last_ts"),
        F.count_distinct("invoice_no").alias("_n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"),
    )
    c = w.stamp(F.col("cutoff_index"))
    return agg.join(first_purchase.select("customer_id", "first_purchase_ts"), "customer_id", "left").select(
        "customer_id", c.alias("event_timestamp"), *_rfm_columns(c))


def behavior_from_windowed(w: Windowed) -> DataFrame:
    """Order value, basket size, product breadth, return rate and cadence of customers with an order."""
    agg = _snapshot_aggregates(w).where(F.col("_n_orders") > 0)
    c = w.stamp(F.col("cutoff_index"))
    return agg.join(_products(w), GROUP, "left").select("customer_id", c.alias("event_timestamp"), *_behavior_columns())


def invoice_totals(w: Windowed) -> DataFrame:
    """One row per customer, cutoff index and non-null invoice number, cancellations included."""
    return w.lines.where(F.col("invoice_no").isNotNull()).groupBy(*GROUP, "invoice_no").agg(
        F.max("is_cancellation").alias("is_cancellation"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("order_revenue"),
        F.sum("quantity").alias("order_qty"),
        F.min("invoice_ts").alias("order_ts"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _orders(w: Windowed) -> DataFrame:
    return purchases(invoice_totals(w)).select(
        *GROUP, "invoice_no", "order_revenue", F.col("order_qty").cast("long").alias("order_qty"), "order_ts", "n_lines")


def invoice_rollup(w: Windowed) -> DataFrame:
    """Orders in the window: revenue (nulls as 0), units, first time and line count per invoice."""
    return w.finish(_orders(w))


def _bucketed_orders(orders: DataFrame):
    """Orders with their in-day predecessor, and per-day summaries with the previous day's last order.

    Sorting all orders of a customer in one task would put a very busy
    customer on one executor. Orders are instead sorted within hour buckets,
    and the first order of a bucket takes its predecessor from the previous
    non-empty bucket's summary, a window over at most one row per hour of
    the lookback.
    """
    o = orders.withColumn("_day", sort_bucket(F.col("order_ts")))
    in_day = Window.partitionBy(*GROUP, "_day").orderBy("order_ts", "invoice_no")
    o = o.withColumn("_prev_ts", F.lag("order_ts").over(in_day)).withColumn("_pos", F.row_number().over(in_day))
    days = o.groupBy(*GROUP, "_day").agg(
        F.sum(elapsed_days(F.col("_prev_ts"), F.col("order_ts"))).alias("_in_gap_sum"),
        F.min("order_ts").alias("_first_ts"),
        F.max("order_ts").alias("_last_ts"),
        F.count(F.lit(1)).alias("_n"),
    )
    across = Window.partitionBy(*GROUP).orderBy("_day")
    days = (
        days.withColumn("_prev_day_last", F.lag("_last_ts").over(across))
        .withColumn("_before", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    return o, days


def order_gaps(w: Windowed) -> DataFrame:
    """Rank of every order within its customer and cutoff, and whole days since the previous one."""
    o, days = _bucketed_orders(_orders(w))
    joined = o.join(days.select(*GROUP, "_day", "_prev_day_last", "_before"), [*GROUP, "_day"])
    prev = F.when(F.col("_pos") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev_ts"))
    return w.finish(joined.select(
        *GROUP, "invoice_no", "order_ts",
        (F.col("_before") + F.col("_pos")).cast("long").alias("order_rank"),
        elapsed_days(prev, F.col("order_ts")).alias("gap_days"),
    ))


def combine_features(rfm: DataFrame, behavior: DataFrame) -> DataFrame:
    """RFM rows with the behaviour columns of the same customer and cutoff (null without orders)."""
    return rfm.join(behavior, KEYS, "left")


def rfm_features(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """RFM features of every active customer at every grid cutoff."""
    return rfm_from_windowed(windowed_lines(cleaned, windows), customer_first_purchase(cleaned))


def behavior_features(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Behaviour features of every customer with an order in the lookback, at every grid cutoff."""
    return behavior_from_windowed(windowed_lines(cleaned, windows))


def all_features(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Both feature groups at every grid cutoff, one row per active customer and cutoff."""
    return snapshot_features(windowed_lines(cleaned, windows), customer_first_purchase(cleaned))


def feature_snapshot(cleaned: DataFrame, cutoff: Column, window_days: int = 90) -> DataFrame:
    """Both feature groups of every active customer at one cutoff ``C`` (a timestamp column)."""
    return snapshot_features(windowed_lines_at(cleaned, cutoff, window_days), customer_first_purchase(cleaned))


def rfm_features_dense(cleaned: DataFrame, windows: Windows) -> DataFrame:
    """RFM features for grids whose step is much shorter than the window (e.g. daily cutoffs).

    With step S and window W each line lands in W/S lookbacks, but a
    customer's figures change only where a purchase enters or leaves the
    lookback. So lines are reduced to units of time that every lookback holds
    whole, each unit is written where it enters and where it leaves, and the
    figures between two changes come from a window over these rows (a few per
    day at most). Only the finished rows are copied to the cutoffs.
    """
    anchor = grid_anchor(cleaned, windows)
    unit = math.gcd(windows.window_days, windows.step_days)
    length, step = windows.window_days // unit, windows.step_days // unit
    bought = purchases(cleaned).withColumn("_enters", floor_div(anchor.offset(F.col("invoice_ts")), unit * MICROS_PER_DAY) + 1)
    invoices = bought.groupBy("customer_id", "invoice_no", "_enters").agg(
        F.sum("revenue").alias("_revenue"), F.min("invoice_ts").alias("_first_ts"), F.max("invoice_ts").alias("_last_ts"))
    # An invoice with lines in several units counts once in the lookbacks that hold more than one of them.
    units = Window.partitionBy("customer_id", "invoice_no").orderBy("_enters")
    counted = F.col("invoice_no").isNotNull()
    before, after = F.lag("_enters").over(units), F.lead("_enters").over(units)
    invoices = invoices.withColumn("_new", (counted & (before.isNull() | (before + length < F.col("_enters")))).cast("long")).withColumn(
        "_gone", (counted & (after.isNull() | (after > F.col("_enters") + length))).cast("long"))
    entering = F.struct(F.col("_enters").alias("at"), F.col("_revenue").alias("revenue"), F.col("_first_ts").alias("first_ts"),
                        F.col("_last_ts").alias("last_ts"), F.col("_new").alias("orders"), F.lit(1).alias("bought"))
    leaving = F.struct((F.col("_enters") + length).alias("at"), F.lit(None).cast("double").alias("revenue"),
                       F.lit(None).cast("timestamp_ntz").alias("first_ts"), F.lit(None).cast("timestamp_ntz").alias("last_ts"),
                       (-F.col("_gone")).alias("orders"), F.lit(0).alias("bought"))
    changes = invoices.select("customer_id", F.explode(F.array(entering, leaving)).alias("c")).groupBy("customer_id", "c.at").agg(
        F.sum("c.revenue").alias("revenue"), F.min("c.first_ts").alias("first_ts"), F.max("c.last_ts").alias("last_ts"),
        F.sum("c.orders").alias("orders"), F.max("c.bought").alias("bought"))
    in_order = Window.partitionBy("customer_id").orderBy("at")
    so_far, lookback = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rangeBetween(1 - length, 0)
    figures = changes.select(
        "customer_id", "at", F.lead("at").over(in_order).alias("_until"), F.max("bought").over(lookback).alias("_active"),
        F.max("last_ts").over(so_far).alias("_last_ts"), F.sum("orders").over(so_far).alias("_n_orders"),
        F.coalesce(F.sum("revenue").over(lookback), F.lit(0.0)).alias("monetary"),
        F.min("first_ts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_purchase_ts"))

    def first_cutoff(at: Column) -> Column:
        return F.greatest(-floor_div(F.lit(length) - at, step), F.lit(0))

    held = F.sequence(first_cutoff(F.col("at")), F.least(first_cutoff(F.col("_until")) - 1, anchor.k_max))
    some = (F.col("_active") == 1) & (first_cutoff(F.col("at")) <= F.least(first_cutoff(F.col("_until")) - 1, anchor.k_max))
    c = anchor.cutoff(F.col("_k"))
    return figures.where(some).withColumn("_k", F.explode(held)).select("customer_id", c.alias("event_timestamp"), *_rfm_columns(c))


def approx_unique_products(w: Windowed, precision: int = 12) -> DataFrame:
    """Sketched (HyperLogLog) count of distinct products per customer and cutoff with an order in the window.

    One aggregation with sketches instead of the exact distinct count's
    extra shuffle of every (customer, cutoff, product) triple. A sketch of
    few products lists them and stays small.
    """
    return w.finish(purchases(w.lines).groupBy(*GROUP).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("stock_code", precision)), F.lit(0)).alias("n_unique_products_approx"),
        F.count_if(F.col("invoice_no").isNotNull()).alias("_orders"),
    ).where(F.col("_orders") > 0).select(*GROUP, F.col("n_unique_products_approx").cast("long")))
