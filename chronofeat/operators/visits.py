"""Visits: a customer's events grouped by the gaps between them.

Time is cut into slots as long as the gap that ends a visit, so all events of a slot belong together. Events are
first added up by slot, without sorting them, and then slots are joined to visits. However many events
a customer has, only their slots are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.time import elapsed_micros, floor_div, ts_literal

MICROS_PER_MINUTE = 60_000_000


def customer_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Start, end, length, number of events and outcome of every visit.

    An event more than ``gap_minutes`` after the customer's previous one starts a new visit. The outcome is the
    furthest that the visit got: checkout, basket or browse. Redelivered events count once, as first received.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    kind = F.lower(F.trim("event_type"))
    first = F.min_by(F.struct("customer_id", "event_type", "event_ts"), F.col("received_ts"))
    rows = events.groupBy("event_id").agg(first.alias("event")).select("event.*").where("customer_id is not null")
    slot = floor_div(elapsed_micros(ts_literal("1970-01-01 00:00:00"), F.col("event_ts")), gap)
    slots = rows.groupBy("customer_id", slot.alias("slot")).agg(
        F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), F.count(F.lit(1)).alias("n"),
        F.max(F.when(kind == "checkout", 2).when(kind == "add_to_basket", 1).otherwise(0)).alias("stage"))
    order = Window.partitionBy("customer_id").orderBy("slot")
    new = F.coalesce(elapsed_micros(F.lag("end").over(order), F.col("start")) > gap, F.lit(True))
    visits = slots.withColumn("new", new.cast("long")).withColumn("visit", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = visits.groupBy("customer_id", "visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("n").alias("n_events"), F.max("stage").alias("stage"))
    return visits.select(
        "customer_id", "visit_start", "visit_end", (elapsed_micros(F.col("visit_start"), F.col("visit_end")) / 1e6).alias("duration_seconds"),
        "n_events", F.when(F.col("stage") == 2, "checkout").when(F.col("stage") == 1, "basket").otherwise("browse").alias("outcome"))
