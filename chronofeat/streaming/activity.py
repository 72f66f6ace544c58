"""Decayed activity of every customer at the start of each month, kept current from the event stream.

An event counts for the three month starts or so within the window after it, with a weight that is known when it
arrives. So events needn't be kept: each micro-batch adds up its own events by customer and coming month start. Once
the stream has passed a month start by the allowance for late events, the sums of all batches are added up and
stored as that month's snapshot, whether or not a customer has been active since.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronofeat.functions.time import add_days, fractional_days
from chronofeat.session import materialize
from chronofeat.sources.store import SNAPSHOT_DATE
from chronofeat.sources.tables import INTERACTIONS
from chronofeat.streaming import batches

_SUMS = ("n_events", "decayed_events", "decayed_amount")
_STORED = f"customer_id long, event_timestamp timestamp_ntz, n_events long, decayed_events double, decayed_amount double, {SNAPSHOT_DATE} date"


def monthly_sums(events: DataFrame, window_days: int, half_life_days: float) -> DataFrame:
    """Events, decayed events and decayed amount per customer and month start within ``window_days`` after them."""
    months = F.explode(F.sequence(F.lit(1), F.lit(window_days // 28 + 1)))
    month = F.date_trunc("month", "event_ts")
    rows = events.where("customer_id is not null").select("customer_id", "event_ts", "amount", months.alias("k")).withColumn(
        "event_timestamp", F.add_months(month, F.col("k")).cast("timestamp_ntz")).where(
        F.col("event_timestamp") <= add_days(F.col("event_ts"), window_days))
    weight = F.pow(F.lit(0.5), fractional_days(F.col("event_ts"), F.col("event_timestamp")) / half_life_days)
    return rows.groupBy("customer_id", "event_timestamp").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(weight).alias("decayed_events"),
        F.coalesce(F.sum(F.col("amount") * weight), F.lit(0.0)).alias("decayed_amount"))


def add_batch(batch: DataFrame, batch_id: int, root: str, window_days: int = 90, half_life_days: float = 14.0,
              lateness_days: float = 3) -> None:
    """Add a batch's events to the sums of coming month starts and store the snapshots that are due."""
    spark, sums, progress = batch.sparkSession, f"{root}/sums", f"{root}/progress"
    events = materialize(batch.where("customer_id is not null").select("customer_id", "event_ts", "amount"))
    batches.put(monthly_sums(events, window_days, half_life_days).withColumn(SNAPSHOT_DATE, F.to_date("event_timestamp")),
                batch_id, sums, SNAPSHOT_DATE)
    before = batches.greatest_before(spark, progress, batch_id)
    until = batches.record(events, "event_ts", batch_id, progress)
    if until is None or until == before:
        return
    late = timedelta(days=lateness_days)
    due = F.col(SNAPSHOT_DATE) <= F.lit((until - late).date())
    if before is not None:
        due &= F.col(SNAPSHOT_DATE) > F.lit((before - late).date())
    rows = spark.read.schema(f"{_STORED}, {batches.BATCH} long").parquet(sums).where(due & (F.col(batches.BATCH) <= batch_id))
    rows = rows.groupBy("customer_id", "event_timestamp", SNAPSHOT_DATE).agg(*[F.sum(c).alias(c) for c in _SUMS])
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_DATE).parquet(f"{root}/snapshots"))


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots stored so far, one row per customer and month start."""
    return spark.read.schema(_STORED).parquet(f"{root}/snapshots").drop(SNAPSHOT_DATE)


def start_activity_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_path: str, lateness_days: float = 3,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over events that are delivered once each.

    Events more than ``lateness_days`` behind the newest one may miss the snapshots that they belong to.
    """
    reader = spark.readStream.schema(INTERACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, root, lateness_days=lateness_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
