"""Sliding-window aggregates per customer over a stream, with a lateness allowance.

Windows are ``length`` days long and start every ``slide`` days at
``origin + k * slide``. The watermark trails the greatest event time by the
allowance, so state for windows that ended before it is dropped (state stays
bounded) and rows for such windows are ignored. Results are emitted in
update mode: every micro-batch writes the windows it changed to an upsert
log, one partition per batch id (a replayed batch overwrites its own
partition), and the table is the newest version of each window. Every
``compact_every`` batches the resolved table is written as a snapshot, so
readers start from it instead of the whole log.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronofeat.operators.asof import latest_rows
from chronofeat.operators.cleaning import clean_transactions, purchases
from chronofeat.sources.tables import INTERACTIONS, INVOICE_LINES

DEFAULT_ORIGIN = "2021-01-04 00:00:00"


def window_offset(origin: str, slide_days: int) -> str:
    """``startTime`` that lines Spark's epoch-based windows up with ``origin`` (UTC)."""
    epoch = int(datetime.fromisoformat(origin).replace(tzinfo=timezone.utc).timestamp())
    return f"{epoch % (slide_days * 86400)} seconds"


def windowed_counts(rows: DataFrame, ts_col: str, value: Column, length_days: int, slide_days: int,
                    lateness: str, origin: str, count_name: str) -> DataFrame:
    """Count, sum and mean of ``value`` per customer and sliding window, under a watermark."""
    # The watermark needs a time-zone-aware timestamp; the session time zone is UTC.
    ev = rows.withColumn("_event_time", F.col(ts_col).cast("timestamp")).withWatermark("_event_time", lateness)
    w = F.window("_event_time", f"{length_days} days", f"{slide_days} days", window_offset(origin, slide_days))
    return ev.groupBy("customer_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(value).alias("_sum"),
        F.avg(value).alias("_mean"),
    ).select(
        "customer_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        count_name, "_sum", "_mean",
    )


def _snapshots(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, log_path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshots(log_path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [int(st.getPath().getName()[2:]) for st in fs.listStatus(root)
            if st.getPath().getName().startswith("s=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def read_windows(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest emitted version of each (customer, window).

    Reads the latest compacted snapshot, if any, and the batches logged after it.
    """
    log = spark.read.parquet(log_path)
    snap = _latest_snapshot(spark, log_path)
    if snap is not None:
        log = spark.read.parquet(f"{_snapshots(log_path)}/s={snap:09d}").unionByName(
            log.where(F.col("batch_id") > snap))
    return latest_rows(log, ["customer_id", "window_start"], "batch_id").drop("batch_id")


def _upsert_log_writer(log_path: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))
        if compact_every and (batch_id + 1) % compact_every == 0:
            resolved = read_windows(batch.sparkSession, log_path).withColumn("batch_id", F.lit(batch_id).cast("long"))
            resolved.write.mode("overwrite").parquet(f"{_snapshots(log_path)}/s={batch_id:09d}")
    return write


def start_window_stream(aggregated: DataFrame, log_path: str, checkpoint_path: str,
                        available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(_upsert_log_writer(log_path, compact_every))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_interaction_windows(spark: SparkSession, landing_dir: str, log_path: str, checkpoint_path: str,
                              length_days: int = 90, slide_days: int = 30, lateness: str = "3 days",
                              origin: str = DEFAULT_ORIGIN, files_per_batch: int | None = None,
                              compact_every: int = 20) -> StreamingQuery:
    """Per customer and window: events, and sum and mean of their amount (redeliveries count)."""
    reader = spark.readStream.schema(INTERACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(landing_dir).where(F.col("customer_id").isNotNull())
    agg = windowed_counts(rows, "event_ts", F.col("amount"), length_days, slide_days, lateness, origin, "n_events") \
        .withColumnRenamed("_sum", "amount_sum").withColumnRenamed("_mean", "amount_mean")
    return start_window_stream(agg, log_path, checkpoint_path, compact_every=compact_every)


def start_revenue_windows(spark: SparkSession, landing_dir: str, log_path: str, checkpoint_path: str,
                          length_days: int = 90, slide_days: int = 30, lateness: str = "7 days",
                          origin: str = DEFAULT_ORIGIN, files_per_batch: int | None = None,
                          compact_every: int = 20) -> StreamingQuery:
    """Per customer and window: purchase lines and their revenue, cleaned as in batch."""
    reader = spark.readStream.schema(INVOICE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = purchases(clean_transactions(reader.parquet(landing_dir)))
    agg = windowed_counts(rows, "invoice_ts", F.col("revenue"), length_days, slide_days, lateness, origin, "n_lines") \
        .withColumn("revenue_sum", F.coalesce(F.col("_sum"), F.lit(0.0))).drop("_sum", "_mean")
    return start_window_stream(agg, log_path, checkpoint_path, compact_every=compact_every)
