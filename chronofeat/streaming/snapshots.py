"""Feature snapshots emitted from the invoice-line stream as soon as each cutoff's lookback is complete.

Every micro-batch appends its cleaned lines to the landed-lines table (one
partition per batch id, so a replayed batch replaces itself). The stream's
progress is the greatest invoice time landed; a grid cutoff ``C`` is due
once that time passes ``C`` by the lateness allowance. The due cutoffs not
yet in the commit log are computed from the landed lines in one job, stored,
and then recorded in the log. Where a batch's late
lines lie before stored cutoffs, the rows of their customers are computed
again in one job; those of other customers stay. A batch that is replayed
after a stop computes the rows of all customers again, as the stop may have
left a date without its rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.operators.cleaning import clean_transactions
from chronofeat.plans import storage
from chronofeat.session import materialize
from chronofeat.sources import store
from chronofeat.sources.tables import INVOICE_LINES


def due_cutoffs(origin: datetime, landed_until: datetime | None, windows: Windows, lateness: timedelta) -> list[datetime]:
    """Grid cutoffs ``origin + W + k*S`` whose lookback ended at least ``lateness`` before ``landed_until``."""
    if landed_until is None:
        return []
    out, k = [], 0
    while True:
        c = origin + timedelta(days=windows.window_days + k * windows.step_days)
        if c + lateness > landed_until:
            return out
        out.append(c)
        k += 1


def start_snapshot_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_path: str, origin: str,
                          windows: Windows = DEFAULT_WINDOWS, lateness_days: float = 7,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; snapshots land in ``root`` as the feature tables with their commit log."""
    landed = f"{root.rstrip('/')}/landed_lines"
    progress = f"{root.rstrip('/')}/_progress"
    t0 = datetime.fromisoformat(origin)

    def process(batch: DataFrame, batch_id: int) -> None:
        landed_before = store.read_if_there(spark, progress, "until timestamp_ntz, batch_id long")
        replayed = not landed_before.where(F.col("batch_id") == batch_id).isEmpty()
        (clean_transactions(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(landed))
        # Progress: the greatest invoice time of each landed batch, one tiny row per batch.
        (spark.read.parquet(f"{landed}/batch_id={batch_id}").agg(F.max("invoice_ts").alias("until"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(progress))
        until = spark.read.parquet(progress).agg(F.max("until")).collect()[0][0]
        cleaned = spark.read.parquet(landed).drop("batch_id")
        done = {r[0] for r in store.committed_cutoffs(spark, storage.table_paths(root)["commits"]).collect()}
        arrived = spark.read.parquet(f"{landed}/batch_id={batch_id}")
        earliest = arrived.agg(F.min("invoice_ts")).first()[0]
        # A late line changes the windows that hold it, and a first purchase all later tenures.
        touched = [c for c in done if earliest is not None and c > earliest]
        if touched:
            late = arrived.where(F.col("invoice_ts") < F.lit(max(touched)).cast("timestamp_ntz")).select("customer_id").distinct()
            storage.refresh_range(cleaned, root, min(touched).date().isoformat(), max(touched).date().isoformat(), windows,
                                  origin=origin, last_cutoff=max(touched), customers=None if replayed else materialize(late))
        todo = [c for c in due_cutoffs(t0, until, windows, timedelta(days=lateness_days)) if c not in done]
        if todo:
            storage.store_neighbouring_cutoffs(cleaned, root, todo, t0, windows)

    reader = spark.readStream.schema(INVOICE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The committed snapshot rows emitted so far."""
    return storage.read_committed_features(spark, root)
