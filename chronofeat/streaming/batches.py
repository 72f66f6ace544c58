"""Tables that micro-batches write to: one partition for each batch, so that a replayed batch replaces its own."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.sources.store import read_if_there

BATCH = "batch_id"
_PROGRESS = f"until timestamp_ntz, {BATCH} long"


def put(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write a batch's rows, partitioned by the given columns and the batch."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, BATCH).parquet(path))


def greatest_before(spark: SparkSession, path: str, batch_id: int) -> datetime | None:
    """The greatest time that batches before this one have recorded."""
    return read_if_there(spark, path, _PROGRESS).where(F.col(BATCH) < batch_id).agg(F.max("until")).first()[0]


def record(rows: DataFrame, column: str, batch_id: int, path: str) -> datetime | None:
    """Record a batch's greatest time and return the greatest of all batches so far."""
    put(rows.agg(F.max(column).alias("until")).coalesce(1), batch_id, path)
    return greatest_before(rows.sparkSession, path, batch_id + 1)
