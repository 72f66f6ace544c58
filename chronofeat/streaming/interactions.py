"""Continuous ingest of site and app events into a table that holds each event once.

A collector delivers some events again. Of several deliveries the first received counts, also within a batch,
where the stream's own deduplication would keep any of them. So each micro-batch is reduced to the first delivery of every
event and compared with what was stored within the memory before it. The stored table itself is
the state: only the partitions of those days are read, and nothing else is kept.

Rows land in partitions by day received and batch. A batch that is replayed after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronofeat.functions.time import add_days
from chronofeat.session import materialize
from chronofeat.sources.tables import INTERACTIONS

DAY, BATCH = "received_date", "batch_id"
_STORED = T.StructType([*INTERACTIONS, T.StructField(DAY, T.DateType()), T.StructField(BATCH, T.LongType())])


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """The events stored so far."""
    return spark.read.schema(_STORED).parquet(path).drop(DAY, BATCH)


def add_batch(batch: DataFrame, batch_id: int, path: str, memory_days: int = 7) -> None:
    """Store the events of a batch that weren't stored within ``memory_days`` before their delivery."""
    spark = batch.sparkSession
    first = batch.groupBy("event_id").agg(F.min_by(F.struct(*INTERACTIONS.names), F.col("received_ts")).alias("event")).select("event.*")
    new = materialize(first.withColumn(DAY, F.to_date("received_ts")).withColumn(BATCH, F.lit(batch_id).cast("long")))
    since = new.agg(F.min("received_ts").alias("since")).select(F.to_date(add_days(F.col("since"), -memory_days))).first()[0]
    if batch_id and since is not None:
        known = spark.read.schema(_STORED).parquet(path).where((F.col(DAY) >= F.lit(since)) & (F.col(BATCH) < batch_id))
        known = known.groupBy("event_id").agg(F.max("received_ts").alias("known_ts"))
        new = new.join(known, "event_id", "left").where(
            F.col("known_ts").isNull() | (F.col("received_ts") > add_days(F.col("known_ts"), memory_days))).select(*_STORED.names)
    (new.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(path))


def start_interaction_ingest(spark: SparkSession, landing_dir: str, path: str, checkpoint_path: str, memory_days: int = 7,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest from ``landing_dir`` into the table at ``path``.

    A delivery more than ``memory_days`` after the event was stored may be stored again.
    """
    reader = spark.readStream.schema(INTERACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, path, memory_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
