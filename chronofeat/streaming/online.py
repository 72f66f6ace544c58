"""Streaming refresh of the latest-values loyalty table by keyed upserts per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chronofeat.operators.online import LatestValuesTable
from chronofeat.sources.tables import LOYALTY_SNAPSHOTS


def start_online_refresh(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         compact_every: int = 50) -> StreamingQuery:
    """Upsert every micro-batch of loyalty rows into the table at ``table_path``.

    Batch ``b`` becomes version ``2b + 2`` and a compaction after it version
    ``2b + 3``; after a restart Spark replays the last unfinished batch id,
    whose versions are then skipped if committed or rewritten if not. Every
    ``compact_every`` batches the table is compacted so reads stay short.
    """
    table = LatestValuesTable(spark, table_path, LOYALTY_SNAPSHOTS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=2 * batch_id + 2)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(version=2 * batch_id + 3)

    reader = spark.readStream.schema(LOYALTY_SNAPSHOTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
