"""Continuous ingest of arriving invoice-line files into the cleaned transaction table.

The file source reads new files with the declared schema; each micro-batch
is cleaned exactly as in batch and appended by the file sink, whose commit
log together with the checkpoint makes every row land once across stops
and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chronofeat.operators.cleaning import clean_transactions
from chronofeat.sources.tables import INVOICE_LINES


def start_clean_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into the Parquet table at ``table_path``."""
    reader = spark.readStream.schema(INVOICE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    cleaned = clean_transactions(reader.parquet(landing_dir))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
