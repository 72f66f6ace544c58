"""Declared schemas of the input tables and their readers.

Inputs are always read with a declared schema, never an inferred one, so a
changed upstream type fails at the scan instead of deep inside a job.
Timestamps carry no time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

INTERACTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("search_text", T.StringType()),
    ]
)

ENTITY_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("request_ts", T.TimestampNTZType()),
        T.StructField("campaign", T.StringType()),
    ]
)

LOYALTY_SNAPSHOTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("created_ts", T.TimestampNTZType()),
        T.StructField("points_balance", T.LongType()),
        T.StructField("lifetime_orders", T.LongType()),
        T.StructField("redemption_rate", T.DoubleType()),
    ]
)

SCORED_OUTCOMES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("purchase_probability", T.DoubleType()),
        T.StructField("purchased", T.LongType()),
    ]
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "interactions": INTERACTIONS,
    "entity_requests": ENTITY_REQUESTS,
    "loyalty_snapshots": LOYALTY_SNAPSHOTS,
    "scored_outcomes": SCORED_OUTCOMES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read a table in any splittable format (Parquet, ORC, CSV, JSON) with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's input tables from ``data_dir`` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])
