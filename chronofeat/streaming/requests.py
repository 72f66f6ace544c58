"""Loyalty features for scoring requests, as requests and loyalty snapshots both arrive as streams.

A request waits until the snapshots have passed its time by the allowance for late ones; then no on-time
snapshot can change its answer, however the two streams run. Requests that can't match are answered at
once. Answers come from the same as-of join as in batch, against the snapshots of the time to live before the requests.

State is bounded on both sides: waiting requests lie in one of two partitions that batches overwrite in turn, and
of the stored snapshots only the months are read that due requests may match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronofeat.functions.time import add_days
from chronofeat.operators.asof import asof_join
from chronofeat.operators.views import LOYALTY_VIEW
from chronofeat.session import materialize
from chronofeat.sources.store import read_if_there
from chronofeat.sources.tables import ENTITY_REQUESTS, LOYALTY_SNAPSHOTS
from chronofeat.streaming import batches

_REQUEST = "request_id long, customer_id long, request_ts timestamp_ntz"
_SLOT, _MONTH = "slot", "month"
_ANSWER = f"{_REQUEST}, feature_ts timestamp_ntz, points_balance long, lifetime_orders long, redemption_rate double"


def _answers(requests: DataFrame, root: str, ttl_days: float) -> DataFrame:
    """Features of requests as of their times, from the stored snapshots of the months that count."""
    spark, schema = requests.sparkSession, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOYALTY_SNAPSHOTS)
    stored = read_if_there(spark, f"{root}/snapshots", f"{schema}, {_MONTH} date, {batches.BATCH} long")
    first = requests.agg(F.trunc(F.min(add_days(F.col("request_ts"), -int(ttl_days) - 1)), "month")).first()[0]
    snapshots = materialize(stored.where(F.col(_MONTH) >= F.lit(first).cast("date")).select(*LOYALTY_SNAPSHOTS.names))
    return asof_join(requests, snapshots, ["customer_id"], "request_ts", "event_timestamp", LOYALTY_VIEW.feature_names,
                     tie_breaker="created_ts", ttl_days=ttl_days)


def _waiting(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Requests that still waited after a batch."""
    return read_if_there(spark, f"{root}/waiting", f"{_REQUEST}, {_SLOT} int").where(F.col(_SLOT) == batch_id % 2).drop(_SLOT)


def answer_batch(batch: DataFrame, batch_id: int, root: str, ttl_days: float = 30, lateness_days: float = 4) -> None:
    """Store a batch's snapshots, and answer the new and waiting requests that are due."""
    spark, rows = batch.sparkSession, materialize(batch)
    snapshots = rows.where("request_id is null").select(*LOYALTY_SNAPSHOTS.names)
    batches.put(snapshots.withColumn(_MONTH, F.trunc("event_timestamp", "month")), batch_id, f"{root}/snapshots", _MONTH)
    until = batches.record(snapshots, "event_timestamp", batch_id, f"{root}/progress")
    waiting = rows.where("request_id is not null").select("request_id", "customer_id", "request_ts")
    if batch_id:
        waiting = waiting.union(_waiting(spark, root, batch_id - 1))
    due = F.col("customer_id").isNull() | F.col("request_ts").isNull()
    if until is not None:
        due |= F.col("request_ts") < F.lit(until - timedelta(days=lateness_days)).cast("timestamp_ntz")
    waiting = materialize(waiting.withColumn("due", due))
    batches.put(_answers(waiting.where("due").drop("due"), root, ttl_days), batch_id, f"{root}/answers")
    # Without rows the partition would keep what an earlier batch left there.
    (waiting.where("not due").drop("due").write.mode("overwrite").parquet(f"{root}/waiting/{_SLOT}={batch_id % 2}"))


def read_answers(spark: SparkSession, root: str, ttl_days: float = 30) -> DataFrame:
    """One row for each request received so far; those that wait are answered from the snapshots received so far."""
    stored = spark.read.schema(f"{_ANSWER}, {batches.BATCH} long").parquet(f"{root}/answers")
    last = read_if_there(spark, f"{root}/progress", f"until timestamp_ntz, {batches.BATCH} long").agg(F.max(batches.BATCH)).first()[0]
    return stored.drop(batches.BATCH).union(_answers(_waiting(spark, root, last), root, ttl_days))


def start_request_stream(spark: SparkSession, requests_dir: str, snapshots_dir: str, root: str, checkpoint_path: str,
                         ttl_days: float = 30, lateness_days: float = 4, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start answering the requests that land in one folder from the loyalty snapshots that land in another."""
    def source(schema, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)

    both = source(ENTITY_REQUESTS, requests_dir).where("request_id is not null").unionByName(
        source(LOYALTY_SNAPSHOTS, snapshots_dir), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: answer_batch(batch, batch_id, root, ttl_days, lateness_days))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
