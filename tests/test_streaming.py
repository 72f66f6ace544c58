"""Streams over small landing folders built by the test: exactly once across restarts, same as batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronofeat.config import Windows
from chronofeat.operators.cleaning import clean_transactions
from chronofeat.operators.online import LatestValuesTable, merge_latest
from chronofeat.plans import storage
from chronofeat.session import new_run_dir
from chronofeat.sources.tables import INVOICE_LINES, LOYALTY_SNAPSHOTS
from chronofeat.streaming import ingest, online, snapshots, windows
from tests.frames import assert_frames_equal


def _lines(spark, start_day: int, n: int):
    # Made-up invoice lines: one per hour, every fifth without a customer, every seventh cancelled.
    base = datetime(2021, 1, 4)
    rows = []
    for i in range(start_day * 24, start_day * 24 + n):
        ts = base + timedelta(hours=i)
        rows.append((("C" if i % 7 == 0 else "") + str(1000 + i // 3), "S1", "x", (i % 4) - 1, ts, 2.5,
                     None if i % 5 == 0 else float(i % 9), "UK", ts + timedelta(minutes=5)))
    return spark.createDataFrame(rows, INVOICE_LINES)


def _land(df, landing: str, name: str):
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def test_ingest_is_exactly_once_across_restarts(spark):
    run = new_run_dir(spark, "test-ingest")
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    parts = [_lines(spark, d, 30) for d in (0, 2, 4)]
    _land(parts[0], landing, "a")
    ingest.start_clean_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
    ingest.start_clean_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()  # nothing new
    _land(parts[1], landing, "b")
    _land(parts[2], landing, "c")
    ingest.start_clean_ingest(spark, f"{landing}/*", table, ckpt, files_per_batch=1).awaitTermination()
    expected = clean_transactions(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert_frames_equal(spark.read.parquet(table).toPandas(), expected.toPandas())


def test_revenue_windows_equal_batch_when_nothing_is_late(spark):
    run = new_run_dir(spark, "test-windows")
    landing = f"{run}/landing"
    parts = [_lines(spark, d, 48) for d in (0, 40, 80)]
    for name, part in zip("abc", parts):
        _land(part, landing, name)
    windows.start_revenue_windows(spark, f"{landing}/*", f"{run}/log", f"{run}/ckpt", compact_every=2).awaitTermination()
    got = windows.read_windows(spark, f"{run}/log").select("customer_id", "window_start", "n_lines", "revenue_sum")
    # Batch: every purchase line in every 90-day window starting 2021-01-04 + 30k days.
    p = clean_transactions(parts[0].unionByName(parts[1]).unionByName(parts[2])).where(~F.col("is_cancellation"))
    days = F.timestamp_diff("DAY", F.lit("2021-01-04 00:00:00").cast("timestamp_ntz"), F.col("invoice_ts"))
    k_hi = F.floor(days / 30).cast("long")
    expected = p.withColumn("k", F.explode(F.sequence(k_hi - 2, k_hi))).groupBy("customer_id", "k").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_sum"),
    ).select("customer_id", F.timestamp_add("DAY", F.col("k") * 30, F.lit("2021-01-04 00:00:00").cast("timestamp_ntz"))
             .alias("window_start"), "n_lines", "revenue_sum")
    assert_frames_equal(got.toPandas(), expected.toPandas())


def test_snapshots_due_together_are_stored_together(spark):
    run = new_run_dir(spark, "test-snapshots")
    parts, grid = [_lines(spark, 0, 24 * 30), _lines(spark, 30, 24 * 15)], Windows(window_days=10, horizon_days=2, step_days=10)
    for name, part in zip("ab", parts):
        _land(part, f"{run}/landing", name)
        snapshots.start_snapshot_stream(spark, f"{run}/landing/*", f"{run}/store", f"{run}/ckpt", "2021-01-04 01:00:00", grid,
                                        lateness_days=2).awaitTermination()
    # One file of the commit log a batch, not one a cutoff.
    assert len(spark.read.parquet(f"{run}/store/_commits").inputFiles()) == 2
    got = snapshots.read_snapshots(spark, f"{run}/store")
    assert got.select("event_timestamp").distinct().count() == 4
    cleaned = clean_transactions(parts[0].unionByName(parts[1]))
    storage.extend_snapshots(cleaned, f"{run}/batch", grid)
    assert_frames_equal(got.toPandas(), storage.read_committed_features(spark, f"{run}/batch").toPandas())


def test_online_refresh_equals_one_batch_merge(spark):
    run = new_run_dir(spark, "test-online-stream")
    landing = f"{run}/landing"
    # Made-up loyalty rows: corrections with later created times and a late, older snapshot.
    rows = [(1, datetime(2022, 1, 1), datetime(2022, 1, 1, 1), 10, 1, 0.1),
            (1, datetime(2022, 1, 2), datetime(2022, 1, 2, 1), 20, 2, None),
            (2, datetime(2022, 1, 1), datetime(2022, 1, 1, 2), 5, 1, 0.5),
            (1, datetime(2022, 1, 2), datetime(2022, 1, 3, 1), 21, 2, 0.3),
            (2, datetime(2021, 12, 1), datetime(2022, 1, 5), 99, 9, 0.9)]
    df = spark.createDataFrame(rows, LOYALTY_SNAPSHOTS)
    for i in range(len(rows)):
        _land(df.where(F.col("created_ts") == rows[i][2]), landing, f"part{i}")
    online.start_online_refresh(spark, f"{landing}/*", f"{run}/table", f"{run}/ckpt", compact_every=2).awaitTermination()
    got = LatestValuesTable(spark, f"{run}/table", LOYALTY_SNAPSHOTS).current()
    assert_frames_equal(got.toPandas(), merge_latest(None, df).toPandas())
    assert {r["customer_id"]: r["points_balance"] for r in got.collect()} == {1: 21, 2: 5}
