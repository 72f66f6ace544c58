"""Stored feature tables: full backfill, partitioned sink, range refresh, resumable extension, online merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from chronofeat.plans import features as feature_jobs
from chronofeat.plans import storage
from chronofeat.session import new_run_dir
from tests.frames import assert_frames_equal, assert_matches_sql


def _backfill_expected(spark, data_dir):
    from chronofeat.operators import features
    from chronofeat.plans.common import cleaned_lines
    return features.all_features(cleaned_lines(spark, data_dir)).select(*storage.FEATURE_COLUMNS).toPandas()


def test_feature_backfill_writes_two_typed_tables(spark, sf001):
    root = new_run_dir(spark, "test-store")
    got = storage.feature_backfill(spark, sf001, root=root)
    assert_frames_equal(got.toPandas(), _backfill_expected(spark, sf001))
    rfm, behavior = storage.read_feature_tables(spark, root)
    assert [f.dataType.simpleString() for f in rfm.schema.fields] == ["bigint", "timestamp_ntz", "bigint", "bigint", "double", "bigint"]
    assert behavior.where(F.col("avg_order_value").isNull()).count() == 0
    assert rfm.count() == got.count()


def test_sink_partitioned_reads_one_date(spark, sf001):
    path = new_run_dir(spark, "test-sink") + "/rfm"
    got = storage.sink_partitioned(spark, sf001, path=path)
    assert_matches_sql(got.drop("snapshot_date"), sf001, feature_jobs.RFM_FEATURES_SQL)
    dates = [r[0] for r in got.select("snapshot_date").distinct().collect()]
    one = spark.read.parquet(path).where(F.col("snapshot_date") == dates[0])
    assert one.count() == got.where(F.col("snapshot_date") == dates[0]).count()
    assert one.select("event_timestamp").distinct().count() == 1


def test_materialize_range_replaces_only_its_cutoffs(spark, sf001):
    root = new_run_dir(spark, "test-range")
    first = storage.materialize_range(spark, sf001, root=None)
    expected_rows = _backfill_expected(spark, sf001)
    in_range = expected_rows[(expected_rows.event_timestamp >= "2022-01-01") & (expected_rows.event_timestamp < "2022-07-01")]
    assert_frames_equal(first.toPandas(), in_range)
    from chronofeat.plans.common import cleaned_lines
    storage.backfill(cleaned_lines(spark, sf001), root)
    before = storage.read_features(spark, root).toPandas()
    storage.materialize_range(spark, sf001, root=root)
    storage.materialize_range(spark, sf001, start="2022-03-01", end="2022-09-30", root=root)
    assert_frames_equal(storage.read_features(spark, root).toPandas(), before)
    assert storage.materialize_range(spark, sf001, start="2030-01-01", end="2030-02-01", root=root).count() == 0


def test_incremental_backfill_resumes_without_duplicates(spark, sf001):
    root = new_run_dir(spark, "test-incr")
    from chronofeat.plans.common import cleaned_lines
    cleaned = cleaned_lines(spark, sf001)
    assert storage.extend_snapshots(cleaned, root, max_cutoffs=3) == 3
    # A cutoff written but never committed, as after a crash between write and commit.
    grid = [r["cutoff"] for r in feature_jobs.rolling_cutoffs(spark, sf001).orderBy("cutoff").collect()]
    from chronofeat.functions.time import ts_literal
    from chronofeat.operators import features
    c = ts_literal(grid[3].strftime("%Y-%m-%d %H:%M:%S"))
    wl = features.windowed_lines_at(cleaned, c, 90)
    storage.write_feature_tables(features.rfm_from_windowed(wl, features.customer_first_purchase(cleaned)),
                                 features.behavior_from_windowed(wl), root, dynamic=True)
    got = storage.incremental_backfill(spark, sf001, root=root, cutoffs_per_run=5)
    assert_frames_equal(got.toPandas(), _backfill_expected(spark, sf001))
    assert storage.extend_snapshots(cleaned, root) == 0


def test_refresh_online_table_is_idempotent_and_never_goes_back(spark, sf001):
    from chronofeat.operators.online import LatestValuesTable
    from chronofeat.sources.tables import LOYALTY_SNAPSHOTS, read_named
    path = new_run_dir(spark, "test-online")
    got = storage.refresh_online_table(spark, sf001, path=path)
    assert_matches_sql(got, sf001, storage.REFRESH_ONLINE_TABLE_SQL)
    table = LatestValuesTable(spark, path, LOYALTY_SNAPSHOTS)
    rows = read_named(spark, sf001, "loyalty_snapshots")
    table.merge(rows)
    older = rows.withColumn("event_timestamp", F.col("event_timestamp") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "points_balance", F.lit(-1))
    table.merge(older)
    assert_frames_equal(table.current().toPandas(), got.toPandas())
