"""Features and labels at listed cutoffs equal a plain range join, and those of the grid at its cutoffs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronofeat.operators.grid import rolling_cutoffs
from chronofeat.plans import cutoff_lists, labels, storage
from chronofeat.plans.common import cleaned_lines
from tests.frames import assert_frames_equal, assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_to_range_join(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(cutoff_lists.custom_cutoff_training_set(spark, data_dir), data_dir, cutoff_lists.CUSTOM_CUTOFF_TRAINING_SET_SQL)


def test_any_list(spark, odd):
    grid = rolling_cutoffs(cleaned_lines(spark, odd)).select("cutoff")
    rows = cutoff_lists.custom_cutoff_training_set(spark, odd, grid.union(grid)).toPandas()
    keys = ["customer_id", "event_timestamp"]
    assert_frames_equal(rows[[*keys, "purchased"]], labels.training_spine(spark, odd).toPandas())
    assert_frames_equal(rows.drop(columns="purchased"), storage.feature_backfill(spark, odd).toPandas())
    some = grid.orderBy("cutoff").limit(2).union(spark.range(1).select(F.lit(None).cast("timestamp_ntz")))
    part = cutoff_lists.custom_cutoff_training_set(spark, odd, some).toPandas()
    assert_frames_equal(part, rows[rows["event_timestamp"].isin(part["event_timestamp"])])
    assert cutoff_lists.custom_cutoff_training_set(spark, odd, ["1990-01-01 00:00:00"]).count() == 0
