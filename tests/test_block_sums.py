"""Rolling aggregates from block sums equal those from all lines, before and after deliveries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chronofeat.operators import block_sums
from chronofeat.operators.grid import grid_anchor, rolling_cutoffs
from chronofeat.operators.rolling import rolling_aggregates
from chronofeat.plans import storage
from chronofeat.plans.common import cleaned_lines
from tests.frames import assert_frames_equal, assert_matches_sql


def test_blocks_make_up_the_days():
    draw = random.Random(1)
    for _ in range(2000):
        start = draw.randint(-200, 900)
        end = start + draw.randint(0, 200)
        blocks = list(block_sums.days_to_blocks(start, end))
        assert [day for level, k in blocks for day in range(k << level, (k + 1) << level)] == list(range(start, end))
        assert len(blocks) <= 12 + (end - start) // 64


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_touched_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(storage.refresh_rolling_aggregates(spark, data_dir), data_dir, storage.REFRESH_ROLLING_AGGREGATES_SQL)


def test_deliveries_add_up(spark, odd, tmp_path):
    cleaned, path = cleaned_lines(spark, odd), str(tmp_path / "sums")
    anchor, n = grid_anchor(cleaned), rolling_cutoffs(cleaned).count()
    part = F.pmod(F.xxhash64("invoice_no"), F.lit(3))
    for k in (0, 1, 2, 1):  # the second delivery comes twice
        block_sums.apply_delivery(cleaned.where(F.coalesce(part, F.lit(0)) == k), anchor, path, str(k))
    rows = block_sums.rolling_from_blocks(block_sums.read_blocks(spark, path), anchor, n)
    assert_frames_equal(rows.toPandas(), rolling_aggregates(cleaned).toPandas())
