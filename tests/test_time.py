"""Differences between wall-clock times don't depend on the session's time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronofeat.functions.time import micros_between, ts_literal

HOUR = 3_600_000_000


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_differences_across_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York's clocks skip 02:00 to 03:00 on 13 March 2022 and repeat 01:00 to 02:00 on 6 November.
        pairs = [("2022-03-13 00:00:00", "2022-03-14 00:00:00", 24 * HOUR), ("2022-03-13 02:30:00", "2022-03-13 03:30:00", HOUR),
                 ("2022-11-07 00:00:00", "2022-11-06 00:00:00.000001", 1 - 24 * HOUR)]
        row = spark.range(1).select(*[micros_between(ts_literal(a), ts_literal(b)) for a, b, _ in pairs]).first()
        plan = spark.range(3).select(F.timestamp_micros("id").cast("timestamp_ntz").alias("t")).select(
            micros_between(ts_literal("2022-01-01"), F.col("t")).alias("d"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert list(row) == [n for _, _, n in pairs]
    assert "CASE" not in plan
