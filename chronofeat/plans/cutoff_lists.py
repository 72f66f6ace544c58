"""Training data at any list of cutoffs, such as the dates of past campaigns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_CUTOFF, DEFAULT_WINDOWS, Windows
from chronofeat.operators.cutoff_lists import training_set_at
from chronofeat.plans.common import cleaned_lines, grid_sql
from chronofeat.plans.features import FEATURE_SNAPSHOT_SQL
from chronofeat.plans.labels import TRAINING_SPINE_SQL

CAMPAIGN_STARTS = (
    "2021-05-09 00:00:00", "2021-05-30 18:00:00", "2021-11-26 00:00:00", "2021-12-01 00:00:00",
    "2022-02-14 09:30:00", "2022-05-08 00:00:00", "2022-11-25 00:00:00",
)


def custom_cutoff_training_set(spark: SparkSession, data_dir: str, cutoffs: Iterable[str | datetime] | DataFrame = CAMPAIGN_STARTS,
                               windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Label and nine features of every active customer at each listed cutoff (or ``cutoff`` of a table)."""
    if not isinstance(cutoffs, DataFrame):
        cutoffs = spark.createDataFrame([(str(c),) for c in cutoffs], "cutoff string").select(F.col("cutoff").cast("timestamp_ntz"))
    return training_set_at(cleaned_lines(spark, data_dir), cutoffs, windows)


_LIST_SQL = "SELECT unnest([" + ", ".join(f"TIMESTAMP '{c}'" for c in CAMPAIGN_STARTS) + "]) AS cutoff"

CUSTOM_CUTOFF_TRAINING_SET_SQL = f"""
SELECT s.*, f.* EXCLUDE (customer_id, event_timestamp)
FROM ({TRAINING_SPINE_SQL.replace(grid_sql(), _LIST_SQL)}) s
JOIN ({FEATURE_SNAPSHOT_SQL.replace(f"SELECT TIMESTAMP '{DEFAULT_CUTOFF}' AS cutoff", _LIST_SQL)}) f USING (customer_id, event_timestamp)
"""
