"""Declared features as a stored feature table, and training sets that include them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.operators.declared import DeclaredFeature
from chronofeat.operators.declared import declared_features as compute
from chronofeat.operators.grid import grid_anchor
from chronofeat.operators.views import FeatureView
from chronofeat.plans.common import CLEAN_SQL, cleaned_lines
from chronofeat.plans.retrieval import retrieve_features, training_set
from chronofeat.session import new_run_dir
from chronofeat.sources import store

TABLE = "customer_declared_features"
FIRST_CUTOFF = "2021-04-04 00:00:00"

DECLARATIONS = [
    DeclaredFeature("cancelled_units_90d", "cancellations", "quantity", "sum", 90),
    DeclaredFeature("largest_line_90d", "purchases", "revenue", "max", 90),
    DeclaredFeature("products_365d", "purchases", "stock_code", "count_distinct", 365),
]


def declared_view(rows: DataFrame, name: str = TABLE) -> FeatureView:
    """The feature view of a table of declared features: every column after the key and the time."""
    return FeatureView(name, "customer_id", T.LongType(), "event_timestamp", T.StructType(rows.schema.fields[2:]))


def declared_features(spark: SparkSession, data_dir: str, declarations: list[DeclaredFeature] | None = None,
                      first_cutoff: str = FIRST_CUTOFF, root: str | None = None,
                      windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Compute declared features at cutoffs counted from ``first_cutoff``, store them and return the stored rows."""
    cleaned = cleaned_lines(spark, data_dir)
    origin = datetime.fromisoformat(first_cutoff) - timedelta(days=windows.window_days)
    anchor = grid_anchor(cleaned, windows, origin=origin.isoformat(sep=" "))
    rows = compute(cleaned, anchor, DECLARATIONS if declarations is None else declarations)
    path = f"{(root or new_run_dir(spark, 'feature-store')).rstrip('/')}/{TABLE}"
    view = declared_view(rows)
    store.write_snapshot_table(rows, view, path)
    return store.read_snapshot_table(spark, view, path)


DECLARED_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
grid AS (
  SELECT unnest(generate_series(TIMESTAMP '{FIRST_CUTOFF}', max(invoice_ts) - INTERVAL 30 DAY, INTERVAL 30 DAY)) AS cutoff
  FROM clean),
active AS (
  SELECT DISTINCT customer_id, cutoff FROM clean JOIN grid
    ON invoice_ts >= cutoff - INTERVAL 90 DAY AND invoice_ts < cutoff WHERE NOT is_cancellation)
SELECT a.customer_id, a.cutoff AS event_timestamp,
       coalesce(sum(quantity) FILTER (WHERE is_cancellation AND invoice_ts >= cutoff - INTERVAL 90 DAY), 0)::BIGINT
         AS cancelled_units_90d,
       max(revenue) FILTER (WHERE NOT is_cancellation AND invoice_ts >= cutoff - INTERVAL 90 DAY) AS largest_line_90d,
       count(DISTINCT stock_code) FILTER (WHERE NOT is_cancellation) AS products_365d
FROM active a JOIN clean c
  ON c.customer_id = a.customer_id AND c.invoice_ts >= a.cutoff - INTERVAL 365 DAY AND c.invoice_ts < a.cutoff
GROUP BY a.customer_id, a.cutoff
"""


def training_set_with(spark: SparkSession, data_dir: str, declared: DataFrame, names: list[str] | None = None,
                      windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The training set with declared features (all, or those named) beside the nine, as of each row's time."""
    view = declared_view(declared)
    refs = [f"{view.name}:{n}" for n in names or view.feature_names]
    return retrieve_features(training_set(spark, data_dir, windows), "event_timestamp", refs,
                             {view.name: declared}, {view.name: view})
