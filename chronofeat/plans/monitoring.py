"""Checks of data and features in use: restated values, serving skew, stale joins and money that must add up."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.operators import drift, features, labels, restatements, serving
from chronofeat.operators.cleaning import revenue_by_class
from chronofeat.operators.grid import grid_anchor
from chronofeat.operators.views import BEHAVIOR_VIEW, LOYALTY_VIEW, RFM_VIEW
from chronofeat.plans import storage
from chronofeat.plans.common import cleaned_lines
from chronofeat.plans.labels import SPINE_CTES
from chronofeat.plans.retrieval import LOYALTY_DEDUP_SQL, REQUEST_COLUMNS, loyalty_view_rows
from chronofeat.session import materialize, new_run_dir
from chronofeat.sources.tables import read_named


def late_line_restatements(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Every feature value that lines received at or after its cutoff have changed: as known then, and now."""
    cleaned = cleaned_lines(spark, data_dir)
    anchor = grid_anchor(cleaned, windows)
    snapshots = restatements.late_snapshots(cleaned, anchor)
    lines = materialize(restatements.lines_of_snapshots(cleaned, anchor, snapshots))
    received = lines.where(F.col("received_ts") < F.col("event_timestamp"))
    known = features.snapshot_features(features.Windowed(received, anchor.cutoff),
                                       restatements.first_purchase_known(cleaned, anchor))
    final = features.snapshot_features(features.Windowed(lines, anchor.cutoff), features.customer_first_purchase(cleaned))
    return restatements.changed_values(known, final)


def serving_skew(spark: SparkSession, data_dir: str, refresh_every: timedelta = timedelta(days=1)) -> DataFrame:
    """Loyalty features that the online table served for each request beside those that training retrieves."""
    requests = read_named(spark, data_dir, "entity_requests").select(*REQUEST_COLUMNS)
    rows = loyalty_view_rows(spark, data_dir)
    names = LOYALTY_VIEW.feature_names
    served = materialize(serving.served_history(rows, "customer_id", "event_timestamp", "created_ts", names, refresh_every))
    return serving.serving_skew(requests, rows, "customer_id", "request_ts", "event_timestamp", "created_ts", names, served)


SERVING_SKEW_SQL = f"""
WITH {LOYALTY_DEDUP_SQL},
offline AS (
  SELECT r.*, v.event_timestamp AS offline_ts, v.points_balance AS p, v.lifetime_orders AS o, v.redemption_rate AS d
  FROM entity_requests r ASOF LEFT JOIN loyalty v
    ON r.customer_id = v.customer_id AND r.request_ts >= v.event_timestamp),
online AS (
  SELECT * FROM (
    SELECT r.request_id, l.event_timestamp AS online_ts, l.points_balance AS p, l.lifetime_orders AS o,
           l.redemption_rate AS d,
           row_number() OVER (PARTITION BY r.request_id ORDER BY l.event_timestamp DESC, l.created_ts DESC) AS rn
    FROM entity_requests r JOIN loyalty_snapshots l
      ON l.customer_id = r.customer_id AND l.created_ts <= date_trunc('day', r.request_ts)) WHERE rn = 1)
SELECT a.request_id, a.customer_id, a.request_ts, a.offline_ts, b.online_ts,
       a.p AS offline_points_balance, b.p AS online_points_balance,
       a.o AS offline_lifetime_orders, b.o AS online_lifetime_orders,
       a.d AS offline_redemption_rate, b.d AS online_redemption_rate,
       a.p IS DISTINCT FROM b.p OR a.o IS DISTINCT FROM b.o OR a.d IS DISTINCT FROM b.d AS is_skewed
FROM offline a LEFT JOIN online b USING (request_id)
"""


def feature_freshness(spark: SparkSession, data_dir: str, max_age_days: float = 30,
                      windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Share of training rows whose matched features are too old, per feature view and cutoff."""
    cleaned = cleaned_lines(spark, data_dir)
    lines = features.windowed_lines(cleaned, windows)
    orders = F.count_if(F.col("invoice_no").isNotNull()).alias("_orders")
    bought = materialize(lines.finish(features.purchases(lines.lines).groupBy(*features.GROUP).agg(orders)))
    views = {
        RFM_VIEW.name: bought,
        BEHAVIOR_VIEW.name: bought.where(F.col("_orders") > 0),
        "loyalty_snapshots": loyalty_view_rows(spark, data_dir),
    }
    return serving.feature_freshness(labels.training_spine(cleaned, windows), views, max_age_days)


FEATURE_FRESHNESS_SQL = f"""
WITH {SPINE_CTES},
views AS (
  SELECT '{RFM_VIEW.name}' AS feature_view, customer_id, cutoff AS ts FROM population
  UNION ALL
  SELECT DISTINCT '{BEHAVIOR_VIEW.name}', customer_id, cutoff FROM lookback
  WHERE NOT is_cancellation AND invoice_no IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'loyalty_snapshots', customer_id, event_timestamp FROM loyalty_snapshots),
asked AS (
  SELECT n.feature_view, s.customer_id, s.event_timestamp
  FROM spine s CROSS JOIN (SELECT unnest(['{RFM_VIEW.name}', '{BEHAVIOR_VIEW.name}', 'loyalty_snapshots']) AS feature_view) n),
matched AS (
  SELECT a.*, v.ts FROM asked a ASOF LEFT JOIN views v
    ON a.feature_view = v.feature_view AND a.customer_id = v.customer_id AND a.event_timestamp >= v.ts)
SELECT feature_view, event_timestamp, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE ts < event_timestamp - INTERVAL 30 DAY) AS n_stale,
       count(*) FILTER (WHERE ts < event_timestamp - INTERVAL 30 DAY) / count(*) AS stale_share
FROM matched GROUP BY feature_view, event_timestamp
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact money per month of purchases, cancellations and lines without a customer, which cleaning drops."""
    return revenue_by_class(read_named(spark, data_dir, "invoice_lines"))


REVENUE_RECONCILIATION_SQL = """
WITH priced AS (
  SELECT date_trunc('month', invoice_ts)::DATE AS month,
         CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN 'unattributed'
              WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation' ELSE 'purchase' END AS line_class,
         quantity,
         CASE WHEN NOT isnan(unit_price) AND abs(unit_price) < 1e14
              THEN unit_price::VARCHAR::DECIMAL(18, 4) END AS price
  FROM invoice_lines)
SELECT month, line_class, count(*) AS n_lines, count(*) - count(price) AS n_unpriced,
       coalesce(sum(quantity::DECIMAL(18, 0) * price), 0)::DECIMAL(38, 4) AS amount
FROM priced GROUP BY month, line_class
"""


def audience_overlap(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Approximately how many customers stay, leave and join between any two grid cutoffs."""
    return drift.audience_overlap(materialize(drift.audience_sketches(cleaned_lines(spark, data_dir), windows)))


def feature_drift(spark: SparkSession, data_dir: str, root: str | None = None, sketches: str | None = None) -> DataFrame:
    """How far each feature's distribution moved between any two stored cutoffs.

    ``root`` holds the feature tables and is filled by a backfill if not given. Value sketches are kept in the folder ``sketches``:
    only cutoffs that it lacks are read from the feature tables.
    """
    if root is None:
        root = new_run_dir(spark, "feature-store")
        storage.backfill(cleaned_lines(spark, data_dir), root)
    return drift.feature_drift(storage.refresh_value_sketches(spark, root, sketches or f"{root}/value_sketches"))
