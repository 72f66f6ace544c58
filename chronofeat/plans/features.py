"""Feature jobs over the invoice log: cleaning, grid, RFM and behaviour features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.config import DEFAULT_CUTOFF, DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import ts_literal
from chronofeat.operators import features, grid
from chronofeat.operators.grid import HORIZON, LOOKBACK
from chronofeat.plans.common import BASE_CTES, CLEAN_SQL, cleaned_lines, grid_sql


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction log every feature and label job starts from."""
    return cleaned_lines(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = CLEAN_SQL


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span, size and customer count of the cleaned log."""
    return grid.time_extent(cleaned_lines(spark, data_dir))


TIME_EXTENT_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(*) AS n_lines,
       count(*) FILTER (WHERE is_cancellation) AS n_cancellation_lines,
       count(DISTINCT customer_id) AS n_customers
FROM clean
"""


def rolling_cutoffs(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The grid of rolling cutoffs over the log's time span."""
    return grid.rolling_cutoffs(cleaned_lines(spark, data_dir), windows)


ROLLING_CUTOFFS_SQL = f"WITH clean AS ({CLEAN_SQL}) {grid_sql()}"


def assign_cutoffs(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Every cleaned line paired with each cutoff whose lookback or horizon holds it."""
    cleaned = cleaned_lines(spark, data_dir)
    anchor = grid.grid_anchor(cleaned, windows)
    return grid.assign_cutoffs(cleaned.select(*features.LINE_COLUMNS), anchor, roles=(LOOKBACK, HORIZON),
                               keep_role=True).select(*features.LINE_COLUMNS, "event_timestamp", "role")


ASSIGN_CUTOFFS_SQL = f"""
WITH {BASE_CTES}
SELECT customer_id, invoice_no, stock_code, invoice_ts, quantity, revenue, is_cancellation,
       cutoff AS event_timestamp, 'lookback' AS role FROM lookback
UNION ALL
SELECT c.customer_id, c.invoice_no, c.stock_code, c.invoice_ts, c.quantity, c.revenue, c.is_cancellation,
       g.cutoff AS event_timestamp, 'horizon' AS role
FROM clean c JOIN grid g ON c.invoice_ts >= g.cutoff AND c.invoice_ts < g.cutoff + INTERVAL 30 DAY
"""


def customer_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase time and purchase line count per customer."""
    return features.customer_first_purchase(cleaned_lines(spark, data_dir))


CUSTOMER_FIRST_PURCHASE_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       count(*) AS n_purchase_lines
FROM clean WHERE NOT is_cancellation GROUP BY customer_id
"""


def rfm_features(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Recency, frequency, monetary value and tenure per active customer and grid cutoff."""
    return features.rfm_features(cleaned_lines(spark, data_dir), windows)


RFM_FEATURES_SQL = f"""
WITH {BASE_CTES},
first_purchase AS (
  SELECT customer_id, min(invoice_ts) AS first_ts FROM clean WHERE NOT is_cancellation GROUP BY 1)
SELECT l.customer_id, l.cutoff AS event_timestamp,
       date_sub('day', max(l.invoice_ts), l.cutoff) AS recency_days,
       count(DISTINCT l.invoice_no) AS frequency,
       coalesce(sum(l.revenue), 0)::DOUBLE AS monetary,
       date_sub('day', min(f.first_ts), l.cutoff) AS tenure_days
FROM lookback l JOIN first_purchase f USING (customer_id)
WHERE NOT l.is_cancellation
GROUP BY l.customer_id, l.cutoff
"""


def behavior_features(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Order value, basket size, breadth, return rate and cadence per customer with orders and cutoff."""
    return features.behavior_features(cleaned_lines(spark, data_dir), windows)


BEHAVIOR_CTES = """
invoices AS (
  SELECT customer_id, cutoff, invoice_no, bool_or(is_cancellation) AS cancelled,
         coalesce(sum(revenue), 0) AS order_revenue, sum(quantity) AS order_qty,
         min(invoice_ts) AS order_ts, count(*) AS n_lines
  FROM lookback WHERE invoice_no IS NOT NULL GROUP BY 1, 2, 3),
orders AS (
  SELECT *, lag(order_ts) OVER (PARTITION BY customer_id, cutoff ORDER BY order_ts, invoice_no) AS prev_ts
  FROM invoices WHERE NOT cancelled),
order_stats AS (
  SELECT customer_id, cutoff, avg(order_revenue) AS avg_order_value, avg(order_qty) AS avg_basket_size,
         coalesce(avg(date_sub('day', prev_ts, order_ts)), 0) AS avg_days_between_purchases
  FROM orders GROUP BY 1, 2),
returns AS (
  SELECT customer_id, cutoff, avg(CASE WHEN cancelled THEN 1.0 ELSE 0.0 END) AS return_rate
  FROM invoices GROUP BY 1, 2),
products AS (
  SELECT customer_id, cutoff, count(DISTINCT stock_code) AS n_unique_products
  FROM lookback WHERE NOT is_cancellation GROUP BY 1, 2),
behavior AS (
  SELECT o.customer_id, o.cutoff AS event_timestamp, o.avg_order_value::DOUBLE AS avg_order_value,
         o.avg_basket_size::DOUBLE AS avg_basket_size, p.n_unique_products,
         r.return_rate::DOUBLE AS return_rate, o.avg_days_between_purchases::DOUBLE AS avg_days_between_purchases
  FROM order_stats o JOIN returns r USING (customer_id, cutoff) JOIN products p USING (customer_id, cutoff))
"""

BEHAVIOR_FEATURES_SQL = f"WITH {BASE_CTES}, {BEHAVIOR_CTES} SELECT * FROM behavior"


def feature_snapshot(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, window_days: int = 90) -> DataFrame:
    """Both feature groups of every active customer at one cutoff, without a grid."""
    return features.feature_snapshot(cleaned_lines(spark, data_dir), ts_literal(cutoff), window_days)


FEATURE_SNAPSHOT_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
grid AS (SELECT TIMESTAMP '{DEFAULT_CUTOFF}' AS cutoff),
lookback AS (
  SELECT c.*, g.cutoff FROM clean c JOIN grid g
    ON c.invoice_ts >= g.cutoff - INTERVAL 90 DAY AND c.invoice_ts < g.cutoff),
first_purchase AS (
  SELECT customer_id, min(invoice_ts) AS first_ts FROM clean WHERE NOT is_cancellation GROUP BY 1),
rfm AS (
  SELECT l.customer_id, l.cutoff AS event_timestamp,
         date_sub('day', max(l.invoice_ts), l.cutoff) AS recency_days,
         count(DISTINCT l.invoice_no) AS frequency, coalesce(sum(l.revenue), 0)::DOUBLE AS monetary,
         date_sub('day', min(f.first_ts), l.cutoff) AS tenure_days
  FROM lookback l JOIN first_purchase f USING (customer_id)
  WHERE NOT l.is_cancellation GROUP BY l.customer_id, l.cutoff),
{BEHAVIOR_CTES}
SELECT r.*, b.avg_order_value, b.avg_basket_size, b.n_unique_products, b.return_rate, b.avg_days_between_purchases
FROM rfm r LEFT JOIN behavior b USING (customer_id, event_timestamp)
"""


def invoice_rollup(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per customer, cutoff and order in the lookback: revenue, units, time and line count."""
    return features.invoice_rollup(features.windowed_lines(cleaned_lines(spark, data_dir), windows))


INVOICE_ROLLUP_SQL = f"""
WITH {BASE_CTES}
SELECT customer_id, cutoff AS event_timestamp, invoice_no, coalesce(sum(revenue), 0)::DOUBLE AS order_revenue,
       sum(quantity)::BIGINT AS order_qty, min(invoice_ts) AS order_ts, count(*) AS n_lines
FROM lookback WHERE invoice_no IS NOT NULL AND NOT is_cancellation GROUP BY 1, 2, 3
"""


def order_gaps(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rank of each order and whole days since the previous order in the same lookback."""
    return features.order_gaps(features.windowed_lines(cleaned_lines(spark, data_dir), windows))


ORDER_GAPS_SQL = f"""
WITH {BASE_CTES},
orders AS (
  SELECT customer_id, cutoff, invoice_no, min(invoice_ts) AS order_ts
  FROM lookback WHERE invoice_no IS NOT NULL AND NOT is_cancellation GROUP BY 1, 2, 3)
SELECT customer_id, cutoff AS event_timestamp, invoice_no, order_ts,
       row_number() OVER w AS order_rank,
       date_sub('day', lag(order_ts) OVER w, order_ts) AS gap_days
FROM orders
WINDOW w AS (PARTITION BY customer_id, cutoff ORDER BY order_ts, invoice_no)
"""


def daily_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features at daily cutoffs (W=90, H=30, S=1).

    Each line falls into ninety lookbacks, so lines are first reduced to one
    row per customer, invoice and day before they are copied to cutoffs.
    """
    cleaned = cleaned_lines(spark, data_dir)
    return features.rfm_features_dense(cleaned, Windows(90, 30, 1))


DAILY_FEATURE_BACKFILL_SQL = RFM_FEATURES_SQL.replace(grid_sql(), grid_sql(90, 30, 1))


def approx_unique_products(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """HyperLogLog count of distinct products per customer with an order, at every grid cutoff."""
    wl = features.windowed_lines(cleaned_lines(spark, data_dir), windows)
    return features.approx_unique_products(wl)


def rfm_scores(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """RFM features with scores of 1 to 5 relative to all customers at the same cutoff."""
    from chronofeat.operators.scores import rfm_scores as score
    from chronofeat.session import materialize
    return score(materialize(features.rfm_features(cleaned_lines(spark, data_dir), windows)))


RFM_SCORES_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL})
SELECT customer_id, event_timestamp, recency_days, frequency, monetary,
       (1 + floor(5 * (rank() OVER (PARTITION BY event_timestamp ORDER BY recency_days DESC) - 1)
                  / count(*) OVER (PARTITION BY event_timestamp)))::INTEGER AS r_score,
       (1 + floor(5 * (rank() OVER (PARTITION BY event_timestamp ORDER BY frequency) - 1)
                  / count(*) OVER (PARTITION BY event_timestamp)))::INTEGER AS f_score,
       (1 + floor(5 * (rank() OVER (PARTITION BY event_timestamp ORDER BY monetary) - 1)
                  / count(*) OVER (PARTITION BY event_timestamp)))::INTEGER AS m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_segment
FROM rfm
"""
