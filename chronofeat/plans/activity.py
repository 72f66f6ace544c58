"""Rolling-window jobs over purchases, products and site interactions at the grid's cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.operators import rolling, visits
from chronofeat.plans.common import BASE_CTES, CLEAN_SQL, cleaned_lines, grid_sql
from chronofeat.sources.tables import read_named


def rolling_aggregates(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Sum, mean and count of purchase revenue over 7, 30 and 90 days per customer and cutoff."""
    return rolling.rolling_aggregates(cleaned_lines(spark, data_dir), windows)


def product_rolling_aggregates(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Units, revenue and distinct buyers over 7, 30 and 90 days per product and cutoff."""
    return rolling.product_rolling_aggregates(cleaned_lines(spark, data_dir), windows)


def interaction_rolling_counts(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Events, sessions and basket amount over 7, 30 and 90 days per customer and cutoff."""
    return rolling.interaction_rolling_counts(read_named(spark, data_dir, "interactions"),
                                              cleaned_lines(spark, data_dir), windows)


def decayed_activity(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Interaction counts by type and 14-day half-life decayed totals over 90 days per customer and cutoff."""
    return rolling.decayed_activity(read_named(spark, data_dir, "interactions"), cleaned_lines(spark, data_dir), windows)


ROLLING_AGGREGATES_SQL = f"""
WITH {BASE_CTES}
SELECT customer_id, cutoff AS event_timestamp,
""" + ",\n".join(
    f"coalesce(sum(revenue) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY), 0)::DOUBLE AS revenue_sum_{w}d, "
    f"avg(revenue) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY)::DOUBLE AS revenue_mean_{w}d, "
    f"count(*) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY) AS line_count_{w}d"
    for w in rolling.SPANS
) + "\nFROM lookback WHERE NOT is_cancellation GROUP BY 1, 2"

PRODUCT_ROLLING_AGGREGATES_SQL = f"""
WITH {BASE_CTES}
SELECT stock_code, cutoff AS event_timestamp,
""" + ",\n".join(
    [f"coalesce(sum(quantity) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY), 0)::BIGINT AS units_{w}d" for w in rolling.SPANS]
    + [f"coalesce(sum(revenue) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY), 0)::DOUBLE AS revenue_{w}d" for w in rolling.SPANS]
    + [f"count(DISTINCT customer_id) FILTER (WHERE invoice_ts >= cutoff - INTERVAL {w} DAY) AS buyers_{w}d" for w in rolling.SPANS]
) + "\nFROM lookback WHERE NOT is_cancellation AND stock_code IS NOT NULL GROUP BY 1, 2"

EVENTS_CTES = f"""
clean AS ({CLEAN_SQL}),
grid AS ({grid_sql()}),
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn
    FROM interactions WHERE customer_id IS NOT NULL) WHERE rn = 1),
win AS (
  SELECT e.*, g.cutoff FROM ev e JOIN grid g
    ON e.event_ts >= g.cutoff - INTERVAL 90 DAY AND e.event_ts < g.cutoff)
"""

INTERACTION_ROLLING_COUNTS_SQL = f"""
WITH {EVENTS_CTES}
SELECT customer_id, cutoff AS event_timestamp,
""" + ",\n".join(
    [f"count(*) FILTER (WHERE event_ts >= cutoff - INTERVAL {w} DAY) AS events_{w}d" for w in rolling.SPANS]
    + [f"count(DISTINCT session_id) FILTER (WHERE event_ts >= cutoff - INTERVAL {w} DAY) AS sessions_{w}d" for w in rolling.SPANS]
    + [f"coalesce(sum(amount) FILTER (WHERE event_ts >= cutoff - INTERVAL {w} DAY), 0)::DOUBLE AS amount_{w}d" for w in rolling.SPANS]
) + "\nFROM win GROUP BY 1, 2"

DECAYED_ACTIVITY_SQL = f"""
WITH {EVENTS_CTES},
w AS (SELECT *, pow(0.5, (epoch_us(cutoff) - epoch_us(event_ts)) / 86400000000.0 / 14.0) AS weight,
             lower(trim(event_type)) AS kind FROM win)
SELECT customer_id, cutoff AS event_timestamp,
""" + ",\n".join(f"count(*) FILTER (WHERE kind = '{t}') AS n_{t}" for t in rolling.EVENT_TYPES) + """,
       sum(weight)::DOUBLE AS decayed_events, coalesce(sum(amount * weight), 0)::DOUBLE AS decayed_amount
FROM w GROUP BY 1, 2
"""


def customer_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Every visit of a customer to site and apps: start, end, length, number of events and outcome."""
    return visits.customer_visits(read_named(spark, data_dir, "interactions"), gap_minutes)


CUSTOMER_VISITS_SQL = """
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS delivery FROM interactions)
  WHERE delivery = 1 AND customer_id IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM once),
numbered AS (
  SELECT *, lower(trim(event_type)) AS kind,
         sum(new) OVER (PARTITION BY customer_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS visit FROM flagged)
SELECT customer_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
       date_diff('microsecond', min(event_ts), max(event_ts)) / 1e6 AS duration_seconds, count(*) AS n_events,
       CASE WHEN count(*) FILTER (WHERE kind = 'checkout') > 0 THEN 'checkout'
            WHEN count(*) FILTER (WHERE kind = 'add_to_basket') > 0 THEN 'basket' ELSE 'browse' END AS outcome
FROM numbered GROUP BY customer_id, visit
"""
