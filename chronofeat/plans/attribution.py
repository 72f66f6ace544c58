"""What campaigns bring in: purchases credited to the requests that addressed their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.operators import attribution
from chronofeat.operators.cleaning import purchases
from chronofeat.plans.common import CLEAN_SQL, cleaned_lines
from chronofeat.sources.tables import read_named


def campaign_attribution(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Credit each purchase to the campaign that last addressed the customer in the ``days`` days before it."""
    return attribution.campaign_attribution(
        purchases(cleaned_lines(spark, data_dir)), read_named(spark, data_dir, "entity_requests"), days)


CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
touches AS (
  SELECT customer_id, request_ts, request_id, lower(trim(campaign, ' ')) AS campaign
  FROM entity_requests WHERE customer_id IS NOT NULL AND request_ts IS NOT NULL),
lines AS (SELECT row_number() OVER () AS line, customer_id, invoice_ts, revenue FROM clean WHERE NOT is_cancellation),
credited AS (
  SELECT l.line, l.customer_id, l.revenue, t.campaign FROM lines l JOIN touches t
    ON l.customer_id = t.customer_id AND t.request_ts <= l.invoice_ts AND l.invoice_ts < t.request_ts + INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY t.request_ts DESC, t.request_id DESC, t.campaign DESC NULLS LAST) = 1)
SELECT t.campaign, t.n_touches, t.n_customers, coalesce(c.n_lines, 0) AS n_lines, coalesce(c.n_buyers, 0) AS n_buyers,
       coalesce(c.revenue, 0) AS revenue
FROM (SELECT campaign, count(*) AS n_touches, count(DISTINCT customer_id) AS n_customers FROM touches GROUP BY 1) t
LEFT JOIN (SELECT campaign, count(*) AS n_lines, count(DISTINCT customer_id) AS n_buyers, sum(revenue) AS revenue
           FROM credited GROUP BY 1) c ON t.campaign IS NOT DISTINCT FROM c.campaign
"""
