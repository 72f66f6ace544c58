"""Inputs shared by the jobs, and plain-SQL building blocks of their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.operators.cleaning import clean_transactions
from chronofeat.sources.tables import read_named


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction log of ``data_dir``'s invoice lines."""
    return clean_transactions(read_named(spark, data_dir, "invoice_lines"))


# Cleaned invoice lines in DuckDB SQL.
CLEAN_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       CAST(trunc(customer_id) AS BIGINT) AS customer_id, country, received_ts,
       quantity * (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS revenue,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""


def grid_sql(window: int = 90, horizon: int = 30, step: int = 30) -> str:
    """The rolling cutoff grid over ``clean`` in DuckDB SQL."""
    return f"""
SELECT (row_number() OVER (ORDER BY cutoff) - 1)::INTEGER AS cutoff_index, cutoff
FROM (SELECT unnest(generate_series(t0 + INTERVAL {window} DAY, t1 - INTERVAL {horizon} DAY,
                                    INTERVAL {step} DAY)) AS cutoff
      FROM (SELECT min(invoice_ts) AS t0, max(invoice_ts) AS t1 FROM clean))
"""


# Common table expressions: cleaned lines, the default grid, and lines paired
# with the cutoffs whose 90-day lookback holds them.
BASE_CTES = f"""
clean AS ({CLEAN_SQL}),
grid AS ({grid_sql()}),
lookback AS (
  SELECT c.*, g.cutoff FROM clean c JOIN grid g
    ON c.invoice_ts >= g.cutoff - INTERVAL 90 DAY AND c.invoice_ts < g.cutoff)
"""
