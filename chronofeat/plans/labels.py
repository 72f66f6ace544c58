"""Label jobs: purchase labels, the training spine, its population and its split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_CUTOFF, DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import add_days, ts_literal
from chronofeat.operators import features, labels
from chronofeat.plans.common import BASE_CTES, CLEAN_SQL, cleaned_lines, grid_sql
from chronofeat.session import materialize

SPLITS = ("all", "train", "test")

# Cutoffs every 15 days, each with a 30-day label horizon.
EMBARGO_WINDOWS = Windows(step_days=15)


def purchase_labels(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                    window_days: int = 90, horizon_days: int = 30) -> DataFrame:
    """Purchase label of every active customer at one cutoff."""
    return labels.purchase_labels(cleaned_lines(spark, data_dir), ts_literal(cutoff), window_days, horizon_days)


PURCHASE_LABELS_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
p AS (SELECT * FROM clean WHERE NOT is_cancellation),
c AS (SELECT TIMESTAMP '{DEFAULT_CUTOFF}' AS cutoff)
SELECT customer_id, cutoff AS event_timestamp,
       CASE WHEN count(*) FILTER (WHERE invoice_ts >= cutoff) > 0 THEN 1 ELSE 0 END::BIGINT AS purchased
FROM p, c
WHERE invoice_ts >= cutoff - INTERVAL 90 DAY AND invoice_ts < cutoff + INTERVAL 30 DAY
GROUP BY customer_id, cutoff
HAVING count(*) FILTER (WHERE invoice_ts < cutoff) > 0
"""


def training_spine(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Every active customer at every grid cutoff with its 30-day purchase label."""
    return labels.training_spine(cleaned_lines(spark, data_dir), windows)


SPINE_CTES = f"""
{BASE_CTES},
population AS (SELECT DISTINCT customer_id, cutoff FROM lookback WHERE NOT is_cancellation),
buyers AS (
  SELECT DISTINCT c.customer_id, g.cutoff FROM clean c JOIN grid g
    ON c.invoice_ts >= g.cutoff AND c.invoice_ts < g.cutoff + INTERVAL 30 DAY
  WHERE NOT c.is_cancellation),
spine AS (
  SELECT p.customer_id, p.cutoff AS event_timestamp,
         CASE WHEN b.customer_id IS NULL THEN 0 ELSE 1 END::BIGINT AS purchased
  FROM population p LEFT JOIN buyers b USING (customer_id, cutoff))
"""

TRAINING_SPINE_SQL = f"WITH {SPINE_CTES} SELECT * FROM spine"


def cutoff_population(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per grid cutoff: active customers, horizon buyers, both, and lookback purchase lines."""
    return labels.cutoff_population(cleaned_lines(spark, data_dir), windows)


CUTOFF_POPULATION_SQL = f"""
WITH {SPINE_CTES},
lines AS (SELECT cutoff, count(*) AS n FROM lookback WHERE NOT is_cancellation GROUP BY 1),
pop AS (SELECT cutoff, count(*) AS n FROM population GROUP BY 1),
buy AS (SELECT cutoff, count(*) AS n FROM buyers GROUP BY 1),
both_ AS (SELECT event_timestamp AS cutoff, sum(purchased) AS n FROM spine GROUP BY 1)
SELECT g.cutoff, coalesce(pop.n, 0)::BIGINT AS active_customers, coalesce(buy.n, 0)::BIGINT AS horizon_buyers,
       coalesce(both_.n, 0)::BIGINT AS active_buyers, coalesce(lines.n, 0)::BIGINT AS lookback_purchase_lines
FROM grid g LEFT JOIN pop USING (cutoff) LEFT JOIN buy USING (cutoff) LEFT JOIN both_ USING (cutoff)
LEFT JOIN lines USING (cutoff)
"""


def approx_cutoff_population(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Approximate active customers and horizon buyers per grid cutoff, exact line counts."""
    return labels.approx_cutoff_population(cleaned_lines(spark, data_dir), windows)


def split_by_time(spine: DataFrame, embargo_horizon_days: int | None = None) -> DataFrame:
    """Mark rows at the greatest ``event_timestamp`` as ``test`` and all others as ``train``.

    With ``embargo_horizon_days`` (off by default), training rows whose label
    horizon ``[C, C + H)`` reaches past the test cutoff are dropped, so no
    training label looks into the test period when the grid step is shorter
    than the horizon.
    """
    last = spine.agg(F.max("event_timestamp")).scalar()
    out = spine.withColumn("split", F.when(F.col("event_timestamp") == last, "test").otherwise("train"))
    if embargo_horizon_days:
        reach = add_days(F.col("event_timestamp"), embargo_horizon_days)
        out = out.where((F.col("split") == "test") | (reach <= last))
    return out


def temporal_split(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The training spine with its train/test split by time.

    The spine is written once first: the split reads it twice (its greatest
    timestamp, then every row), and recomputing it means rescanning the log.
    """
    return split_by_time(materialize(training_spine(spark, data_dir, windows)))


TEMPORAL_SPLIT_SQL = f"""
WITH {SPINE_CTES}
SELECT *, CASE WHEN event_timestamp = (SELECT max(event_timestamp) FROM spine) THEN 'test' ELSE 'train' END AS split
FROM spine
"""


def embargoed_split(spark: SparkSession, data_dir: str, windows: Windows = EMBARGO_WINDOWS) -> DataFrame:
    """Split by time on a grid finer than the label horizon, without training rows whose horizon reaches the test cutoff."""
    return split_by_time(materialize(training_spine(spark, data_dir, windows)), windows.horizon_days)


EMBARGOED_SPLIT_SQL = f"""
WITH {SPINE_CTES.replace(grid_sql(), grid_sql(step=EMBARGO_WINDOWS.step_days))},
t AS (SELECT max(event_timestamp) AS last FROM spine)
SELECT spine.*, CASE WHEN event_timestamp = last THEN 'test' ELSE 'train' END AS split
FROM spine, t WHERE event_timestamp = last OR event_timestamp + INTERVAL 30 DAY <= last
"""


def summarize_split(split_rows: DataFrame) -> DataFrame:
    """Row count, distinct cutoffs, purchase rate and cutoff range overall and per split (always 3 rows)."""
    spark = split_rows.sparkSession
    per_split = split_rows.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_timestamp").alias("n_cutoffs"),
        F.avg("purchased").alias("purchase_rate"),
        F.min("event_timestamp").alias("first_cutoff"),
        F.max("event_timestamp").alias("last_cutoff"),
    ).select(F.coalesce(F.col("split"), F.lit("all")).alias("split"), "n_rows", "n_cutoffs", "purchase_rate",
             "first_cutoff", "last_cutoff")
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(per_split, "split", "left").select(
        "split",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_cutoffs"), F.lit(0)).cast("long").alias("n_cutoffs"),
        F.col("purchase_rate").cast("double"), "first_cutoff", "last_cutoff",
    )


def split_summary(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Summary of the training spine overall and per split."""
    return summarize_split(temporal_split(spark, data_dir, windows))


SPLIT_SUMMARY_SQL = f"""
WITH {SPINE_CTES},
s AS (SELECT *, CASE WHEN event_timestamp = (SELECT max(event_timestamp) FROM spine) THEN 'test' ELSE 'train' END AS split
      FROM spine),
names AS (SELECT unnest(['all', 'train', 'test']) AS split),
x AS (SELECT 'all' AS split, * EXCLUDE (split) FROM s UNION ALL SELECT split, * EXCLUDE (split) FROM s)
SELECT n.split, count(x.customer_id) AS n_rows, count(DISTINCT x.event_timestamp) AS n_cutoffs,
       avg(x.purchased)::DOUBLE AS purchase_rate, min(x.event_timestamp) AS first_cutoff,
       max(x.event_timestamp) AS last_cutoff
FROM names n LEFT JOIN x USING (split) GROUP BY n.split
"""


def latest_snapshot_keys(rfm: DataFrame, at: str | None = None) -> DataFrame:
    """Customers with a row at the table's greatest ``event_timestamp`` (or at cutoff ``at``), at that time."""
    when = ts_literal(at) if at is not None else rfm.agg(F.max("event_timestamp")).scalar()
    return rfm.where(F.col("event_timestamp") == when).select("customer_id", "event_timestamp").distinct()


def scoring_spine(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Entity rows to score: the customers of the most recent RFM snapshot."""
    return latest_snapshot_keys(materialize(features.rfm_features(cleaned_lines(spark, data_dir), windows)))
