"""Retrieval jobs: as-of joins onto requests, latest values, and training-set assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofeat.config import ALL_FEATURES, DEFAULT_WINDOWS, Windows
from chronofeat.functions.compare import values_differ
from chronofeat.functions.time import ts_literal
from chronofeat.operators import asof, features, labels
from chronofeat.operators.grid import grid_anchor
from chronofeat.operators.views import BEHAVIOR_VIEW, LOYALTY_VIEW, RFM_VIEW, VIEWS, FeatureView, resolve_feature_refs
from chronofeat.plans.common import BASE_CTES, CLEAN_SQL, cleaned_lines
from chronofeat.plans.features import BEHAVIOR_CTES
from chronofeat.plans.labels import SPINE_CTES
from chronofeat.session import materialize
from chronofeat.sources.tables import read_named, table_path

REQUEST_COLUMNS = ["request_id", "customer_id", "request_ts"]
DEFAULT_AS_OF = "2022-12-31 00:00:00"


def loyalty_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty snapshots checked against the declaration, with the tie-break column kept."""
    LOYALTY_VIEW.check_schema(spark.read.parquet(table_path(data_dir, "loyalty_snapshots")).schema)
    return LOYALTY_VIEW.conform(read_named(spark, data_dir, "loyalty_snapshots"), keep_tie_breaker=True)


def conform_feature_view(spark: SparkSession, data_dir: str, view: FeatureView = LOYALTY_VIEW,
                         table: str = "loyalty_snapshots") -> DataFrame:
    """The stored table presented as the declared view, after checking stored names and types.

    The check reads only the Parquet footers, so a mismatch fails before any
    row is read.
    """
    path = table_path(data_dir, table)
    view.check_schema(spark.read.parquet(path).schema)
    return spark.read.parquet(path).select(view.entity_key, view.timestamp_field, *view.feature_names)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "entity_requests").select(*REQUEST_COLUMNS)


def _loyalty_asof(spark: SparkSession, data_dir: str, strict: bool, ttl_days: float) -> DataFrame:
    return asof.asof_join(
        _requests(spark, data_dir), loyalty_view_rows(spark, data_dir), ["customer_id"], "request_ts",
        "event_timestamp", LOYALTY_VIEW.feature_names, tie_breaker="created_ts", strict=strict, ttl_days=ttl_days,
    )


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty features of each request's customer as they stood at the request time (inclusive)."""
    return _loyalty_asof(spark, data_dir, strict=False, ttl_days=0)


def asof_join_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``asof_join``, but only snapshots stamped before the request time match."""
    return _loyalty_asof(spark, data_dir, strict=True, ttl_days=0)


def asof_join_ttl(spark: SparkSession, data_dir: str, ttl_days: float = 30) -> DataFrame:
    """Inclusive as-of join that drops matches older than ``ttl_days`` before the request (0: no limit)."""
    return _loyalty_asof(spark, data_dir, strict=False, ttl_days=ttl_days)


LOYALTY_DEDUP_SQL = """
loyalty AS (
  SELECT customer_id, event_timestamp, points_balance, lifetime_orders, redemption_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, event_timestamp ORDER BY created_ts DESC) AS rn
    FROM loyalty_snapshots) WHERE rn = 1)
"""


def _asof_sql(op: str, ttl: str = "") -> str:
    keep = f"v.event_timestamp >= r.request_ts - INTERVAL {ttl} DAY" if ttl else "true"
    return f"""
WITH {LOYALTY_DEDUP_SQL},
j AS (
  SELECT r.request_id, r.customer_id, r.request_ts, v.event_timestamp AS feature_ts,
         v.points_balance, v.lifetime_orders, v.redemption_rate, {keep} AS keep
  FROM entity_requests r ASOF LEFT JOIN loyalty v
    ON r.customer_id = v.customer_id AND r.request_ts {op} v.event_timestamp)
SELECT request_id, customer_id, request_ts,
       CASE WHEN keep THEN feature_ts END AS feature_ts,
       CASE WHEN keep THEN points_balance END AS points_balance,
       CASE WHEN keep THEN lifetime_orders END AS lifetime_orders,
       CASE WHEN keep THEN redemption_rate END AS redemption_rate
FROM j
"""


ASOF_JOIN_SQL = _asof_sql(">=")
ASOF_JOIN_STRICT_SQL = _asof_sql(">")
ASOF_JOIN_TTL_SQL = _asof_sql(">=", "30")


def latest_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest loyalty row of every customer as of ``as_of``: the table form of an online store."""
    rows = read_named(spark, data_dir, "loyalty_snapshots")
    return asof.latest_rows(rows, ["customer_id"], "event_timestamp", "created_ts", as_of=ts_literal(as_of))


LATEST_FEATURES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, created_ts DESC) AS rn
  FROM loyalty_snapshots WHERE event_timestamp <= TIMESTAMP '{DEFAULT_AS_OF}') WHERE rn = 1
"""


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loyalty features for every customer named in the requests (a batch key lookup)."""
    keys = read_named(spark, data_dir, "entity_requests").where(F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    latest = asof.latest_rows(read_named(spark, data_dir, "loyalty_snapshots"), ["customer_id"], "event_timestamp",
                              "created_ts")
    return keys.join(latest, "customer_id", "left").select("customer_id", "event_timestamp", *LOYALTY_VIEW.feature_names)


FEATURE_LOOKUP_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, created_ts DESC) AS rn
    FROM loyalty_snapshots) WHERE rn = 1),
keys AS (SELECT DISTINCT customer_id FROM entity_requests WHERE customer_id IS NOT NULL)
SELECT k.customer_id, l.event_timestamp, l.points_balance, l.lifetime_orders, l.redemption_rate
FROM keys k LEFT JOIN latest l USING (customer_id)
"""

HISTORICAL_FEATURE_REFS = (
    [f"{RFM_VIEW.name}:{f}" for f in RFM_VIEW.feature_names]
    + [f"{BEHAVIOR_VIEW.name}:{f}" for f in BEHAVIOR_VIEW.feature_names]
    + [f"{LOYALTY_VIEW.name}:{f}" for f in LOYALTY_VIEW.feature_names]
)


def retrieve_features(spine: DataFrame, spine_ts: str, refs: list[str], tables: dict[str, DataFrame],
                      views: dict[str, FeatureView] = VIEWS) -> DataFrame:
    """Features named ``view:feature`` from several views, each joined as of ``spine_ts``, under bare names.

    References are resolved before any job runs; unknown views or features
    and repeated bare names raise.
    """
    by_view = resolve_feature_refs(refs, views)
    specs = [views[name].for_asof(tables[name], feats) for name, feats in by_view.items()]
    return asof.asof_join_views(spine, ["customer_id"], spine_ts, specs)


def historical_features(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """RFM, behaviour and loyalty features of every request, each view joined as of the request time."""
    refs = HISTORICAL_FEATURE_REFS
    resolve_feature_refs(refs)
    cleaned = cleaned_lines(spark, data_dir)
    both = materialize(features.all_features(cleaned, windows))
    tables = {
        RFM_VIEW.name: both.select("customer_id", "event_timestamp", *RFM_VIEW.feature_names),
        BEHAVIOR_VIEW.name: both.where(F.col("avg_order_value").isNotNull())
        .select("customer_id", "event_timestamp", *BEHAVIOR_VIEW.feature_names),
        LOYALTY_VIEW.name: loyalty_view_rows(spark, data_dir),
    }
    return retrieve_features(_requests(spark, data_dir), "request_ts", refs, tables)


HISTORICAL_FEATURES_SQL = f"""
WITH {BASE_CTES},
first_purchase AS (
  SELECT customer_id, min(invoice_ts) AS first_ts FROM clean WHERE NOT is_cancellation GROUP BY 1),
rfm AS (
  SELECT l.customer_id, l.cutoff AS event_timestamp,
         date_sub('day', max(l.invoice_ts), l.cutoff) AS recency_days,
         count(DISTINCT l.invoice_no) AS frequency, coalesce(sum(l.revenue), 0)::DOUBLE AS monetary,
         date_sub('day', min(f.first_ts), l.cutoff) AS tenure_days
  FROM lookback l JOIN first_purchase f USING (customer_id)
  WHERE NOT l.is_cancellation GROUP BY l.customer_id, l.cutoff),
{BEHAVIOR_CTES},
{LOYALTY_DEDUP_SQL}
SELECT r.request_id, r.customer_id, r.request_ts,
       a.recency_days, a.frequency, a.monetary, a.tenure_days,
       b.avg_order_value, b.avg_basket_size, b.n_unique_products, b.return_rate, b.avg_days_between_purchases,
       v.points_balance, v.lifetime_orders, v.redemption_rate
FROM entity_requests r
ASOF LEFT JOIN rfm a ON r.customer_id = a.customer_id AND r.request_ts >= a.event_timestamp
ASOF LEFT JOIN behavior b ON r.customer_id = b.customer_id AND r.request_ts >= b.event_timestamp
ASOF LEFT JOIN loyalty v ON r.customer_id = v.customer_id AND r.request_ts >= v.event_timestamp
"""


def assemble_training_set(spine: DataFrame, rfm: DataFrame, behavior: DataFrame) -> DataFrame:
    """The labelled spine with all nine features as of each row's timestamp (no zero filling)."""
    refs = [f"{RFM_VIEW.name}:{f}" for f in RFM_VIEW.feature_names] + \
        [f"{BEHAVIOR_VIEW.name}:{f}" for f in BEHAVIOR_VIEW.feature_names]
    out = retrieve_features(spine, "event_timestamp", refs, {RFM_VIEW.name: rfm, BEHAVIOR_VIEW.name: behavior})
    return out.select(*spine.columns, *ALL_FEATURES)


def training_set(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The leak-free training set: labelled spine plus the nine features as of each row."""
    cleaned = cleaned_lines(spark, data_dir)
    anchor = grid_anchor(cleaned, windows)
    both = features.snapshot_features(features.windowed_lines(cleaned, windows, anchor),
                                      features.customer_first_purchase(cleaned))
    return with_grid_features(labels.training_spine(cleaned, windows, anchor), both)


def with_grid_features(spine: DataFrame, both: DataFrame) -> DataFrame:
    """The labelled spine with both feature groups of the same grid, as of each row.

    Spine and features have the same customers at each cutoff, so equal keys
    join them. Only behaviour can be missing at a cutoff (a purchase without an order number); it then
    comes from the customer's latest earlier cutoff, by a window of at most one row a cutoff.
    """
    rows = spine.join(both, features.KEYS)
    behavior = F.when(F.col("avg_order_value").isNotNull(), F.struct(*BEHAVIOR_VIEW.feature_names))
    so_far = Window.partitionBy("customer_id").orderBy("event_timestamp")
    return rows.withColumn("_behavior", F.last(behavior, ignorenulls=True).over(so_far)).select(
        *features.KEYS, "purchased", *RFM_VIEW.feature_names, *[f"_behavior.{f}" for f in BEHAVIOR_VIEW.feature_names])


def label_leakage_check(spark: SparkSession, data_dir: str, checked: DataFrame | None = None,
                        windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rows of a training set (default: ``training_set``) whose features differ from those of earlier lines alone.

    Every feature is computed anew from lines before the row's timestamp. A row leaks if one value
    is null and the other isn't, or if they are apart by more than rounding; an honest set gives no rows.
    """
    checked = materialize(checked if checked is not None else training_set(spark, data_dir, windows))
    keys = ["customer_id", "event_timestamp"]
    both = materialize(features.all_features(cleaned_lines(spark, data_dir), windows))
    honest = assemble_training_set(
        checked.select(*keys).distinct(), both.select(*keys, *RFM_VIEW.feature_names),
        both.where(F.col("avg_order_value").isNotNull()).select(*keys, *BEHAVIOR_VIEW.feature_names))
    joined = checked.alias("c").join(honest.alias("h"), keys, "left")
    leaks = F.lit(False)
    for name in ALL_FEATURES:
        leaks = leaks | values_differ(F.col(f"c.{name}"), F.col(f"h.{name}"))
    return joined.where(leaks).select(*[F.col(c) if c in keys else F.col(f"c.{c}") for c in checked.columns])


TRAINING_SET_SQL = f"""
WITH {SPINE_CTES},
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
SELECT s.customer_id, s.event_timestamp, s.purchased,
       a.recency_days, a.frequency, a.monetary, a.tenure_days,
       b.avg_order_value, b.avg_basket_size, b.n_unique_products, b.return_rate, b.avg_days_between_purchases
FROM spine s
ASOF LEFT JOIN rfm a ON s.customer_id = a.customer_id AND s.event_timestamp >= a.event_timestamp
ASOF LEFT JOIN behavior b ON s.customer_id = b.customer_id AND s.event_timestamp >= b.event_timestamp
"""


def fill_missing(rows: DataFrame, feature_cols: list[str] = ALL_FEATURES) -> DataFrame:
    """Nulls in the feature columns replaced by 0, the model's input convention."""
    return rows.select(
        *[c for c in rows.columns if c not in feature_cols],
        *[F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType)).alias(c) for c in feature_cols],
    )


def feature_matrix(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The training set's nine features in fixed order with missing values filled with zero."""
    return fill_missing(training_set(spark, data_dir, windows)).select(
        "customer_id", "event_timestamp", "purchased", *ALL_FEATURES)


FEATURE_MATRIX_SQL = "SELECT customer_id, event_timestamp, purchased, " + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in ALL_FEATURES) + f" FROM ({TRAINING_SET_SQL})"


def request_time_features(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """RFM features computed exactly at each distinct (customer, request time) of the requests."""
    from chronofeat.operators.request_time import rfm_at_requests
    pairs = read_named(spark, data_dir, "entity_requests").where(
        F.col("customer_id").isNotNull() & F.col("request_ts").isNotNull()
    ).select("customer_id", "request_ts").distinct()
    return rfm_at_requests(cleaned_lines(spark, data_dir), pairs, window_days)


REQUEST_TIME_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
pairs AS (SELECT DISTINCT customer_id, request_ts FROM entity_requests
          WHERE customer_id IS NOT NULL AND request_ts IS NOT NULL),
first_purchase AS (
  SELECT customer_id, min(invoice_ts) AS first_ts FROM clean WHERE NOT is_cancellation GROUP BY 1),
j AS (
  SELECT p.customer_id, p.request_ts, c.invoice_ts, c.invoice_no, c.revenue
  FROM pairs p JOIN clean c ON c.customer_id = p.customer_id
   AND c.invoice_ts >= p.request_ts - INTERVAL 90 DAY AND c.invoice_ts < p.request_ts
  WHERE NOT c.is_cancellation)
SELECT j.customer_id, j.request_ts, date_sub('day', max(j.invoice_ts), j.request_ts) AS recency_days,
       count(DISTINCT j.invoice_no) AS frequency, coalesce(sum(j.revenue), 0)::DOUBLE AS monetary,
       date_sub('day', min(f.first_ts), j.request_ts) AS tenure_days
FROM j JOIN first_purchase f USING (customer_id)
GROUP BY j.customer_id, j.request_ts
"""


def feature_profile(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per cutoff and feature of the training set: rows, nulls, mean, spread, range and median."""
    from chronofeat.operators.profile import feature_profile as profile
    return profile(training_set(spark, data_dir, windows), ALL_FEATURES)


FEATURE_PROFILE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
long AS (UNPIVOT (SELECT event_timestamp, {", ".join(f"{c}::DOUBLE AS {c}" for c in ALL_FEATURES)} FROM t)
         ON {", ".join(ALL_FEATURES)} INTO NAME feature VALUE value),
base AS (SELECT event_timestamp, count(*) AS n FROM t GROUP BY 1),
feats AS (SELECT unnest([{", ".join(repr(c) for c in ALL_FEATURES)}]) AS feature)
SELECT b.event_timestamp, f.feature, b.n AS n_rows, b.n - count(l.value) AS n_null,
       avg(l.value) AS mean, stddev_samp(l.value) AS stddev, min(l.value) AS min_value, max(l.value) AS max_value
FROM base b CROSS JOIN feats f
LEFT JOIN long l ON l.event_timestamp = b.event_timestamp AND l.feature = f.feature
GROUP BY b.event_timestamp, f.feature, b.n
"""
