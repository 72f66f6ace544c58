"""What a periodically refreshed latest-values table served over time, and how old matched features are."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.time import MICROS_PER_DAY, add_micros, floor_div, micros_between, ts_literal
from chronofeat.operators.asof import AsOfView, asof_join_views

EPOCH = "1970-01-01 00:00:00"


def served_history(rows: DataFrame, key: str, timestamp: str, written: str, features: list[str],
                   refresh_every: timedelta = timedelta(days=1)) -> DataFrame:
    """The row that the table holds for each key from every refresh (``refreshed_ts``) that saw new rows.

    Refreshes run at whole multiples of ``refresh_every`` from midnight. One sees the rows written up to its
    time and keeps the newest by ``timestamp``, then ``written``. Rows are first reduced to one per key and
    refresh, so the running window holds at most one row a refresh.
    """
    step = refresh_every // timedelta(microseconds=1)
    epoch = ts_literal(EPOCH)
    refresh_no = -floor_div(-micros_between(epoch, F.col(written)), step)
    newest = F.struct(timestamp, written, *features)
    per_refresh = rows.where(F.col(key).isNotNull()).groupBy(key, refresh_no.alias("_refresh")).agg(F.max(newest).alias("_row"))
    so_far = Window.partitionBy(key).orderBy("_refresh")
    held = per_refresh.select(key, "_refresh", F.max("_row").over(so_far).alias("_row"))
    return held.select(key, add_micros(epoch, F.col("_refresh") * F.lit(step)).alias("refreshed_ts"), "_row.*")


def serving_skew(requests: DataFrame, rows: DataFrame, key: str, request_ts: str, timestamp: str, written: str,
                 features: list[str], served: DataFrame) -> DataFrame:
    """Each request with the features that training retrieves for it and those that ``served`` held for it.

    ``is_skewed`` is true when any feature differs; two nulls are equal.
    """
    def view(df, at, side, tie=None):
        names = (f"{side}_ts", *[f"{side}_{f}" for f in features])
        return AsOfView(df, (key,), at, (timestamp, *features), tie, name=side, feature_names=names)

    joined = asof_join_views(requests, [key], request_ts, [
        view(rows, timestamp, "offline", written), view(served, "refreshed_ts", "online")])
    pairs = [(F.col(f"offline_{f}"), F.col(f"online_{f}")) for f in features]
    skewed = reduce(lambda a, b: a | b, [~off.eqNullSafe(on) for off, on in pairs])
    return joined.select(*requests.columns, "offline_ts", "online_ts", *[c for pair in pairs for c in pair],
                         skewed.alias("is_skewed"))


def feature_freshness(spine: DataFrame, views: dict[str, DataFrame], max_age_days: float = 30) -> DataFrame:
    """Per view and cutoff of the spine: rows, rows without a match, and rows whose match is too old.

    ``views`` maps a name to a table with ``customer_id`` and ``event_timestamp``. A match exactly
    ``max_age_days`` old isn't stale.
    """
    matched = asof_join_views(spine.select("customer_id", "event_timestamp"), ["customer_id"], "event_timestamp", [
        AsOfView(df, ("customer_id",), "event_timestamp", ("event_timestamp",), name=name, feature_names=(f"_match{i}",))
        for i, (name, df) in enumerate(views.items())])
    per_view = F.array(*[F.struct(F.lit(name).alias("feature_view"), F.col(f"_match{i}").alias("match"))
                         for i, name in enumerate(views)])
    oldest = add_micros(F.col("event_timestamp"), -int(max_age_days * MICROS_PER_DAY))
    counts = matched.select("event_timestamp", F.explode(per_view).alias("_view")).groupBy(
        F.col("_view.feature_view").alias("feature_view"), "event_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_view.match").isNull()).alias("n_unmatched"),
        F.count_if(F.col("_view.match") < oldest).alias("n_stale"))
    return counts.withColumn("stale_share", F.col("n_stale") / F.col("n_rows"))
