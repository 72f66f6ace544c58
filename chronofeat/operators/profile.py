"""Feature profile per cutoff: volume, null share and distribution of every feature, for drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_profile(rows: DataFrame, features: list[str], time_col: str = "event_timestamp") -> DataFrame:
    """One row per cutoff and feature: rows, nulls, mean, standard deviation, min, max and approximate median.

    The features are unpivoted to (cutoff, feature, value) and profiled in
    one aggregation; every statistic combines partially, so a cutoff with
    many rows is spread over many tasks.
    """
    long = rows.select(
        time_col,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                            for f in features])).alias("_f"),
    ).select(time_col, "_f.feature", "_f.value")
    return long.groupBy(time_col, "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", 0.5, 10000).alias("median_approx"),
    )
