"""Shared parameters: rolling windows, feature declarations and model settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Windows:
    """Lookback window W, label horizon H and grid step S, in whole days.

    Cutoff k of the grid is ``t0 + W + k*S`` where ``t0`` is the first
    transaction; features look back over ``[C - W, C)`` and labels look
    forward over ``[C, C + H)``.
    """

    window_days: int = 90
    horizon_days: int = 30
    step_days: int = 30

    def __post_init__(self):
        for name in ("window_days", "horizon_days", "step_days"):
            value = getattr(self, name)
            if not isinstance(value, int) or value <= 0:
                raise ValueError(f"{name} must be a positive whole number of days, got {value!r}")


DEFAULT_WINDOWS = Windows()

# Default single cutoff used by the one-cutoff jobs.
DEFAULT_CUTOFF = "2022-07-01 12:00:00"

# Threshold that turns a probability into a hard purchase prediction.
DECISION_THRESHOLD = 0.5

RFM_SCHEMA = T.StructType(
    [
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("tenure_days", T.LongType()),
    ]
)

BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("avg_basket_size", T.DoubleType()),
        T.StructField("n_unique_products", T.LongType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("avg_days_between_purchases", T.DoubleType()),
    ]
)

RFM_FEATURES = [f.name for f in RFM_SCHEMA.fields]
BEHAVIOR_FEATURES = [f.name for f in BEHAVIOR_SCHEMA.fields]
ALL_FEATURES = RFM_FEATURES + BEHAVIOR_FEATURES

ENTITY_KEY = "customer_id"
EVENT_TIMESTAMP = "event_timestamp"

# Boosted-tree settings of the purchase classifier: logistic loss, depth 4,
# learning rate 0.1, 100 rounds, seed 42.
GBT_PARAMS = {"maxDepth": 4, "stepSize": 0.1, "maxIter": 100, "seed": 42}
