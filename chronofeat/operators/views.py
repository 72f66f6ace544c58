"""Declared feature views: entity key, event time, typed fields and an age limit.

A view is a plain declaration. ``conform`` checks a stored table against it
before any row is read, and presents the table as exactly the declared
columns; the as-of join and the latest-value lookups take views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofeat.config import BEHAVIOR_SCHEMA, RFM_SCHEMA
from chronofeat.operators.asof import AsOfView


@dataclass(frozen=True)
class FeatureView:
    """Name, entity key, event-time column, declared fields, age limit and tie-break column."""

    name: str
    entity_key: str
    entity_type: T.DataType
    timestamp_field: str
    fields: T.StructType
    ttl_days: float = 0
    tie_breaker: str | None = None

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.fields.fields]

    def declared_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.entity_key, self.entity_type), T.StructField(self.timestamp_field, T.TimestampNTZType())]
            + list(self.fields.fields)
        )

    def validate_declaration(self) -> None:
        names = self.feature_names
        for n in names:
            if n in (self.entity_key, self.timestamp_field):
                raise ValueError(f"view {self.name!r}: field {n!r} repeats the key or time column")
        if len(set(names)) != len(names):
            raise ValueError(f"view {self.name!r}: a field name repeats")

    def check_schema(self, stored: T.StructType) -> None:
        """Raise if a declared column is missing or stored with another type."""
        self.validate_declaration()
        types = {f.name: f.dataType for f in stored.fields}
        for f in self.declared_schema().fields:
            if f.name not in types:
                raise ValueError(f"view {self.name!r}: stored table lacks column {f.name!r}")
            if types[f.name] != f.dataType:
                raise ValueError(f"view {self.name!r}: column {f.name!r} is stored as {types[f.name].simpleString()}, "
                                 f"declared {f.dataType.simpleString()}")

    def tie_columns(self) -> list[str]:
        return [self.tie_breaker] if self.tie_breaker else []

    def conform(self, df: DataFrame, keep_tie_breaker: bool = False) -> DataFrame:
        """The table as exactly the declared columns, in order, after the schema check."""
        self.check_schema(df.schema)
        extra = self.tie_columns() if keep_tie_breaker else []
        return df.select(self.entity_key, self.timestamp_field, *self.feature_names, *extra)

    def for_asof(self, df: DataFrame, features: list[str] | None = None) -> AsOfView:
        """This view over ``df`` as an input of the as-of join, with a subset of features."""
        feats = features or self.feature_names
        unknown = [f for f in feats if f not in self.feature_names]
        if unknown:
            raise ValueError(f"view {self.name!r} has no feature(s) {unknown}")
        return AsOfView(df, (self.entity_key,), self.timestamp_field, tuple(feats), self.tie_breaker,
                        self.ttl_days, self.name)


RFM_VIEW = FeatureView("customer_rfm_features", "customer_id", T.LongType(), "event_timestamp", RFM_SCHEMA)
BEHAVIOR_VIEW = FeatureView("customer_behavior_features", "customer_id", T.LongType(), "event_timestamp", BEHAVIOR_SCHEMA)
LOYALTY_VIEW = FeatureView(
    "loyalty", "customer_id", T.LongType(), "event_timestamp",
    T.StructType([
        T.StructField("points_balance", T.LongType()),
        T.StructField("lifetime_orders", T.LongType()),
        T.StructField("redemption_rate", T.DoubleType()),
    ]),
    tie_breaker="created_ts",
)

VIEWS = {v.name: v for v in (RFM_VIEW, BEHAVIOR_VIEW, LOYALTY_VIEW)}


def resolve_feature_refs(refs: list[str], views: dict[str, FeatureView] = VIEWS) -> dict[str, list[str]]:
    """Group ``view:feature`` references by view; unknown or repeated bare names raise."""
    by_view: dict[str, list[str]] = {}
    seen: set[str] = set()
    for ref in refs:
        if ":" not in ref:
            raise ValueError(f"feature reference {ref!r} is not of the form view:feature")
        view, feat = ref.split(":", 1)
        if view not in views:
            raise ValueError(f"unknown feature view {view!r}")
        if feat not in views[view].feature_names:
            raise ValueError(f"view {view!r} has no feature {feat!r}")
        if feat in seen:
            raise ValueError(f"feature name {feat!r} is requested twice")
        seen.add(feat)
        by_view.setdefault(view, []).append(feat)
    return by_view


def with_declared_types(df: DataFrame, view: FeatureView) -> DataFrame:
    """Cast a computed table to the view's declared types before it is stored."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in view.declared_schema().fields])
