"""Features that a user declares instead of coding: an aggregate of one column over a lookback.

Lines with the same customer and the same span of cutoffs are reduced to one
row before they are copied to those cutoffs, so a long lookback on a fine
grid copies sums and distinct values, never lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.operators.grid import GridAnchor

GROUP = ["customer_id", "cutoff_index"]
SPAN = ["_first", "_last"]

# How each aggregate reduces lines, and how its partial results are merged.
REDUCE = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
ZERO_WITHOUT_LINES = ("sum", "count", "count_distinct")
LINES = ("purchases", "cancellations", "all")


@dataclass(frozen=True)
class DeclaredFeature:
    """``aggregate`` of ``column`` over the chosen ``lines`` of ``[C - lookback_days, C)``.

    ``lines`` is ``purchases``, ``cancellations`` or ``all``; ``aggregate`` is ``sum``, ``count``, ``max``,
    ``min`` or ``count_distinct``. Null values never count. Without a line, sums and counts are 0 and
    greatest and least values null.
    """

    name: str
    lines: str
    column: str
    aggregate: str
    lookback_days: int

    def __post_init__(self):
        if self.lines not in LINES:
            raise ValueError(f"feature {self.name!r}: lines must be one of {LINES}, got {self.lines!r}")
        if self.aggregate not in REDUCE and self.aggregate != "count_distinct":
            raise ValueError(f"feature {self.name!r}: unknown aggregate {self.aggregate!r}")
        if self.lookback_days <= 0:
            raise ValueError(f"feature {self.name!r}: lookback_days must be positive")

    def value(self) -> Column:
        """The column where the line counts, else null."""
        if self.lines == "all":
            return F.col(self.column)
        cancelled = F.col("is_cancellation")
        return F.when(cancelled if self.lines == "cancellations" else ~cancelled, F.col(self.column))


def _copied(reduced: DataFrame) -> DataFrame:
    """Rows copied to each cutoff of their span."""
    return reduced.withColumn("cutoff_index", F.explode(F.sequence(*SPAN))).drop(*SPAN)


def _aggregates(cleaned: DataFrame, anchor: GridAnchor, lookback_days: int, declared: list[DeclaredFeature]) -> list[DataFrame]:
    """The declared features of one lookback, as tables keyed by customer and cutoff index."""
    first, last = anchor.lookback_span(F.col("invoice_ts"), lookback_days)
    lines = cleaned.withColumn("_first", first).withColumn("_last", last).where(F.col("_first") <= F.col("_last"))
    merged = [d for d in declared if d.aggregate != "count_distinct"]
    tables = []
    if merged:
        reduced = lines.groupBy("customer_id", *SPAN).agg(*[REDUCE[d.aggregate](d.value()).alias(d.name) for d in merged])
        tables.append(_copied(reduced).groupBy(*GROUP).agg(*[MERGE[d.aggregate](d.name).alias(d.name) for d in merged]))
    for d in declared:
        if d.aggregate == "count_distinct":
            values = lines.select("customer_id", *SPAN, d.value().alias("_value")).where(F.col("_value").isNotNull())
            tables.append(_copied(values.distinct()).groupBy(*GROUP).agg(F.count_distinct("_value").alias(d.name)))
    return tables


def declared_features(cleaned: DataFrame, anchor: GridAnchor, declarations: list[DeclaredFeature]) -> DataFrame:
    """One row per customer and cutoff with a purchase in the grid's window, with the declared features.

    The rows don't depend on the declarations, nor does a feature on the others.
    """
    names = [d.name for d in declarations]
    if len(set(names)) != len(names) or set(names) & {*GROUP, *SPAN, "event_timestamp", "_purchases"}:
        raise ValueError(f"feature names must be unique and free: {names}")
    active = DeclaredFeature("_purchases", "purchases", "invoice_ts", "count", anchor.windows.window_days)
    by_lookback: dict[int, list[DeclaredFeature]] = {active.lookback_days: [active]}
    for d in declarations:
        by_lookback.setdefault(d.lookback_days, []).append(d)
    # The table with the purchase count comes first.
    out, *others = [t for days, ds in by_lookback.items() for t in _aggregates(cleaned, anchor, days, ds)]
    out = out.where(F.col("_purchases") > 0)
    for table in others:
        out = out.join(table, GROUP, "left")
    return out.select("customer_id", anchor.cutoff(F.col("cutoff_index")).alias("event_timestamp"), *[
        (F.coalesce(F.col(d.name), F.lit(0)) if d.aggregate in ZERO_WITHOUT_LINES else F.col(d.name)).alias(d.name)
        for d in declarations])
