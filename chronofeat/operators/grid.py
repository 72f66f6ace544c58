"""The rolling cutoff grid and the assignment of lines to cutoffs.

Cutoff ``k`` is ``t0 + W + k*S`` for ``k = 0 .. K`` where ``t0``/``t1`` are
the first and last transaction and ``K = floor((t1 - t0 - W - H) / S)``.
The anchor (``t0`` and ``K``) comes from one single-row aggregation and
enters the plans as literals, so the grid is a constant of the plan: no
join between lines and cutoffs, and no data through the driver.

Instead of a range join between lines and cutoffs (a nested loop in Spark),
each line computes the contiguous range of cutoff indices whose window holds
it and is exploded over that range. With ``u = ts - t0``:

* lookback ``[C - L, C)``: ``k`` from ``floor((u - W) / S) + 1`` to ``floor((u - W + L) / S)``
* horizon ``[C, C + H)``: ``k`` from ``floor((u - W - H) / S) + 1`` to ``floor((u - W) / S)``

both clamped to ``[0, K]``. A line is copied at most ``ceil(L / S)`` times,
whatever the number of cutoffs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import MICROS_PER_DAY, add_micros, floor_div, micros_between, ts_literal

LOOKBACK = "lookback"
HORIZON = "horizon"


@dataclass(frozen=True)
class GridAnchor:
    """Origin ``t0`` and last cutoff index ``k_max`` of a grid, as plan constants."""

    t0: Column
    k_max: Column
    windows: Windows

    def cutoff(self, k: Column) -> Column:
        """Timestamp of cutoff ``k``: ``t0 + W + k*S`` days, keeping ``t0``'s time of day."""
        return add_micros(self.t0, self.cutoff_offset(k))

    def cutoff_offset(self, k: Column) -> Column:
        """Microseconds from ``t0`` to cutoff ``k``."""
        w = self.windows
        return F.lit(w.window_days * MICROS_PER_DAY) + k.cast("long") * F.lit(w.step_days * MICROS_PER_DAY)

    def until(self, last: datetime) -> GridAnchor:
        """The same grid up to the cutoff at or before ``last``."""
        step = self.windows.step_days * MICROS_PER_DAY
        past = self.offset(ts_literal(last.isoformat(sep=" "))) - F.lit(self.windows.window_days * MICROS_PER_DAY)
        return GridAnchor(self.t0, floor_div(past, step), self.windows)

    def offset(self, ts: Column) -> Column:
        """Microseconds from ``t0`` to ``ts``, computed once per line."""
        return micros_between(self.t0, ts)

    def next_index(self, ts: Column, later_days: int = 0) -> Column:
        """Index of the first cutoff after ``ts`` plus ``later_days``, also before or past the grid's ends."""
        past_first = self.offset(ts) + F.lit((later_days - self.windows.window_days) * MICROS_PER_DAY)
        return floor_div(past_first, self.windows.step_days * MICROS_PER_DAY) + 1

    def lookback_span(self, ts: Column, lookback_days: int) -> tuple[Column, Column]:
        """First and last index of the cutoffs whose lookback holds ``ts``; first > last where none does."""
        return (F.greatest(self.next_index(ts), F.lit(0)),
                F.least(self.next_index(ts, lookback_days) - 1, self.k_max))


def grid_anchor(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, ts_col: str = "invoice_ts",
                origin: str | None = None) -> GridAnchor:
    """Anchor of the grid over a log's time span; ``origin`` fixes ``t0`` instead.

    The span is one small aggregation (a single row of min and max, partially
    aggregated per task) run right away; the anchor then enters every plan
    as literals, which Catalyst folds into the per-line arithmetic.
    """
    row = cleaned.agg(F.min(ts_col).alias("t0"), F.max(ts_col).alias("t1")).first()
    t0 = datetime.fromisoformat(origin) if origin is not None else row["t0"]
    t1 = row["t1"]
    k_max = -1
    if t0 is not None and t1 is not None:
        span = (t1 - t0) // timedelta(microseconds=1)
        need = (windows.window_days + windows.horizon_days) * MICROS_PER_DAY
        if span >= need:
            k_max = (span - need) // (windows.step_days * MICROS_PER_DAY)
    t0_col = ts_literal(t0.isoformat(sep=" ")) if t0 is not None else F.lit(None).cast("timestamp_ntz")
    return GridAnchor(t0=t0_col, k_max=F.lit(k_max).cast("long"), windows=windows)


def time_extent(cleaned: DataFrame) -> DataFrame:
    """One row: first and last timestamp, line counts and distinct customers of the cleaned log."""
    return cleaned.agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_cancellation")).alias("n_cancellation_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def rolling_cutoffs(cleaned: DataFrame, windows: Windows = DEFAULT_WINDOWS, ts_col: str = "invoice_ts",
                    anchor: GridAnchor | None = None) -> DataFrame:
    """The grid: ``cutoff_index`` and ``cutoff`` for every ``k`` with ``t0 + W + k*S <= t1 - H``."""
    anchor = anchor or grid_anchor(cleaned, windows, ts_col)
    ks = cleaned.sparkSession.range(1).select(
        F.explode(F.when(anchor.k_max >= 0, F.sequence(F.lit(0).cast("long"), anchor.k_max))
                  .otherwise(F.array().cast("array<bigint>"))).alias("k"))
    return ks.select(F.col("k").cast("int").alias("cutoff_index"), anchor.cutoff(F.col("k")).alias("cutoff"))


def _index_range(lo: Column, hi: Column, k_max: Column) -> Column:
    lo = F.greatest(lo, F.lit(0).cast("long"))
    hi = F.least(hi, k_max)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def _tag_with(role: str):
    def tag(k: Column) -> Column:
        return F.struct(k.alias("k"), F.lit(role).alias("role"))
    return tag


def assign_cutoffs(lines: DataFrame, anchor: GridAnchor, ts_col: str = "invoice_ts",
                   roles: tuple[str, ...] = (LOOKBACK,), lookback_days: int | None = None,
                   keep_role: bool = False) -> DataFrame:
    """Pair each line with every cutoff whose lookback (or horizon) holds it.

    Adds ``cutoff_index``, ``_u`` (microseconds from the grid origin to the
    line), ``event_timestamp`` (the cutoff) and, when ``keep_role``,
    ``role``. Aggregations should group by ``cutoff_index`` and stamp the
    cutoff afterwards: the per-row ``event_timestamp`` is then pruned by the
    optimizer. ``lookback_days`` widens or narrows the lookback without
    moving the grid (default: the grid's window ``W``).
    """
    w = anchor.windows
    day = MICROS_PER_DAY
    lookback = (lookback_days or w.window_days) * day
    lines = lines.withColumn("_u", anchor.offset(F.col(ts_col)))
    u = F.col("_u")
    ranges = {
        LOOKBACK: _index_range(floor_div(u - F.lit(w.window_days * day), w.step_days * day) + 1,
                               floor_div(u - F.lit(w.window_days * day) + F.lit(lookback), w.step_days * day),
                               anchor.k_max),
        HORIZON: _index_range(floor_div(u - F.lit((w.window_days + w.horizon_days) * day), w.step_days * day) + 1,
                              floor_div(u - F.lit(w.window_days * day), w.step_days * day),
                              anchor.k_max),
    }
    if len(roles) == 1 and not keep_role:
        exploded = lines.withColumn("_k", F.explode(ranges[roles[0]]))
    else:
        # Higher-order functions cannot hold the anchor's subqueries, so the
        # index ranges become plain columns before they are tagged.
        staged = lines.select("*", *[ranges[r].alias(f"_range_{r}") for r in roles])
        tagged = [F.transform(F.col(f"_range_{r}"), _tag_with(r)) for r in roles]
        exploded = (
            staged.withColumn("_kr", F.explode(F.concat(*tagged) if len(tagged) > 1 else tagged[0]))
            .drop(*[f"_range_{r}" for r in roles])
            .withColumn("_k", F.col("_kr.k"))
            .withColumn("role", F.col("_kr.role"))
            .drop("_kr")
        )
    return (
        exploded.withColumn("cutoff_index", F.col("_k").cast("int"))
        .withColumn("event_timestamp", anchor.cutoff(F.col("_k")))
        .drop("_k")
    )


def lines_at_cutoff(lines: DataFrame, cutoff: Column, window_days: int, ts_col: str = "invoice_ts",
                    horizon_days: int = 0) -> DataFrame:
    """Lines in ``[C - window, C + horizon)`` of one cutoff, stamped with ``event_timestamp = C``."""
    lo = add_micros(cutoff, -window_days * MICROS_PER_DAY)
    hi = add_micros(cutoff, horizon_days * MICROS_PER_DAY)
    return lines.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi)).withColumn("event_timestamp", cutoff)
