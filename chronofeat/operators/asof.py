"""Point-in-time (as-of) join of feature views onto an entity spine.

For each spine row the match of a view is the view row with the same entity
key and the greatest timestamp not after (``strict``: before) the spine's
timestamp; rows at the same timestamp are ordered by an optional tie-break
column (greatest wins). Features are copied from the match as one struct,
so a null feature is never filled from an older row. Spine rows are kept
one for one, duplicates included; null keys or timestamps never match.

Spark has no as-of join operator and a range join is a nested loop, so the
join is a union of spine and view rows followed by windows, in two levels
that keep every window bounded even for a key holding a large share of rows:

1. Within ``(key, hour)`` the last view struct at or before each spine row
   is taken with ``last(..., ignorenulls)`` over a running window.
2. Each view is summarised to its newest row per ``(key, hour)``; a running
   window over these summaries (at most one row per hour per key) carries
   the newest earlier hour into spine rows without a same-hour match.

All views go through the same union and windows, so adding a view adds
columns, not shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.time import MICROS_PER_DAY, add_micros, sort_bucket


@dataclass(frozen=True)
class AsOfView:
    """A feature table joined as of time: entity keys, timestamp, features and optional tie-break."""

    df: DataFrame
    keys: tuple[str, ...]
    timestamp: str
    features: tuple[str, ...]
    tie_breaker: str | None = None
    ttl_days: float = 0
    name: str = "view"
    feature_names: tuple[str, ...] = field(default=())

    def output_names(self) -> tuple[str, ...]:
        return self.feature_names or self.features


def _check(spine: DataFrame, spine_keys, spine_ts: str, views: list[AsOfView], feature_ts: str | None):
    names = set(spine.columns)
    for c in (*spine_keys, spine_ts):
        if c not in names:
            raise ValueError(f"spine has no column {c!r}")
    seen: set[str] = set(names)
    if feature_ts:
        if feature_ts in seen:
            raise ValueError(f"feature timestamp name {feature_ts!r} collides with a spine column")
        seen.add(feature_ts)
    for v in views:
        cols = set(v.df.columns)
        missing = [c for c in (*v.keys, v.timestamp, *v.features, *([v.tie_breaker] if v.tie_breaker else [])) if c not in cols]
        if missing:
            raise ValueError(f"view {v.name!r} has no column(s) {missing}")
        if len(v.keys) != len(spine_keys):
            raise ValueError(f"view {v.name!r} has {len(v.keys)} keys, the spine {len(spine_keys)}")
        for out in v.output_names():
            if out in seen:
                raise ValueError(f"feature name {out!r} of view {v.name!r} collides with another column")
            seen.add(out)


def _any_null(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def asof_join_views(spine: DataFrame, spine_keys: list[str] | tuple[str, ...], spine_ts: str, views: list[AsOfView],
                    strict: bool = False, feature_ts: str | None = None) -> DataFrame:
    """Attach every view's features to each spine row as of the spine's timestamp.

    ``feature_ts`` names an output column holding the matched timestamp of the
    first view. Raises before any job runs if a column is missing or a
    feature name collides.
    """
    spine_keys = list(spine_keys)
    _check(spine, spine_keys, spine_ts, views, feature_ts)
    nk = len(spine_keys)
    kcols = [f"_k{i}" for i in range(nk)]
    spine_cols = spine.columns
    # Spine side first (0) on strict ties so it cannot see same-time rows; last (1) otherwise.
    spine_side = 0 if strict else 1
    view_side = 1 - spine_side

    tagged = spine.select(
        *[F.col(c) for c in spine_cols],
        *[F.col(k).alias(kc) for k, kc in zip(spine_keys, kcols)],
        F.col(spine_ts).alias("_ts"),
        F.lit(spine_side).alias("_side"),
        F.lit(None).cast("timestamp_ntz").alias("_tie"),
    )
    parts = [tagged]
    structs = []
    for i, v in enumerate(views):
        m = F.struct(F.col(v.timestamp).alias("ts"), *[F.col(f).alias(o) for f, o in zip(v.features, v.output_names())])
        rows = v.df.where(~_any_null([F.col(k) for k in v.keys] + [F.col(v.timestamp)])).select(
            *[F.col(k).alias(kc) for k, kc in zip(v.keys, kcols)],
            F.col(v.timestamp).alias("_ts"),
            F.lit(view_side).alias("_side"),
            (F.col(v.tie_breaker).cast("timestamp_ntz") if v.tie_breaker else F.lit(None).cast("timestamp_ntz")).alias("_tie"),
            m.alias(f"_m{i}"),
        )
        parts.append(rows)
        structs.append(f"_m{i}")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    union = union.withColumn("_b", sort_bucket(F.col("_ts")))

    # Level 1: same key and hour.
    running = (Window.partitionBy(*kcols, "_b").orderBy("_ts", "_side", F.col("_tie").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level1 = union.select(
        "*", *[F.last(s, ignorenulls=True).over(running).alias(f"_same{s}") for s in structs]
    ).where(F.col("_side") == spine_side).drop(*structs, "_side", "_tie")

    # Level 2: newest row per key and earlier hour.
    view_rows = union.where(F.col("_side") == view_side)
    newest = view_rows.groupBy(*kcols, "_b").agg(
        *[F.max_by(F.col(s), F.when(F.col(s).isNotNull(), F.struct("_ts", "_tie"))).alias(s)
          for s in structs]
    ).withColumn("_req", F.lit(1))
    requests = union.where(F.col("_side") == spine_side).select(*kcols, "_b").distinct().withColumn("_req", F.lit(0))
    summaries = newest.unionByName(requests, allowMissingColumns=True)
    earlier = Window.partitionBy(*kcols).orderBy("_b", "_req").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = summaries.select(
        *kcols, "_b", "_req", *[F.last(s, ignorenulls=True).over(earlier).alias(f"_prev{s}") for s in structs]
    ).where(F.col("_req") == 0).drop("_req")

    joined = level1.join(carried, [*kcols, "_b"], "left")
    out_cols = [F.col(c) for c in spine_cols]
    valid_spine = ~_any_null([F.col(k) for k in kcols] + [F.col("_ts")])
    for i, (v, s) in enumerate(zip(views, structs)):
        match = F.coalesce(F.col(f"_same{s}"), F.col(f"_prev{s}"))
        ok = valid_spine & match.isNotNull()
        if v.ttl_days:
            ok = ok & (match["ts"] >= add_micros(F.col("_ts"), -int(v.ttl_days * MICROS_PER_DAY)))
        matched = F.when(ok, match)
        if feature_ts and i == 0:
            out_cols.append(matched["ts"].alias(feature_ts))
        out_cols.extend(matched[o].alias(o) for o in v.output_names())
    return joined.select(*out_cols)


def asof_join(spine: DataFrame, view: DataFrame, keys: list[str], spine_ts: str, view_ts: str, features: list[str],
              tie_breaker: str | None = None, strict: bool = False, ttl_days: float = 0,
              feature_ts: str | None = "feature_ts") -> DataFrame:
    """As-of join of one view; see ``asof_join_views``. ``ttl_days`` of 0 means no age limit."""
    v = AsOfView(view, tuple(keys), view_ts, tuple(features), tie_breaker, ttl_days)
    return asof_join_views(spine, keys, spine_ts, [v], strict=strict, feature_ts=feature_ts)


def latest_rows(view: DataFrame, keys: list[str], timestamp: str, tie_breaker: str | None = None,
                as_of: Column | None = None) -> DataFrame:
    """The newest row of every key (greatest timestamp, then tie-break), optionally as of a time.

    One aggregation with ``max_by``: each task keeps one candidate per key
    before the shuffle, so a busy key costs one row per task.
    """
    rows = view if as_of is None else view.where(F.col(timestamp) <= as_of)
    order = F.struct(F.col(timestamp), F.col(tie_breaker)) if tie_breaker else F.struct(F.col(timestamp))
    cols = [c for c in view.columns]
    return rows.where(F.col(timestamp).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    ).select("_row.*")
