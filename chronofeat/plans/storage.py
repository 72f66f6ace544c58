"""Storage jobs: write, partially refresh and resume the feature tables; refresh the latest-values table.

Each job writes under a store folder; when none is given a fresh folder is
taken under the session's shared storage root. The two feature tables are
``customer_rfm_features`` and ``customer_behavior_features``, partitioned
by snapshot date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.config import DEFAULT_WINDOWS, Windows
from chronofeat.functions.time import MICROS_PER_DAY, add_micros, ts_literal
from chronofeat.operators import block_sums, drift, features, grid
from chronofeat.operators.online import LatestValuesTable
from chronofeat.operators.views import BEHAVIOR_VIEW, RFM_VIEW
from chronofeat.plans.activity import ROLLING_AGGREGATES_SQL
from chronofeat.plans.common import BASE_CTES, cleaned_lines
from chronofeat.session import materialize, new_run_dir
from chronofeat.sources import store
from chronofeat.sources.tables import LOYALTY_SNAPSHOTS, read_named

RFM_TABLE = RFM_VIEW.name
BEHAVIOR_TABLE = BEHAVIOR_VIEW.name
FEATURE_COLUMNS = ["customer_id", "event_timestamp", *RFM_VIEW.feature_names, *BEHAVIOR_VIEW.feature_names]


def table_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {RFM_TABLE: f"{root}/{RFM_TABLE}", BEHAVIOR_TABLE: f"{root}/{BEHAVIOR_TABLE}",
            "commits": f"{root}/_commits"}


def write_feature_tables(rfm: DataFrame, behavior: DataFrame, root: str, dynamic: bool = False) -> None:
    """Store RFM rows and behaviour rows (customers with orders) as the two feature tables."""
    paths = table_paths(root)
    store.write_snapshot_table(rfm, RFM_VIEW, paths[RFM_TABLE], dynamic=dynamic)
    store.write_snapshot_table(behavior, BEHAVIOR_VIEW, paths[BEHAVIOR_TABLE], dynamic=dynamic)


def read_feature_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    paths = table_paths(root)
    return (store.read_snapshot_table(spark, RFM_VIEW, paths[RFM_TABLE]),
            store.read_snapshot_table(spark, BEHAVIOR_VIEW, paths[BEHAVIOR_TABLE]))


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """Both stored tables as one row per customer and cutoff (behaviour null without orders)."""
    rfm, behavior = read_feature_tables(spark, root)
    return features.combine_features(rfm, behavior).select(*FEATURE_COLUMNS)


def backfill(cleaned: DataFrame, root: str, windows: Windows = DEFAULT_WINDOWS, origin: str | None = None) -> None:
    """Compute both feature tables at every grid cutoff and replace the stored tables completely.

    Both tables come from one computation, written once. The commit log is
    cleared first and lists all cutoffs at the end, so a backfill that stops
    half-way leaves no cutoff that counts as stored. ``origin`` fixes the
    grid; without it the grid starts at the log's first line.
    """
    spark, commits = cleaned.sparkSession, table_paths(root)["commits"]
    store.clear_commits(spark, commits)
    anchor = grid.grid_anchor(cleaned, windows, origin=origin)
    both = materialize(features.snapshot_features(features.windowed_lines(cleaned, windows, anchor),
                                                  features.customer_first_purchase(cleaned)))
    write_feature_tables(*split_features(both), root)
    cutoffs = [r["cutoff"] for r in grid.rolling_cutoffs(cleaned, windows, anchor=anchor).collect()]
    if cutoffs:
        store.record_commit(spark, commits, *cutoffs)


def split_features(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """RFM rows (customers with a purchase) and behaviour rows (customers with an order)."""
    return (both.where(F.col("recency_days").isNotNull()).select("customer_id", "event_timestamp", *RFM_VIEW.feature_names),
            both.where(F.col("avg_order_value").isNotNull()).select(
                "customer_id", "event_timestamp", *BEHAVIOR_VIEW.feature_names))


def feature_backfill(spark: SparkSession, data_dir: str, root: str | None = None,
                     windows: Windows = DEFAULT_WINDOWS, origin: str | None = None) -> DataFrame:
    """Write the RFM and behaviour tables for every grid cutoff and return the stored rows."""
    root = root or new_run_dir(spark, "feature-store")
    backfill(cleaned_lines(spark, data_dir), root, windows, origin)
    return read_features(spark, root)


def sink_partitioned(spark: SparkSession, data_dir: str, path: str | None = None,
                     windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Store the RFM table partitioned by snapshot date, replacing earlier content, and read it back."""
    path = path or f"{new_run_dir(spark, 'rfm-partitioned')}/{RFM_TABLE}"
    rfm = features.rfm_features(cleaned_lines(spark, data_dir), windows)
    store.write_snapshot_table(rfm, RFM_VIEW, path)
    return store.read_partitioned(spark, path, RFM_VIEW.declared_schema())


def features_between(lines: DataFrame, anchor: grid.GridAnchor, lo: Column, hi: Column) -> tuple[DataFrame, DataFrame]:
    """RFM and behaviour rows of the grid cutoffs in ``[lo, hi)``, from one pass over the lines that can reach them."""
    reach = lines.where((F.col("invoice_ts") >= add_micros(lo, -anchor.windows.window_days * MICROS_PER_DAY))
                        & (F.col("invoice_ts") < hi))
    in_range = (F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi)
    wl = features.Windowed(grid.assign_cutoffs(reach.select(*features.LINE_COLUMNS), anchor).where(in_range),
                           anchor.cutoff)
    return split_features(materialize(features.snapshot_features(wl, features.customer_first_purchase(lines))))


def refresh_range(cleaned: DataFrame, root: str, start: str, end: str, windows: Windows = DEFAULT_WINDOWS,
                  origin: str | None = None, last_cutoff: datetime | None = None, customers: DataFrame | None = None) -> None:
    """Recompute the stored snapshots of the grid cutoffs dated within ``[start, end]`` only.

    The grid still spans the whole log. Only lines that can reach those
    cutoffs are read (a filter pushed to the scan), and dynamic partition
    overwrite replaces just those dates, with nothing where no rows are left;
    running it again changes nothing. ``last_cutoff`` extends the grid to a
    cutoff whose label horizon isn't over yet. With ``customers`` (customer_id)
    only their rows are computed anew; the stored rows of all others are kept.
    """
    anchor = grid.grid_anchor(cleaned, windows, origin=origin)
    if last_cutoff is not None:
        anchor = anchor.until(last_cutoff)
    lo = ts_literal(f"{start} 00:00:00")
    hi = add_micros(ts_literal(f"{end} 00:00:00"), MICROS_PER_DAY)
    paths, spark = table_paths(root), cleaned.sparkSession
    lines = cleaned if customers is None else cleaned.join(customers, "customer_id", "left_semi")
    in_range = (F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi)
    rfm, behavior = features_between(lines, anchor, lo, hi)
    if customers is not None:
        # Written aside first, as a table can't be read while its dates are replaced.
        kept = [materialize(rows.where(in_range).join(customers, "customer_id", "left_anti")) for rows in read_feature_tables(spark, root)]
        rfm, behavior = rfm.unionByName(kept[0]), behavior.unionByName(kept[1])
    write_feature_tables(rfm.unionByName(store.emptied_dates(spark, RFM_VIEW, paths[RFM_TABLE], start, end)),
                         behavior.unionByName(store.emptied_dates(spark, BEHAVIOR_VIEW, paths[BEHAVIOR_TABLE], start, end)),
                         root, dynamic=True)


def materialize_range(spark: SparkSession, data_dir: str, start: str = "2022-01-01", end: str = "2022-06-30",
                      root: str | None = None, windows: Windows = DEFAULT_WINDOWS, origin: str | None = None) -> DataFrame:
    """Refresh the stored cutoffs dated in ``[start, end]`` and return the stored rows of that range.

    Without a store, a fresh one is first filled by a full backfill, so the
    refresh runs against stored cutoffs outside the range as well.
    """
    cleaned = cleaned_lines(spark, data_dir)
    if root is None:
        root = new_run_dir(spark, "feature-store")
        backfill(cleaned, root, windows, origin)
    refresh_range(cleaned, root, start, end, windows, origin)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    out = read_features(spark, root)
    return out.where((F.to_date("event_timestamp") >= lo) & (F.to_date("event_timestamp") <= hi))


def store_cutoffs(cleaned: DataFrame, root: str, cutoffs: list, windows: Windows = DEFAULT_WINDOWS,
                  first_purchase: DataFrame | None = None) -> int:
    """Store the feature rows of each given cutoff and record it in the commit log, one at a time.

    Rows are written with dynamic partition overwrite before the commit is
    recorded, so a cutoff cut off half-way is rewritten on the next run,
    never duplicated.
    """
    spark = cleaned.sparkSession
    paths = table_paths(root)
    first = first_purchase if first_purchase is not None else materialize(features.customer_first_purchase(cleaned))
    first = first.hint("merge")  # a broadcast would pass all customers through the driver again for each cutoff
    for cutoff in cutoffs:
        c = ts_literal(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f"))
        wl = features.windowed_lines_at(cleaned, c, windows.window_days)
        write_feature_tables(*split_features(materialize(features.snapshot_features(wl, first))), root, dynamic=True)
        store.record_commit(spark, paths["commits"], cutoff)
    return len(cutoffs)


def store_neighbouring_cutoffs(cleaned: DataFrame, root: str, cutoffs: list[datetime], origin: datetime,
                               windows: Windows = DEFAULT_WINDOWS) -> None:
    """Store the feature rows of grid cutoffs that follow each other, computed together, and record them in the commit log.

    The cutoffs are recorded after their rows are written, so all are written again after a stop in between.
    """
    anchor = grid.GridAnchor(ts_literal(origin.isoformat(sep=" ")), F.lit(0), windows).until(max(cutoffs))
    lo, last = (ts_literal(c.isoformat(sep=" ")) for c in (min(cutoffs), max(cutoffs)))
    write_feature_tables(*features_between(cleaned, anchor, lo, add_micros(last, 1)), root, dynamic=True)
    store.record_commit(cleaned.sparkSession, table_paths(root)["commits"], *cutoffs)


def extend_snapshots(cleaned: DataFrame, root: str, windows: Windows = DEFAULT_WINDOWS,
                     max_cutoffs: int | None = None, origin: str | None = None) -> int:
    """Store grid cutoffs one at a time until all are stored; return how many were stored now.

    A cutoff counts as stored once it is in the commit log. ``max_cutoffs``
    stops early, as an interrupted run would.
    """
    spark = cleaned.sparkSession
    done = {r[0] for r in store.committed_cutoffs(spark, table_paths(root)["commits"]).collect()}
    todo = [r["cutoff"] for r in grid.rolling_cutoffs(cleaned, windows, anchor=grid.grid_anchor(cleaned, windows, origin=origin)).orderBy("cutoff").collect()
            if r["cutoff"] not in done]
    if max_cutoffs is not None:
        todo = todo[:max_cutoffs]
    return store_cutoffs(cleaned, root, todo, windows) if todo else 0


def read_committed_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows of committed cutoffs only; half-written cutoffs stay invisible."""
    commits = store.committed_cutoffs(spark, table_paths(root)["commits"])
    return read_features(spark, root).join(commits, "event_timestamp", "left_semi").select(*FEATURE_COLUMNS)


def incremental_backfill(spark: SparkSession, data_dir: str, root: str | None = None,
                         windows: Windows = DEFAULT_WINDOWS, cutoffs_per_run: int | None = None,
                         origin: str | None = None) -> DataFrame:
    """Extend the stored snapshots cutoff by cutoff until every grid cutoff is stored.

    ``cutoffs_per_run`` limits each run, as if the job were stopped and
    started again; runs repeat until nothing is left.
    """
    root = root or new_run_dir(spark, "feature-store")
    cleaned = cleaned_lines(spark, data_dir)
    while extend_snapshots(cleaned, root, windows, max_cutoffs=cutoffs_per_run, origin=origin):
        if cutoffs_per_run is None:
            break
    return read_committed_features(spark, root)


def refresh_value_sketches(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Add the value sketches of stored cutoffs that the table at ``path`` lacks, and return the table.

    Only the partitions of those cutoffs' dates are read.
    """
    known = store.read_if_there(spark, path, drift.SKETCHES)
    dates = [r[0] for r in known.select(F.to_date("event_timestamp")).distinct().collect()]  # one a cutoff
    rows = [store.read_partitioned(spark, table_paths(root)[view.name], view.declared_schema()) for view in (RFM_VIEW, BEHAVIOR_VIEW)]
    new = rows[0].unionByName(rows[1], allowMissingColumns=True).where(
        ~F.col(store.SNAPSHOT_DATE).isin(dates) & F.col("customer_id").isNotNull())
    drift.value_sketches(new).write.mode("append").parquet(path)
    return spark.read.schema(drift.SKETCHES).parquet(path)


def refresh_rolling_aggregates(spark: SparkSession, data_dir: str, since: str = "2022-10-01 00:00:00", path: str | None = None,
                               windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Add the lines received from ``since`` on to stored block sums, and return the rolling aggregates that they touch.

    Without a store, a fresh one is first filled with the lines received before.
    """
    cleaned, received = cleaned_lines(spark, data_dir), F.col("received_ts") < ts_literal(since)
    anchor = grid.grid_anchor(cleaned, windows)
    if path is None:
        path = new_run_dir(spark, "block-sums")
        block_sums.apply_delivery(cleaned.where(received), anchor, path, "before")
    delivery = cleaned.where(~received)
    block_sums.apply_delivery(delivery, anchor, path, f"since {since}".replace(":", "-"))
    touched = materialize(block_sums.touched_rows(delivery, anchor))
    n_cutoffs = grid.rolling_cutoffs(cleaned, windows, anchor=anchor).count()
    return block_sums.rolling_from_blocks(block_sums.read_blocks(spark, path), anchor, n_cutoffs, only=touched)


REFRESH_ROLLING_AGGREGATES_SQL = f"""
WITH {BASE_CTES}
SELECT r.* FROM ({ROLLING_AGGREGATES_SQL}) r SEMI JOIN (
  SELECT customer_id, cutoff FROM lookback WHERE NOT is_cancellation AND received_ts >= TIMESTAMP '2022-10-01') d
ON r.customer_id = d.customer_id AND r.event_timestamp = d.cutoff
"""


def refresh_online_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge each customer's newest loyalty row into the keyed latest-values table and return it."""
    table = LatestValuesTable(spark, path or new_run_dir(spark, "online-loyalty"), LOYALTY_SNAPSHOTS)
    table.merge(read_named(spark, data_dir, "loyalty_snapshots"))
    return table.current()


REFRESH_ONLINE_TABLE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, created_ts DESC) AS rn
  FROM loyalty_snapshots) WHERE rn = 1
"""
