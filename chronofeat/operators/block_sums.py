"""Rolling aggregates from stored sums of blocks of days, kept up to date delivery by delivery.

Days count from the grid's origin, so every window of whole days before a grid cutoff is a range of days. The store
holds, per customer, sums over aligned blocks of 1, 2, 4, ... 64 days. A window of 90 days is put together from about
ten blocks, and a late line changes one block of each size.

Each delivery of lines adds its own sums in a partition of its own. Nothing that is stored is
read or rewritten, and a delivery that is applied again replaces itself.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.time import MICROS_PER_DAY, floor_div
from chronofeat.operators.cleaning import purchases
from chronofeat.operators.grid import GridAnchor, assign_cutoffs
from chronofeat.operators.rolling import SPANS

LEVELS = 7
SUMS = ("revenue", "priced_lines", "lines")
_STORED = "customer_id long, level int, block long, revenue double, priced_lines long, lines long, delivery string"


def days_to_blocks(start: int, end: int) -> Iterator[tuple[int, int]]:
    """The fewest aligned blocks that make up the days from ``start`` to ``end`` (exclusive): level and number."""
    while start < end:
        aligned = (start & -start).bit_length() - 1 if start else LEVELS - 1
        level = min(aligned, (end - start).bit_length() - 1, LEVELS - 1)
        yield level, start >> level
        start += 1 << level


def block_sums(cleaned: DataFrame, anchor: GridAnchor) -> DataFrame:
    """Revenue, lines with a revenue and all lines of purchases, per customer and block of days."""
    day = floor_div(anchor.offset(F.col("invoice_ts")), MICROS_PER_DAY)
    days = purchases(cleaned).groupBy("customer_id", day.alias("day")).agg(
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("priced_lines"), F.count(F.lit(1)).alias("lines"))
    levels = days.withColumn("level", F.explode(F.array(*map(F.lit, range(LEVELS)))))
    return levels.groupBy("customer_id", "level", F.expr("shiftright(day, level)").alias("block")).agg(*[F.sum(c).alias(c) for c in SUMS])


def apply_delivery(cleaned: DataFrame, anchor: GridAnchor, path: str, delivery: str) -> None:
    """Add a delivery's lines to the store at ``path``; a delivery of the same name is replaced."""
    (block_sums(cleaned, anchor).withColumn("delivery", F.lit(delivery)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored block sums, one row for each delivery that touched a block."""
    return spark.read.schema(_STORED).parquet(path)


def rolling_from_blocks(blocks: DataFrame, anchor: GridAnchor, n_cutoffs: int, spans=SPANS,
                        only: DataFrame | None = None) -> DataFrame:
    """Sum, mean and count of purchase revenue over each span, per customer and grid cutoff.

    ``only`` (customer_id, cutoff_index) restricts the rows; the blocks of other rows are then left out early.
    """
    w = anchor.windows
    parts = [(k, span, level, block) for k in range(n_cutoffs) for span in spans
             for level, block in days_to_blocks(w.window_days + k * w.step_days - span, w.window_days + k * w.step_days)]
    wanted = blocks.sparkSession.createDataFrame(parts, "cutoff_index int, span int, level int, block long")
    rows = blocks.join(wanted, ["level", "block"])
    if only is not None:
        rows = rows.join(only, ["customer_id", "cutoff_index"], "left_semi")

    def total(column: str, span: int):
        return F.sum(F.when(F.col("span") == span, F.col(column)))

    figures = []
    for span in spans:
        figures += [F.coalesce(total("revenue", span), F.lit(0.0)).alias(f"revenue_sum_{span}d"),
                    F.try_divide(total("revenue", span), total("priced_lines", span)).alias(f"revenue_mean_{span}d"),
                    F.coalesce(total("lines", span), F.lit(0)).alias(f"line_count_{span}d")]
    rows = rows.groupBy("customer_id", "cutoff_index").agg(*figures)
    return rows.select("customer_id", anchor.cutoff(F.col("cutoff_index")).alias("event_timestamp"), *rows.columns[2:])


def touched_rows(cleaned: DataFrame, anchor: GridAnchor, lookback_days: int = max(SPANS)) -> DataFrame:
    """Customers and grid cutoffs whose lookback holds a purchase of these lines."""
    return assign_cutoffs(purchases(cleaned).select("customer_id", "invoice_ts"), anchor, lookback_days=lookback_days).select(
        "customer_id", "cutoff_index").distinct()
