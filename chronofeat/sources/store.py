"""File-backed feature tables: snapshot tables partitioned by cutoff date, commit log, latest values.

Tables are Parquet folders under a root path (normally inside the shared
``spark.checkpoint.dir``). Snapshot tables are partitioned by
``snapshot_date`` so one cutoff can be read, or replaced with dynamic
partition overwrite, without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofeat.operators.views import FeatureView, with_declared_types

SNAPSHOT_DATE = "snapshot_date"


def write_partitioned(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write ``df`` partitioned by the calendar date of ``event_timestamp``.

    Rows are first rebalanced by date: adaptive execution splits a large
    date over as many tasks as its size asks for and merges small ones, so
    files have a good size whatever the number of customers. With
    ``dynamic`` only the dates present in ``df`` are replaced; otherwise the
    whole table is replaced.
    """
    out = df.withColumn(SNAPSHOT_DATE, F.to_date("event_timestamp"))
    (out.hint("rebalance", SNAPSHOT_DATE).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(SNAPSHOT_DATE)
        .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned snapshot table with its declared schema plus ``snapshot_date``."""
    full = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT_DATE, T.DateType())])
    return spark.read.schema(full).parquet(path)


def write_snapshot_table(df: DataFrame, view: FeatureView, path: str, dynamic: bool = False) -> None:
    """Store rows of a feature view with its declared types, partitioned by snapshot date."""
    write_partitioned(with_declared_types(df, view), path, dynamic=dynamic)


def read_snapshot_table(spark: SparkSession, view: FeatureView, path: str) -> DataFrame:
    """A stored feature view's rows (without the partition column).

    A row without a customer marks a date whose rows are all gone (see ``emptied_dates``).
    """
    rows = read_partitioned(spark, path, view.declared_schema())
    return rows.where(F.col(view.entity_key).isNotNull()).drop(SNAPSHOT_DATE)


def emptied_dates(spark: SparkSession, view: FeatureView, path: str, start: str, end: str) -> DataFrame:
    """One row without a customer for every stored date in ``[start, end]``.

    Written along with new rows it makes a dynamic overwrite replace each of
    these dates, also those that have no new rows.
    """
    stored = read_partitioned(spark, path, view.declared_schema()).where(
        F.col(SNAPSHOT_DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(SNAPSHOT_DATE).distinct()
    dates = [r[0].isoformat() for r in stored.collect()]  # one a cutoff
    schema = view.declared_schema()
    marked = spark.range(1).select(F.explode(F.array(*map(F.lit, dates)).cast("array<string>")).alias("date"))
    return marked.select(*[
        F.col("date").cast("timestamp_ntz").alias(f.name) if f.name == view.timestamp_field
        else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


COMMIT_SCHEMA = T.StructType([T.StructField("event_timestamp", T.TimestampNTZType())])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table, or no rows if its folder doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def committed_cutoffs(spark: SparkSession, log_path: str) -> DataFrame:
    """Cutoffs recorded as completely stored (empty before the first commit)."""
    return read_if_there(spark, log_path, COMMIT_SCHEMA).distinct()


def record_commit(spark: SparkSession, log_path: str, *cutoffs) -> None:
    """Append cutoffs to the commit log; the append is one atomic file commit."""
    spark.createDataFrame([(c,) for c in cutoffs], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def clear_commits(spark: SparkSession, log_path: str) -> None:
    """Replace the commit log by an empty one."""
    spark.createDataFrame([], COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(log_path)
