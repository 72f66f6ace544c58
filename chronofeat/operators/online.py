"""Keyed latest-values table: the batch and streaming form of an online feature store.

A merge keeps, per key, the row with the greatest ``(event_timestamp,
created_ts)``; a stored row is never replaced by an older one, and keys not
in the update keep their row. Because the rule only compares rows, merging
is associative: the table can be stored as a log of small versions and
resolved on read, and repeating a merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronofeat.operators.asof import latest_rows

SNAPSHOT_MARKER = "_SNAPSHOT"


def merge_latest(stored: DataFrame | None, updates: DataFrame, key: str = "customer_id",
                 timestamp: str = "event_timestamp", tie_breaker: str = "created_ts") -> DataFrame:
    """Stored rows merged with updates by key under the newest-wins rule."""
    rows = updates if stored is None else stored.unionByName(updates)
    return latest_rows(rows, [key], timestamp, tie_breaker)


class LatestValuesTable:
    """A latest-values table stored as numbered versions under ``path``.

    A merge writes only the update's newest row per key as version ``v=<n>``
    (so a micro-batch costs its own size, not the table's); ``current``
    resolves the newest row per key over the versions since the last
    compacted snapshot. ``compact`` writes the resolved table as a snapshot
    version that later reads start from. A version that already exists is
    skipped, so a replayed batch is applied once; a version without its
    ``_SUCCESS`` file is invisible and is written again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "customer_id",
                 timestamp: str = "event_timestamp", tie_breaker: str = "created_ts"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.timestamp, self.tie_breaker = key, timestamp, tie_breaker

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v:09d}"

    def versions(self) -> list[int]:
        """Committed version numbers in ascending order."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def _is_snapshot(self, v: int) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self._version_path(v), SNAPSHOT_MARKER))

    def _live(self) -> list[int]:
        vs = self.versions()
        start = 0
        for i, v in enumerate(vs):
            if self._is_snapshot(v):
                start = i
        return vs[start:]

    def current(self) -> DataFrame:
        """The table: newest row per key over the live versions."""
        live = self._live()
        if not live:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[self._version_path(v) for v in live])
        return latest_rows(rows, [self.key], self.timestamp, self.tie_breaker).select(*self.schema.fieldNames())

    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Merge ``updates`` as a new version (default: the next number) and return its number."""
        vs = self.versions()
        target = version if version is not None else (vs[-1] + 1 if vs else 1)
        if target in vs:
            return target
        newest = latest_rows(updates.select(*self.schema.fieldNames()), [self.key], self.timestamp, self.tie_breaker)
        newest.write.mode("overwrite").parquet(self._version_path(target))
        return target

    def compact(self, version: int | None = None) -> int:
        """Write the resolved table as a snapshot version; later reads start from it."""
        vs = self.versions()
        target = version if version is not None else ((vs[-1] + 1) if vs else 1)
        if target in vs:
            return target
        self.current().write.mode("overwrite").parquet(self._version_path(target))
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(self._version_path(target), SNAPSHOT_MARKER)).close()
        return target
