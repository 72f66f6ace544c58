"""Intermediate tables of the text operators, written once to the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.session import new_run_dir

# Folders written on the way to a table that will replace them (see ``settled``).
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def _folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of a folder, and its path there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from the files.

    The plan above runs once, and a lost executor costs the rereading of files only.
    """
    path = new_run_dir(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``build`` returns, and remove the tables that were written on the way to it."""
    outer = _passing.set([])
    try:
        out = written(build(), name)
        passing = _passing.get()
    finally:
        _passing.reset(outer)
    *passed, last = passing
    for path in passed:
        files, folder = _folder(out.sparkSession, path)
        files.delete(folder, True)
    if (waiting := _passing.get()) is not None:
        waiting.append(last)
    return out


# Tables of up to so many rows and bytes of files are sent to every executor; larger ones are shuffled.
MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES = 1_000_000, 32 << 20


def small(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it is small enough; so texts it is joined with can stay put."""
    size = 0
    for file in table.inputFiles()[:1]:
        files, path = _folder(table.sparkSession, file)
        size = files.getContentSummary(path.getParent()).getLength()
    return F.broadcast(table) if size <= MAX_BROADCAST_BYTES and table.count() <= MAX_BROADCAST_ROWS else table


def sendable(ids: DataFrame, name: str = "ids") -> DataFrame:
    """A narrow table, written, and marked for broadcast if it is small enough."""
    return small(written(ids, name))


def without(docs: DataFrame, find: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among those that ``find`` returns; rows without an id stay."""
    return docs.join(small(settled(lambda: find().select("doc_id").distinct(), "ids")), "doc_id", "left_anti").select(
        [F.col(f"`{c}`") for c in docs.columns])
