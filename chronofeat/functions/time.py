"""Time arithmetic on ``timestamp_ntz`` columns.

Durations are whole elapsed 24-hour periods (``elapsed_days``) or exact
microseconds (``elapsed_micros``); calendar midnights are never counted.
Sessions are best run in UTC. Elsewhere ``micros_between`` stays exact, while the other two
read a wall-clock time that clocks skip as an hour later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``'2022-07-01 12:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward zero (23 hours is 0)."""
    return F.timestamp_diff("DAY", start, end)


def elapsed_micros(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``, cheaper per row than ``elapsed_micros`` in a UTC session.

    A UTC session subtracts epoch microseconds. In other time zones those jump where clocks
    change, so the difference is taken as an interval. The optimizer keeps one of the two.
    """
    epoch = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    interval = ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")
    return F.when(F.current_timezone() == "UTC", epoch).otherwise(interval)


def add_micros(ts: Column, micros) -> Column:
    """``ts`` moved by a number of microseconds (a column or an int)."""
    if not isinstance(micros, Column):
        micros = F.lit(int(micros))
    return F.timestamp_add("MICROSECOND", micros, ts)


def add_days(ts: Column, days: int) -> Column:
    """``ts`` moved by whole 24-hour days."""
    return add_micros(ts, int(days) * MICROS_PER_DAY)


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, for a positive ``divisor``."""
    d = F.lit(int(divisor))
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")


def fractional_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in fractional days."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def sort_bucket(ts: Column) -> Column:
    """Hour bucket of ``ts``: the unit within which ordered windows sort.

    Windows that need time order (order gaps, the as-of join, running
    totals) sort one (key, hour) in a task and carry the previous bucket's
    last value across buckets, so a key's rows are never sorted in one task
    and the carrying window holds at most 24 rows per day.
    """
    return F.date_trunc("hour", ts)
