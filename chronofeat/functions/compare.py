"""Comparison of two computations of the same value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def values_differ(a: Column, b: Column, tolerance: float = TOLERANCE) -> Column:
    """True when exactly one value is null, or when they are apart by more than rounding; never null."""
    a, b = a.cast("double"), b.cast("double")
    apart = F.abs(a - b) > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))
