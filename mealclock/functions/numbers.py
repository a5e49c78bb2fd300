"""Numeric helpers that represent missing values as NULL rather than NaN or infinity."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or NULL if it is infinite or NaN (which Spark orders above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or NULL if it is undefined or not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if no column is NULL. Unlike ``dropna``, supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return the SQL expression for a constant array of doubles."""
    return f"array({', '.join(map(double_sql, values))})"


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles with a single JVM call rather than one per value."""
    return F.expr(double_array_sql(values))
