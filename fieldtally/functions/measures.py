"""Null-safe aggregates and ratios that tolerate division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_true(condition: Column | str) -> Column:
    """Check whether the condition is true for any row in the group. Never returns null."""
    return is_true(F.bool_or(condition))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return total(F.when(condition, F.col(column)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return F.try_divide(numerator, denominator)
