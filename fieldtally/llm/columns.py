"""Helpers for building column expressions and avoiding column name collisions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text_col: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text_col, F.lit(""))


def utf8_bytes(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def long_array(values: Iterable[int]) -> Column:
    """Build a large constant ``array<long>`` from one literal, avoiding a JVM call per element."""
    return F.regexp_extract_all(F.lit(str(list(values))), F.lit(r"-?\d+"), 0).cast(
        "array<long>"
    )
