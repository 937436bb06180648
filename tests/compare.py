"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.schemas import SCHEMAS


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in _as_arrow(table).columns), strict=True)
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, counting duplicates, with a tolerance for floats only."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    expected_rows = [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
    assert sorted(to_tuples(actual), key=sort_key) == expected_rows


def assert_matches_sql(actual: DataFrame | pa.Table, input_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(input_dir, sql)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, to_tuples(expected_table))
    return actual_table.num_rows


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_table_scans(df: DataFrame, table: str) -> int:
    """Execute ``df`` and count the scans of ``table`` in its final physical plan."""
    df.toArrow()
    plan = (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
    return len(re.findall(rf"FileScan .*/{table}\.parquet", plan))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table
