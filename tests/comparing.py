"""Helpers for comparing Spark results with reference SQL queries."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(folder: Path | str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in a folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.execute(sql)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may have rounding errors."""

    def sort_key(row: tuple) -> list:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that the DataFrame matches the query's schema and rows, and return the row count."""
    result = run_sql(folder, sql)
    assert _normalize_schema(df.dtypes) == _normalize_schema(result.description)
    expected = result.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def _normalize_schema(description: Iterable[tuple]) -> list[tuple[str, str]]:
    """Return (column name, Spark type name) pairs, keeping only the scale of decimal types."""
    fields = [
        (name, re.sub(r"\(\d+,", "(", str(dtype).lower()))
        for name, dtype, *_ in description
    ]
    return [(name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in fields]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
