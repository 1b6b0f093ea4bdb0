"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "incidents",
    "incident_feed",
    "archive_incidents",
    "landing_lines",
    "incident_counts",
    "export_lines",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    def normalize_value(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_sorted_rows(df), sort_rows(expected.fetchall()))
