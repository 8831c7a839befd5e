"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pytest

from spanloom.catalog import QUERIES
from spanloom.equivalent_sql import equivalent_sql
from spanloom.sources import schemas
from spanloom.sources.logs import table_path
from tests.support.answers import QueryResult

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in schemas.TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def _non_float_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = sorted(map(tuple, actual), key=_non_float_sort_key)
    expected = sorted(map(tuple, expected), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result: QueryResult) -> None:
    """Assert that the schema and rows match the equivalent SQL run in DuckDB on the same data."""
    with connect_duckdb(result.data_dir) as connection:
        expected = connection.sql(equivalent_sql(QUERIES[result.query]))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result.rows, expected.fetchall())
