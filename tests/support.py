"""Helpers for comparing Spark and DuckDB results, creating sessions and inspecting files."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.tables import TABLE_SCHEMAS
from trendlens.sql_definitions import prepend_common_ctes


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB with the SQL definitions' common CTEs available and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_common_ctes(sql)).fetchall()


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a separate session so that config overrides do not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def plain(value):
    """Normalize a Spark or DuckDB value: collections become tuples and datetimes epoch seconds."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(item) for item in value)
    return value.timestamp() if isinstance(value, datetime) else value


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting columns or SQL expressions."""
    return _sort_rows(frame.selectExpr(*columns or ["*"]).collect())


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted((plain(row) for row in rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple):
        return (False, tuple(_sort_key(item) for item in value))
    return (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-15)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same columns and rows as running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())
