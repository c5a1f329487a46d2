"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airtime.sources.tables import SCHEMAS


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view per raw table in `source_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in (*SCHEMAS, "pages"):
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def query(source_dir: str, sql: str) -> list[dict]:
    """Run `sql` in DuckDB against the raw tables in `source_dir` and return the rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted scalars for one column, or sorted tuples for several (all by default)."""
    rows = records(df.select(*columns) if columns else df)
    tuples = sorted((tuple(row.values()) for row in rows), key=_sort_key)
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def count_rows_written(output_dir: str | Path, action: Callable[[], object]) -> int:
    """Run `action` and count the rows in the Parquet files it adds under `output_dir`."""
    existing_files = set(Path(output_dir).rglob("*.parquet"))
    action()
    new_files = set(Path(output_dir).rglob("*.parquet")) - existing_files
    return sum(pq.read_metadata(path).num_rows for path in new_files)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, tuple(map(_sort_key, value.values())))
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_values_equal, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
