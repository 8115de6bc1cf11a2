"""Assertion helpers that compare a DataFrame with expected rows or a DuckDB query result."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `input_dir`."""
    connection = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as `sql` run against the tables in `input_dir`."""
    with connect(input_dir) as connection:
        sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in sql_schema
        ]
        assert_rows(df, connection.sql(sql).fetchall())


def _values_match(found: object, sought: object) -> bool:
    if isinstance(found, float) and isinstance(sought, (int, float)):
        return math.isclose(found, sought, rel_tol=1e-9, abs_tol=1e-8)
    return found == sought


def _sort_key(row: Sequence) -> tuple:
    def normalize_value(value: object) -> tuple:
        if isinstance(value, (int, float)):
            return (True, float(f"{value:.7g}") if value % 1 else value)
        return (value is not None, value)

    return tuple(map(normalize_value, row))
