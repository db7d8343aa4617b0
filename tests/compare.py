"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in a folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def _sort_key(row: tuple) -> list:
    return [
        (
            (
                value is not None,
                round(value, 7) if isinstance(value, float) else value or 0,
            )
            if not isinstance(value, str)
            else (True, value)
        )
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if left is not None and right is not None and float in (type(left), type(right)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
