"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
