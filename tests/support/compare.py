"""Assertions for comparing DataFrames with expected rows and DuckDB query results."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, in order if it has a final ORDER BY."""
    columns, rows = run_sql(sql, data_dir)
    assert (
        actual_df.columns == columns
    ), f"columns {actual_df.columns} instead of {columns}"
    assert_rows(
        actual_df, rows, ordered=bool(re.search(r"^ORDER BY", sql, re.MULTILINE))
    )


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts, within floating-point tolerance."""
    actual_rows = [_normalize_value(row) for row in actual_df.collect()]
    expected_rows = [_normalize_value(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for i, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_equal(
            actual_row, expected_row
        ), f"row {i} is {actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (tuple, list))
        else value
    )


def _sort_key(row: tuple):
    """Sort by non-float values first, so that floating-point rounding cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
