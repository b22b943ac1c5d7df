"""Helpers to compare Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from costloom import crosscheck

# Doubles rounded to six decimal places can round up or down on a tie.
COLUMN_TOLERANCES = {"avg_cost_per_query": 1.001e-6}

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_reference_sql(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the cross-check CTEs and return its rows."""
    return connect_duckdb(source).sql(crosscheck.with_ctes(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return list(zip(*columns, strict=True))


def assert_matches_sql(
    result: DataFrame, source: str, sql: str, *, may_be_empty: bool = False
) -> None:
    expected = connect_duckdb(source).sql(sql)
    rows = expected.fetchall()
    assert rows or may_be_empty, "the input gives this query nothing to do"
    types = (
        SPARK_TYPES.get(dtype, dtype.lower()) for dtype in map(str, expected.types)
    )
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(result, rows)


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, allowing a tolerance only for doubles."""
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    is_double = [dtype == "double" for _, dtype in result.dtypes]

    def sort_key(row: Sequence) -> list:
        doubles_last = sorted(
            zip(is_double, row, strict=True), key=lambda pair: pair[0]
        )
        return [(value is not None, _to_sortable(value)) for _, value in doubles_last]

    actual_rows = sorted(collect_rows(result), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    tolerances = [COLUMN_TOLERANCES.get(name, 1e-9) for name in result.columns]
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_match, got, want, tolerances)), f"{got} is not {want}"


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, dict | list) else value


def _values_match(got: object, want: object, tolerance: float) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=tolerance)
    return got == want
