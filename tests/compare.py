"""Helpers for comparing Spark results with DuckDB results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.queries.feeds import TABLES


def run_sql(sql: str, feed_dir: str) -> pa.Table:
    """Run DuckDB SQL against a directory of feed tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(feed_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    # Sort by non-float columns first so that floating-point error cannot change the row order.
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{sort_columns}: {actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(map(_normalize_value, table[name].to_pylist()) for name in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (1,)
    return (2, repr(value) if isinstance(value, list | dict) else value)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return actual == wanted


def list_data_files(directory: str) -> set[Path]:
    """List the data files under a directory. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))
