"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from trailvec.operators import skew
from trailvec.sources.tables import SCHEMAS

START = datetime(2024, 2, 27, tzinfo=UTC)


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def pretending_to_be_large(spark):
    """Force large-table code paths: no auto-broadcast, hot-key handling, multiple partitions."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "3"),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr(skew, "SAMPLE_SHARE", 1.0)
        patch.setattr(skew, "HOT_ROWS", 3)
        patch.setattr(skew, "MAX_HOT_KEYS", 20)
        yield


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_rows = _sorted_rows(table)
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, actual.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        value = round(value, 6)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
