"""Helpers for comparing Spark results with their DuckDB reference queries."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.queries import sql


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def expected_table(name: str, folder: Path | str) -> pa.Table:
    return run_sql(sql.statement(name), folder)


def _normalise_value(value):
    """Convert structs and lists to tuples, and strip the UTC time zone from timestamps."""
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float) and math.isnan(value):
        return 2, None
    return int(value is not None), value


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as plain tuples in ascending order, nulls first and NaN last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(map(_normalise_value, table.to_pylist()), key=_sort_key)


def _approx_equal(left, right) -> bool:
    """Compare values with a tolerance for floats, whose last digits depend on summation order."""
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _approx_equal(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalise_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalise_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalise_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and the rows match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema = _normalise_type(pa.struct(table.schema))
    expected_schema = _normalise_type(pa.struct(expected.schema))
    assert (
        actual_schema == expected_schema
    ), f"\n   found {actual_schema}\nexpected {expected_schema}"
    assert_same_rows(table, expected)


def assert_matches_sql(
    actual: DataFrame | pa.Table, name: str, folder: Path | str
) -> None:
    assert_same_table(actual, expected_table(name, folder))
