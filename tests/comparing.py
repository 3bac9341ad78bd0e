"""Helpers for running reference SQL queries and comparing tables regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from longshot.definitions import build_definition_query
from longshot.schemas import RAW_SCHEMAS


def run_sql(sql: str, source: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, source: str | Path) -> pa.Table:
    return run_sql(build_definition_query(name), source)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
        return sorted(rows, key=lambda row: list(map(_sort_key, row)))

    for left, right in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        if left != right and not all(map(_is_close, left, right)):
            differences = {
                name: pair
                for name, *pair in zip(columns, left, right, strict=True)
                if not _is_close(*pair)
            }
            raise AssertionError(f"Row {left} differs in {differences}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of plain tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: list(map(_sort_key, row)))
