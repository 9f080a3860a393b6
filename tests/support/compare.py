"""Compare results ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [column.to_pylist() for column in table.columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def read_table_rows(tables_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{tables_dir}/{name}.parquet"))


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual_rows = (
        collect_rows(actual) if isinstance(actual, (DataFrame, pa.Table)) else actual
    )
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(
    sql: str, tables_dir: str, **table_overrides: pa.Table
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            if table_path.stem in table_overrides:
                connection.register(table_path.stem, table_overrides[table_path.stem])
            else:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns, expected = run_sql(sql, tables_dir)
    assert table.column_names == columns
    assert_rows(table, expected)
