"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.sources.tables import TABLE_SCHEMAS, table_path


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as tuples of Python values."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left_row, right_row)
        for left_row, right_row in zip(left, right)
        if not _rows_match(left_row, right_row)
    ]
    assert not mismatches and len(left) == len(
        right
    ), f"{len(left)} rows against {len(right)}: {mismatches[:2]}"


def assert_matches_sql(
    actual: pa.Table | DataFrame, data_dir: str | Path, sql: str
) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    result = _as_arrow(actual)
    assert _column_types(result) == _column_types(
        expected
    ), f"{_column_types(result)} against {_column_types(expected)}"
    assert_same_rows(collect_rows(result), collect_rows(expected))


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
