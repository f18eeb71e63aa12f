"""Order-insensitive comparison of Spark results with expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rentmill.sources.inputs import SCHEMAS

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected_schema = {row[0]: row[1] for row in query(data_dir, f"DESCRIBE {sql}")}
    assert {
        name: DUCKDB_TYPES[dtype] for name, dtype in result_df.dtypes
    } == expected_schema
    columns = ", ".join(f'"{name}"' for name in result_df.columns)
    assert_same_rows(result_df, query(data_dir, f"SELECT {columns} FROM ({sql})"))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match as multisets. Floats and decimals may differ by ``tolerance``."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return f"{value.timestamp():.6f}"
    return float(value) if isinstance(value, Decimal) else value


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
