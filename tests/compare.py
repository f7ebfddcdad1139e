"""Helpers for comparing results with each other or with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two results, or lists of tuples, have the same rows."""
    row_lists = [
        result if isinstance(result, list) else collect_rows(result)
        for result in (actual, expected)
    ]
    actual, expected = (
        row_lists if ordered else (sorted(rows, key=_sort_key) for rows in row_lists)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a result matches the column names, types and rows of the reference query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(actual, expected, ordered)
