"""Helpers for comparing a job's output with a reference SQL query."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "zone_lookup")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register("source", pq.read_table(Path(data_dir) / f"{table}.parquet"))
            conn.execute(f"CREATE TABLE {table} AS SELECT * FROM source")
        return pa.table(conn.sql(sql))


def to_sorted_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples, sorted by a key that tolerates small floating-point differences."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns], strict=True)

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if the DataFrame has been collected)."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
