"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame

from tastemap.sizing import SMALL_GROUP_SETTING

# Forces the large-input code paths on small inputs: skewed groups are split and joins shuffle.
LARGE_INPUT_SETTINGS = {
    SMALL_GROUP_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def discover_sql_queries(*modules: ModuleType) -> dict[Callable, str]:
    """Map each query function `name` to the `NAME_SQL` constant in the same module."""
    return {
        getattr(module, name.removesuffix("_SQL").lower()): sql
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, column types and rows as the SQL result."""
    connection = connect(data_dir)
    expected_schema = [
        column[:2] for column in connection.sql(f"DESCRIBE ({sql})").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_rows_equal(df, connection.sql(sql).fetchall())


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if _contains_float(value) else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not _contains_float(value)]
    return repr(non_float_values), [value for value in row if _contains_float(value)]
