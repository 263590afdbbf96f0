"""Helpers for comparing named queries with their reference SQL."""

from __future__ import annotations

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from viewledger.plans.catalog import Query, named_queries
from viewledger.sources.inputs import INPUT_SCHEMAS, input_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Return (query, SQL) pairs, keyed by name, for the queries that have reference SQL."""
    queries_with_sql = {}
    for name, query in named_queries().items():
        if find_spec(module := f"{query.__module__}_sql"):
            if statement := getattr(import_module(module), name.upper(), None):
                queries_with_sql[name] = query, statement
    return queries_with_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the SQL result, with tolerance for doubles."""
    with connect(data_dir) as connection:
        sql_schema = connection.sql(f"DESCRIBE {statement}").fetchall()
        expected = connection.sql(statement).fetchall()
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows, ignoring order."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)!r} instead of {tuple(expected_row)!r}"
    assert len(actual) == len(expected)
