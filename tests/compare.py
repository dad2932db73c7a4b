"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hearthbook import catalogue
from hearthbook.sources.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_sql_file(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(catalogue.sql(name)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a dictionary, asserting that the keys are unique."""
    pairs = collect_rows(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs), f"{key_column} is not unique"
    return dict(pairs)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named SQL file's result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(catalogue.sql(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        assert_same_rows(df.collect(), relation.fetchall())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-7)
    return actual == expected


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 5) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]
