"""Helpers for comparing the rows and column types of Spark and DuckDB results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklake.sources.table import Table


def connect(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per exported table and Spark result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = pa.table(connect(data_dir).sql(sql))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_rows = Counter(_to_tuples(actual.select(exact_columns)))
    expected_rows = Counter(_to_tuples(expected.select(exact_columns)))
    extra_rows = list(actual_rows - expected_rows)
    missing_rows = list(expected_rows - actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"on {data_dir}: surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"

    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in set(actual.column_names) - set(exact_columns):
        columns = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for actual_value, expected_value in zip(*columns):
            is_close = actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9
            )
            assert (
                is_close
            ), f"on {data_dir}: {name} is {actual_value}, not {expected_value}"


def row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def nested_row_multiset(rows: DataFrame) -> Counter:
    """Collect rows as a multiset of reprs, which supports unhashable values such as lists."""
    return Counter(map(repr, rows.collect()))


def list_data_files(table: Table, partitions: list[str] | None = None) -> set[str]:
    """Return the table's current data files, optionally limited to the given partitions."""
    return set(table.read(partitions).inputFiles())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))
