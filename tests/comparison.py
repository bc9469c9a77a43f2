"""Helpers for comparing a DataFrame with expected rows or reference SQL run on the same files."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staylens.equivalent_sql import sql_for
from staylens.sources.files import Files
from staylens.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run SQL against the tables in `data_dir` and the `dated_bookings` view, and return the rows."""
    conn = connect(data_dir)
    conn.execute(f"CREATE VIEW dated_bookings AS {sql_for('dated_bookings')}")
    return conn.sql(statement).fetchall()


def list_data_files(directory: Files) -> set[Path]:
    """Return the relative paths of data files under `directory`. Each write generates new file names."""
    paths = Path(directory.path).rglob(f"part-*.{directory.file_format}")
    return {path.relative_to(directory.path) for path in paths}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = (
        map(strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    )
    return list(zip(*columns))


def collect_values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list of values."""
    return [value for (value,) in collect_rows(df)]


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    floats = (value for value in row if isinstance(value, float))
    float_keys = [
        (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in floats
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the reference SQL for `query_name`."""
    conn = connect(data_dir)
    expected = conn.sql(sql_for(query_name))
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_rows(df, expected.fetchall())
