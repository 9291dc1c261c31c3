"""Compare Spark results with DuckDB's, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lendgauge.sources.tables import SCHEMAS
from tests.shapes import collect_and_validate


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table found in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, query_name: str | None = None
) -> None:
    """Assert that `actual` matches DuckDB's result. With a `query_name`, also validate its declared types and key."""
    expected = connect(data_dir).sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(
        collect_and_validate(query_name, actual) if query_name else actual.collect(),
        expected.fetchall(),
    )


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (tuple(a), tuple(e))
        for a, e in zip(actual, expected, strict=True)
        if not _same_row(a, e)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ (actual, expected): {mismatches[:3]}"


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same_row(actual: Sequence, expected: Sequence) -> bool:
    return all(
        (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-15)
            if isinstance(a, float) and isinstance(e, float)
            else a == e
        )
        for a, e in zip(actual, expected, strict=True)
    )
