"""Order-insensitive row comparisons with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.5e}" for value in row if isinstance(value, float)]


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(close, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def open_archive(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the archive."""
    connection = duckdb.connect()
    for path in Path(archive_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, archive_dir: str) -> None:
    with open_archive(archive_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(actual, expected.fetchall())


def possible_totals(on_time: list[float], late: list[float]) -> set[float]:
    """Return every possible sum of all on-time amounts plus a subset of the late amounts."""
    totals = {sum(on_time, 0.0)}
    for amount in late:
        totals |= {
            math.nan if math.isnan(t + amount) else round(t + amount, 8) for t in totals
        }
    return totals


def assert_within_lateness(
    published: DataFrame,
    windows: dict[tuple[str, int], tuple[list[float], list[float]]],
) -> None:
    """Assert each closed window appears once, with all on-time orders and any subset of late ones."""
    rows = published.collect()
    totals = {(row.country, row.window_start): row.total_amount for row in rows}
    assert len(totals) == len(rows) > 0
    assert (
        {key for key, (on_time, _) in windows.items() if on_time}
        <= set(totals)
        <= set(windows)
    )
    for key, total in totals.items():
        on_time, late = windows[key]
        if not close(total, sum(on_time + late)):
            assert any(
                close(total, candidate) for candidate in possible_totals(on_time, late)
            ), key
