"""Helpers for comparing query results regardless of row order."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wordtide.definitions import get_sql_definition
from wordtide.sources.tables import SCHEMAS


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_ensure_utc(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual = sorted(collect_tuples(result), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(get_sql_definition(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, collect_tuples(expected))


def written_lines(folder: Path) -> list[str]:
    """Read the lines from a text output's part files, asserting that each is LF-terminated."""
    part_files = sorted(folder.glob("part-*"))
    assert part_files
    *lines, trailing_text = (
        b"".join(path.read_bytes() for path in part_files).decode().split("\n")
    )
    assert trailing_text == ""
    return lines


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


def _ensure_utc(value: object) -> object:
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _row_sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, value) for value in floats_last]


def _approx_if_float(value: object) -> object:
    is_exact = not isinstance(value, float) or (
        abs(value) > 1e6 and (2 * value).is_integer()
    )
    return value if is_exact else pytest.approx(value, rel=1e-9)
