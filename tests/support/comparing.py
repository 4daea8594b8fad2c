"""Compare query results as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet datasets in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(dataset)).create_view(dataset.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable, *columns: str
) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        values = [result[name].to_pylist() for name in columns or result.column_names]
        result = zip(*values, strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order and float rounding error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    if not _columns_equal(actual, expected):
        assert_same_rows(actual, expected)


def _columns_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Run a fast equality check on tables with the same schema, without locating mismatches."""

    def arrays_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> bool:
        if not pa.types.is_floating(left.type):
            return left.equals(right)
        arrays = [column.drop_null().to_numpy() for column in (left, right)]
        return left.is_null().equals(right.is_null()) and np.allclose(
            *arrays, TOLERANCE, atol=0
        )

    sort_keys = [(name, "ascending") for name in actual.column_names]
    return all(
        map(
            arrays_match,
            actual.sort_by(sort_keys).columns,
            expected.sort_by(sort_keys).columns,
        )
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
