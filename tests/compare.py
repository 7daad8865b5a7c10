"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citytrips.sources.inputs import SCHEMAS


def run_sql(data_dir, query) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(query))


def _to_arrow(result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_records(result) -> list[dict]:
    return _to_arrow(result).to_pylist()


def column_values(result, column) -> list:
    return _to_arrow(result)[column].to_pylist()


def _sort_key(row):
    """Sort by non-float values first so that floating-point error rarely affects row order."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _sorted_rows(table):
    return sorted(
        (tuple(record.values()) for record in to_records(table)), key=_sort_key
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
