"""Helpers for comparing tables as multisets of rows."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quaybook.statements import load_statement
from tests.support.build import SCHEMAS, list_table_files


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, converting decimals to floats and aware timestamps to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in arrow_table.columns))
    ]


def assert_same_rows(actual: DataFrame, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.columns == expected.schema.names
        expected = collect_tuples(expected)
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(list_table_files(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def run_reference_sql(job, data_dir: str) -> pa.Table:
    """Run a job's reference SQL statement to get its expected output."""
    return run_sql(load_statement(job), data_dir)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _row_sort_key(row: tuple):
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
