"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.definitions import with_shared_views
from starmart.schemas import EXTRACTS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``folder``."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement against the extracts in ``folder``."""
    return connect(folder).sql(sql).to_arrow_table()


def query_rows(sql: str, folder: str) -> list[tuple]:
    """Run a query with the SQL definitions' shared views available and return its rows."""
    return connect(folder).sql(with_shared_views(sql)).fetchall()


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, ignoring order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance."""
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the edit distance in code points is at most one. DuckDB counts bytes."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
