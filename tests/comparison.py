"""Helpers for comparing the column names, types and rows of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import starloom
from starloom.crosscheck import statement
from starloom.sources.tables import SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def query(folder: str, sql: str) -> pa.Table:
    """Run a query that may reference the shared SQL definitions."""
    return run_sql(folder, statement(sql))


def read_sql_file(relative_path: str) -> str:
    """Read a SQL file bundled with the library."""
    return (Path(starloom.__file__).parent / relative_path).read_text()


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us")
            if pa.types.is_timestamp(dtype)
            else pa.string() if dtype == pa.large_string() else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with timezone-naive UTC timestamps."""
    table = _normalize_types(rows.toArrow() if isinstance(rows, DataFrame) else rows)
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a relative tolerance of 1e-12."""
    actual, expected = _normalize_types(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    ), _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    actual_counts, expected_counts = (
        Counter(tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    for name in float_columns:
        columns = [*expected.drop_columns(float_columns).column_names, name]
        for actual_row, expected_row in zip(
            tuples(actual.select(columns)), tuples(expected.select(columns))
        ):
            assert isclose(
                actual_row[-1], expected_row[-1], rel_tol=1e-12
            ), f"{name}: {actual_row} instead of {expected_row}"
