"""Helpers for comparing Spark and DuckDB results, ignoring row order and time zone."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from bandwatch.plans.definitions import load_sql_definition
from bandwatch.sources.dataset import TABLE_SCHEMAS


def query_tables(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _timestamps_to_micros(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted tuples, with timestamps as epoch microseconds and floats as the last sort keys."""
    normalized = _timestamps_to_micros(table)
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = normalized.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        _timestamps_to_micros(actual).schema.types
        == _timestamps_to_micros(expected).schema.types
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_definition(actual: pa.Table, query_name: str, data_dir: str) -> None:
    assert_same_table(actual, query_tables(data_dir, load_sql_definition(query_name)))
