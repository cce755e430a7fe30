"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources.inputs import table_path


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    conn = duckdb.connect()
    conn.sql("SET timezone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory and return an Arrow table."""
    with open_database(data_dir) as conn:
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, comparing doubles with a 1e-9 relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        col.cast("int64") if pa.types.is_timestamp(col.type) else col
        for col in sorted_table.columns
    )
    return list(zip(*(col.to_pylist() for col in columns), strict=True))


def _close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    both_doubles = isinstance(got, float) and isinstance(wanted, float)
    return both_doubles and math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
