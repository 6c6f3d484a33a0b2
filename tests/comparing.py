"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
import pyarrow as pa

from armslength.sources.tables import SCHEMAS, table_path


def run_sql(query, data_dir):
    """Run ``query`` in DuckDB on the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def to_records(table):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return _to_arrow(table).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], v)
            for name, v in expected_row.items()
            if not _is_close(actual_row[name], v)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(v) for v in row.values() if not isinstance(v, float) and v is not None
        ]
        return exact_values, [
            f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row.values()
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b
