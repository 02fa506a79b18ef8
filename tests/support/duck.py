"""Helpers for comparing results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import pytest

from chalkline.definitions import load_sql_definitions, build_sql_statement
from chalkline.sources.tables import SCHEMAS

DEFINITIONS = load_sql_definitions()


def connect(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query(data_dir, sql):
    """Run a query and return its rows. The query may reference the shared SQL definitions."""
    with connect(data_dir) as connection:
        return connection.sql(build_sql_statement(sql)).fetchall()


def _fetch_sorted(relation):
    sort_columns = (
        name
        for name, dtype in zip(relation.columns, relation.types)
        if dtype != "DOUBLE"
    )
    return relation.order(", ".join(f'"{name}"' for name in sort_columns)).fetchall()


def assert_matches_sql_definition(result, name, data_dir):
    """Assert that the Arrow table matches the columns, types and rows of the named SQL definition."""
    with connect(data_dir) as connection:
        actual = connection.from_arrow(result)
        expected = connection.sql(DEFINITIONS[name])
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert _fetch_sorted(actual) == [
            tuple(
                pytest.approx(x, rel=1e-9, abs=1e-6) if isinstance(x, float) else x
                for x in row
            )
            for row in _fetch_sorted(expected)
        ]
