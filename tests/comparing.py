"""Helpers for collecting query results as tuples and comparing them."""

import datetime
import math

import duckdb

from answerpace.definitions import with_shared_views
from answerpace.schemas import TABLES
from answerpace.sources.files import table_path


def to_tuples(table):
    """Convert an Arrow table to tuples, normalizing timestamps to UTC."""
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return list(zip(*columns))


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples, preserving row order."""
    return to_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir, statement):
    """Run a statement with the shared views available and return its rows as tuples."""
    return to_tuples(run_sql(data_dir, with_shared_views(statement)))


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and allowing for floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_matches, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_utc(value):
    if not isinstance(value, datetime.datetime):
        return value
    return (
        value.astimezone(datetime.UTC)
        if value.tzinfo
        else value.replace(tzinfo=datetime.UTC)
    )


def _sort_key(row):
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _matches(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return type(actual) is type(expected) and actual == expected
