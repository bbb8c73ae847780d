"""Helpers for comparing results and running the SQL definitions."""

import contextlib
import io
import math

import duckdb

from cartwarden.definitions import build_sql_definition
from tests.support.shops import ALL_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(name, data_dir):
    """Return the DuckDB relation for the named SQL definition over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(build_sql_definition(name))


def to_spark_dtypes(relation):
    """Return a DuckDB relation's schema in ``DataFrame.dtypes`` format."""
    dtypes = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    )
    return list(zip(relation.columns, dtypes, strict=True))


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_same_rows(found, wanted):
    """Assert that two lists of rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    assert len(found) == len(wanted)
    for row, expected in zip(
        sorted(found, key=_sort_key), sorted(wanted, key=_sort_key), strict=True
    ):
        if len(row) != len(expected) or not all(map(_values_equal, row, expected)):
            assert tuple(row) == tuple(expected)


def assert_matches_sql(df, name, data_dir):
    """Assert that a DataFrame has the same rows as the named SQL definition."""
    assert_same_rows(df.collect(), run_sql(name, data_dir).fetchall())


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict mapping the unique ``key`` to one column value, or a tuple of several."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df):
    """Return the physical plan as ``explain`` prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
