"""Helpers for inspecting query results and plans, and comparing results against DuckDB."""

import math
import re
import sys
from pathlib import Path

import duckdb

from dimlake.sources.schemas import TABLES
from dimlake.sources.tables import table_path


def in_order(rows):
    """Return rows as sorted tuples, using a null-safe key that tolerates float rounding errors."""

    def sort_key(row):
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df):
    return in_order(df.collect())


def assert_rows(df, expected):
    assert collect_sorted_rows(df) == in_order(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_exchanges(df):
    return re.findall(r"(?<![A-Za-z])Exchange (\w+)", get_executed_plan(df))


def list_parquet_files(folder):
    """Map each Parquet part file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def connect(data_dir):
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir, sql):
    return in_order(connect(data_dir).sql(sql).fetchall())


def get_reference_sql(query):
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if undefined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(arrow_table, data_dir, sql):
    """Assert that an Arrow table has the same column names, types and rows as the SQL result."""
    connection = connect(data_dir)
    connection.register("result", arrow_table)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    schemas, rows = [], []
    for table in ("result", "expected"):
        schemas.append(
            [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]
        )
        rows.append(in_order(connection.sql(f"FROM {table}").fetchall()))
    assert schemas[0] == schemas[1]
    assert len(rows[0]) == len(rows[1])
    for actual, expected in zip(*rows):
        assert all(
            map(_same_value, actual, expected)
        ), f"{actual} instead of {expected}"


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected
