"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from pathlib import Path

import duckdb

from marketscreen.sources import feeds

FEEDS = (
    feeds.CATALOG_RESPONSES,
    feeds.KLINE_RESPONSES,
    feeds.FUTURES_RESPONSES,
    feeds.CANDLES,
    feeds.FUTURES_SNAPSHOTS,
    feeds.TRADES,
    feeds.QUEUED_MESSAGES,
    feeds.CHAT_RESPONSES,
)
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for every feed in ``data_dir``."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(data_dir, f"{feed.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {feed.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row):
    exact_keys = [
        (0, x) if isinstance(x, int) else (1, repr(x))
        for x in row
        if type(x) is not float
    ]
    float_keys = [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]
    return exact_keys, float_keys


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that column names, types and rows match a DuckDB query. Return the row count."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
