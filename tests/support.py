"""Helpers for building test tables and comparing results."""

import math
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.sources.schemas import INPUT_SCHEMAS

LAST_DAY = date(2025, 6, 30)


def weekdays(count, end=LAST_DAY):
    return np.busday_offset(end, np.arange(1 - count, 1), roll="backward").tolist()


def random_walk(count, seed, step=0.015, start=100.0):
    returns = np.random.default_rng(seed).normal(0.0003, step, count)
    return (start * np.cumprod(1 + returns)).tolist()


def bars(ticker, closes, volumes=None, days=None):
    """Build OHLCV rows with all four prices set to the close.

    Dates default to consecutive weekdays ending on ``LAST_DAY``.
    """
    days = days or weekdays(len(closes))
    volumes = volumes or [1000 + index * 53 % 97 for index in range(len(closes))]
    return [
        (ticker, day, *[None if close is None else float(close)] * 4, volume)
        for day, close, volume in zip(days, closes, volumes, strict=True)
    ]


def make_feed_rows(price_rows, fetched_at, first_id, dividends=None, splits=None):
    """Convert price rows to feed rows. ``dividends`` and ``splits`` are keyed by date."""
    if not isinstance(fetched_at, datetime):
        fetched_at = datetime.combine(fetched_at, time(17))
    return [
        (
            first_id + index,
            ticker,
            day and datetime.combine(day, time()),
            *values,
            (dividends or {}).get(day, 0.0),
            (splits or {}).get(day, 0.0),
            fetched_at,
        )
        for index, (ticker, day, *values) in enumerate(price_rows)
    ]


def days_ago(days):
    return LAST_DAY - timedelta(days=days)


def make_arrow_table(name, rows):
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def prices(spark, **closes_by_ticker):
    rows = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in bars(ticker, closes)
    ]
    return table(spark, "prices", rows)


def write_rows(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df, *keys):
    """Collect rows into a dict keyed by the given columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df, name, order_by="trade_date"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def run_sql(data_dir, query):
    """Run a DuckDB query on the input tables in ``data_dir`` and return (column names, rows)."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    column_names = [
        row[0] for row in connection.execute(f"DESCRIBE {query}").fetchall()
    ]
    return column_names, connection.execute(query).fetchall()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert DataFrames or lists of tuples match within a float tolerance, ignoring row order."""
    actual, expected = (
        x if isinstance(x, list) else collect_rows(x) for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_indices = {
        index
        for row in (*actual, *expected)
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def get_non_float_key(row):
        return [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]

    def is_close(left, right):
        if left is None or right is None:
            return left is right
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=get_non_float_key), sorted(expected, key=get_non_float_key)
    ):
        assert get_non_float_key(actual_row) == get_non_float_key(expected_row)
        assert all(is_close(actual_row[i], expected_row[i]) for i in float_indices), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(df, data_dir, query):
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)
