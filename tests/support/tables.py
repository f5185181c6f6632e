"""Helpers for writing small input tables and for reading and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow.sources import schemas

TABLES = {t.name: t for t in vars(schemas).values() if isinstance(t, schemas.Table)}


def parse_ts(text):
    """Parse an ISO timestamp, defaulting to the year 2024 if it is omitted."""
    return datetime.fromisoformat(text if text[:4].isdigit() else f"2024-{text}")


def _cast_value(value, arrow_type):
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return parse_ts(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return parse_ts(value).date()
    if isinstance(value, (str, int)) and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    return value


def create_arrow_table(name, rows):
    """Build an Arrow table from rows in schema column order.

    An omitted ``arrived_at`` defaults to ``ts``, or to 2024-01-01 if there is none.
    Other omitted columns are null.
    """
    schema = to_arrow_schema(TABLES[name].schema)
    records = [
        {f.name: _cast_value(value, f.type) for f, value in zip(schema, row)}
        for row in rows
    ]
    for record in records:
        record.setdefault("arrived_at", record.get("ts") or parse_ts("01-01"))
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **rows):
    assert set(rows) <= set(TABLES)
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_table_rows(data_dir, *names):
    """Return the rows of the named tables in the format that ``write_tables`` accepts."""
    return {name: query(data_dir, f"SELECT * FROM {name}") for name in names}


def sort_rows(rows):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    return sorted(map(tuple, rows), key=nulls_first_key)


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, expected):
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
