"""Helpers for building small test inputs and comparing results."""

import contextlib
import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import schemas
from tillwatch.sources.dataset import TABLES, get_table_path

MIDNIGHT = datetime(2026, 9, 21, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def at(minutes=0, seconds=0, micros=0):
    """Return the timestamp at the given offset from `MIDNIGHT`."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def make_payment(
    user_id, amount, event_time, event_id=None, device="till", location="Norby"
):
    """Build a row matching the transaction schema."""
    return (
        event_id,
        user_id,
        None if amount is None else float(amount),
        device,
        location,
        event_time,
    )


def serialize_payment(payment):
    """Serialize a payment row to JSON message bytes."""
    fields = dict(zip(schemas.TRANSACTION.names, payment, strict=True))
    if fields["event_time"]:
        fields["event_time"] = fields["event_time"].replace(tzinfo=None).isoformat()
    return json.dumps(fields).encode()


def create_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.TRANSACTION):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_parquet_file(directory, rows, schema=schemas.TRANSACTION):
    """Atomically write the rows to a new Parquet file and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_file = Path(directory) / f".part-{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, schema), temp_file)
    temp_file.rename(temp_file.with_name(temp_file.name[1:]))
    return str(directory)


def run_sql(data_dir, statement):
    """Run a DuckDB query against the dataset's tables and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, treating NaNs as equal and allowing a float tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    exact_values = [
        _format_value(value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _format_value(value):
    return value.isoformat() if isinstance(value, datetime) else repr(value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
