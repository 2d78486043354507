"""Helpers for building small test tables and comparing results."""

import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_ORDER = {
    "order_ts": "2024-01-05",
    "channel": "shop",
    "product_id": "P1",
    "product_name": "Kettle",
    "unit_price": "100",
    "quantity": "1",
    "amount": "100",
    "user_id": "U1",
    "province": "North",
    "status": "已完成",
}


def arrow_table(table_name, rows):
    """Build a raw Arrow table from dicts. ``row_no`` and ``received_at`` get defaults; other missing fields are null."""
    schema = pa.schema(
        [
            (field, _ARROW_TYPES[dtype])
            for field, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    records = [
        {"row_no": row_no, "received_at": datetime(2024, 6, 1), **row}
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def order_rows(*overrides):
    """Build one order per dict of overrides, starting from a default completed order with a unique ID."""
    return [
        {"order_id": f"O{i}", **DEFAULT_ORDER, **override}
        for i, override in enumerate(overrides, 1)
    ]


def sheet(spark, *overrides):
    return make_dataframe(spark, "order_sheet", order_rows(*overrides))


def write_table(data_dir, table_name, rows):
    """Append ``rows`` to a raw table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_by_key(df, key_col, value_col=None):
    return {row[key_col]: row[value_col] if value_col else row for row in df.collect()}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the raw tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows and columns, ignoring row order."""
    assert_same_records(collect_dicts(df), expected)


def assert_same_records(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row), (actual_row, expected_row)
        assert actual_row == expected_row or actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }, (actual_row, expected_row)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row):
    return [repr(value) for value in row.values() if not isinstance(value, float)]
