"""Helpers for building inputs and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.plans.catalog import with_shared_views
from tapeline.schemas import TABLES

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def data_folder(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def millis_to_datetime(millis: int) -> datetime:
    return EPOCH + timedelta(milliseconds=millis)


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table with the declared schema of `table` from tuples or dicts. Dicts may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_ticks(spark, rows) -> DataFrame:
    """Build a ticks DataFrame from dicts of column overrides. By default, each tick gets its own `msg_seq`."""
    defaults = {
        "pos": 0,
        "symbol": "A",
        "price": 1.0,
        "volume": 1.0,
        "trade_type": "trade",
        "received_at": EPOCH,
    }
    return make_dataframe(
        spark,
        "ticks",
        [
            {**defaults, "msg_seq": index, "ts": index, **row}
            for index, row in enumerate(rows)
        ],
    )


def read_valid_trades(data_dir: str) -> pd.DataFrame:
    """Read deduplicated ticks that have a symbol, a timestamp and a positive price and volume, in trade order."""
    statement = "SELECT msg_seq, pos, symbol, price, volume, ts, trade_date FROM timed_trades ORDER BY tick_order"
    return run_sql(with_shared_views(statement), data_dir).to_pandas()


def write_landing_file(landing_dir: Path, table: pa.Table) -> None:
    """Write a Parquet file to a landing directory with a later modification time than the existing files."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    path = landing_dir / f"part-{file_index:04}.parquet"
    # Hide the file until it is backdated: a running stream that saw the current mtime would skip later files as too old.
    staging_path = landing_dir / f".{path.name}"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(path)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if os.path.exists(f"{data_dir}/{table}.parquet"):
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of tuples to sorted tuples, with timestamp columns as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        naive_columns = [
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        ]
        result = zip(*[column.to_pylist() for column in naive_columns])
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, absolute: float = 1e-12) -> None:
    """Assert that two results are equal as multisets of rows, comparing floats to nine significant digits."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                _is_close(a, b, absolute) for a, b in zip(actual_row, expected_row)
            ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _is_close(left, right, absolute: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=absolute) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't reorder rows with distinct keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), value if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]
