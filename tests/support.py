"""Helpers for building small inputs and for comparing results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_folder(scale: str) -> str:
    """Return the directory of generated feeds for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(
    schema: StructType | str, rows: Iterable[Sequence | dict]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: StructType | str, rows: Iterable[Sequence | dict]) -> DataFrame:
    """Build a DataFrame in the active session, without starting Python workers."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: object) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(str(data_dir)).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].drop_null(),
            expected[name].drop_null(),
            1e-9,
            1e-9,
            False,
            name,
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two DataFrames using :func:`assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: object) -> None:
    """Assert that ``df`` matches a DuckDB query over ``data_dir``. The query must return rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(df.toArrow(), expected)
