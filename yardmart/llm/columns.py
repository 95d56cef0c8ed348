"""Column helpers for Arrow UDFs that process text in size-bounded blocks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from yardmart.llm.arrays import iter_block_slices

# Intermediate arrays are tens of times larger than the text, so batches are split to this size.
BLOCK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a batch can be tens of megabytes, and several off-heap copies exist across the JVM
    and Python. The setting is not restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded blocks of its input columns."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_block_slices(columns[0], block_bytes):
                yield func(*(column[block] for column in columns))

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"spare_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column, **extra_cols: Column) -> DataFrame:
    """Add ``extra_cols``, then each field of ``struct_col``, overwriting same-named columns."""
    temp_col = temp_column_name()
    nested_df = df.withColumns({**extra_cols, temp_col: struct_col})
    fields = {
        name: col(temp_col)[name] for name in nested_df.schema[temp_col].dataType.names
    }
    return nested_df.withColumns(fields).drop(temp_col)
