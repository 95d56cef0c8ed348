"""Blockwise all-pairs comparison of the left and right rows in arbitrarily large groups.

Both sides are hash-partitioned into blocks by ``id``, and each pair of blocks is a *tile*.
A task loads and compares one tile at a time, so pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardmart.llm.arrays import run_offsets

TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch], dict | None]

_OUTPUT_BATCH_ROWS = 2048


def replicate_to_tiles(
    df: DataFrame, left_size: Column, right_size: Column, block_size: int
) -> DataFrame:
    """Replicate each row to every ``tile`` of its block, based on its ``id`` and ``is_left``.

    ``left_size`` and ``right_size`` are the sizes of the two sides of the row's group, and
    ``block_size`` is the mean size of a block in the same unit.
    """
    grid_rows, grid_cols = (
        greatest(ceil(size / block_size), lit(1)) for size in (left_size, right_size)
    )
    row_idx, col_idx = (pmod(xxhash64("id"), count) for count in (grid_rows, grid_cols))
    row_tiles = sequence(row_idx * grid_cols, (row_idx + 1) * grid_cols - 1)
    col_tiles = sequence(col_idx, grid_rows * grid_cols - 1, grid_cols)
    tile_ids = when(col("is_left"), row_tiles).otherwise(col_tiles)
    return df.withColumn("tile", explode(tile_ids))


def compare_tiles(df: DataFrame, compare: TileComparator, schema_ddl: str) -> DataFrame:
    """Call ``compare`` on the left and right rows of each ``group`` and ``tile``, sorted by ``id``.

    ``compare`` returns a dict of output columns, or ``None``. Tiles with an empty side are skipped.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for tile in _rebatch_by_tile(batches):
            n_right = tile["is_left"].false_count
            if 0 < n_right < len(tile) and (
                result := compare(tile[n_right:], tile[:n_right])
            ):
                buffer.append(pa.record_batch(result, arrow_schema))
                buffered_rows += len(buffer[-1])
            if buffered_rows >= _OUTPUT_BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Most tiles are tiny. Streaming sorted partitions lets them share batches, unlike a groupBy.
    sorted_df = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "is_left", "id"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices, current_key = [], None
    for batch in batches:
        groups = batch["group"].to_numpy()
        tiles = batch["tile"].to_numpy()
        for start, stop in pairwise(
            np.union1d(run_offsets(groups), run_offsets(tiles)).tolist()
        ):
            if slices and current_key != (groups[start], tiles[start]):
                yield pa.concat_batches(slices)
                slices = []
            current_key = groups[start], tiles[start]
            slices.append(batch[start:stop])
    if slices:
        yield pa.concat_batches(slices)
