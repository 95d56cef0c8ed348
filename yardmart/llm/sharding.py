"""Deterministically shuffle a corpus into shards using a keyed permutation of its row numbers.

The permutation is a Feistel network on a square domain, restricted to the exact row count by
cycle walking (Black and Rogaway, 2002). A row's shard and slot are computed arithmetically from
its row number, and vice versa. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from yardmart.runtime import materialize_scratch_table

FEISTEL_ROUNDS = 8


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. The result depends only on the data, ``order_by`` and
    ``seed``, not on input partitioning or row order. Nulls sort first, ties in ``order_by`` are
    broken by the other columns, and duplicate rows each get their own slot. Existing ``shard`` or
    ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    numbered_df, count = _assign_row_numbers(df.drop("shard", "slot"), order_by)
    shuffled_df = numbered_df.select(
        "row", permute(col("number"), count, seed).alias("position")
    )
    return shuffled_df.selectExpr(
        "row.*",
        f"CAST(position % {num_shards} AS INT) AS shard",
        f"position DIV {num_shards} AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=<n>`` partition directory as Parquet, sorted by slot.

    A large shard may span multiple files, whose names sort in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute(row_number: Column, count: int, seed: int = 0) -> Column:
    """Map a row number from 0 to ``count - 1`` to its shuffled position."""
    return _cycle_walk(
        row_number, count, lambda value, radix: _feistel(value, radix, seed, False)
    )


def unpermute(position: Column, count: int, seed: int = 0) -> Column:
    """Map a shuffled position, ``slot * num_shards + shard``, back to its row number."""
    return _cycle_walk(
        position, count, lambda value, radix: _feistel(value, radix, seed, True)
    )


def _cycle_walk(
    value: Column, count: int, cipher: Callable[[Column, int], Column]
) -> Column:
    """Apply ``cipher`` repeatedly until the result is below ``count``.

    The domain size is the smallest perfect square that is at least ``count``. A walk reaches each
    out-of-range value at most once, which gives an exact bound on its steps. There are fewer than
    ``2 * sqrt(count)`` such values and at most that many rows need a walk, so total work is linear.
    """
    radix = math.isqrt(max(count, 1) - 1) + 1
    steps = array_repeat(lit(0), radix * radix - count)

    def step(acc: Column, _: Column) -> Column:
        return when(acc < count, acc).otherwise(cipher(acc, radix))

    def walk(initial: Column) -> Column:
        return when(initial < count, initial).otherwise(aggregate(steps, initial, step))

    return transform(array(cipher(value.cast("long"), radix)), walk)[0]


def _feistel(value: Column, radix: int, seed: int, inverse: bool) -> Column:
    """Permute the integers below ``radix ** 2``, treating each as two base-``radix`` digits."""

    def apply_round(state: Column, round_number: Column) -> Column:
        left = call_function("div", state, lit(radix))
        right = state % radix
        offset = pmod(
            xxhash64(lit(seed), round_number, left if inverse else right), radix
        )
        if inverse:
            return pmod(right - offset, radix) * radix + left
        return right * radix + (left + offset) % radix

    rounds = sequence(lit(1), lit(FEISTEL_ROUNDS))
    return aggregate(reverse(rounds) if inverse else rounds, value, apply_round)


def _assign_row_numbers(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each ``row`` with its zero-based ``number`` in sort order, and the total row count.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    go to a single task. Range bounds are sampled, so the sorted data is materialised before it is
    read twice.
    """
    packed_df = df.select(struct(*order_by).alias("key"), struct("*").alias("row"))
    sorted_df = materialize_scratch_table(
        packed_df.withColumn("tie_break", xxhash64(col("row").cast("string")))
        .orderBy("key", "tie_break")
        .select(
            "row",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("place"),
        )
    )
    partitions_df = sorted_df.groupBy("part").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("part")) - col("size")
    offsets_df = partitions_df.select(
        "part", (preceding_rows - col("first")).alias("shift")
    )
    numbered_df = sorted_df.join(broadcast(offsets_df), "part").selectExpr(
        "row", "place + shift AS number"
    )
    return numbered_df, sorted_df.count()
