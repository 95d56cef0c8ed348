"""Skew-tolerant join and lag operators for data where one key holds a large share of the rows.

A real team has about 18 team-game rows per season, but this is not guaranteed: a placeholder code
can be listed against every other team. Neither operator needs to know the hot keys in advance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    from_json,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Range buckets vary randomly in size, so use several per task to balance the load.
_STRETCHES_PER_TASK, _MIN_STRETCH = 32, 64
# Bucket boundaries are embedded in the query plan; this many take a few megabytes.
_MAX_RANGE_BUCKETS = 1 << 15


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
    which a lookup just aggregated by the join keys does not. Adding a hash of the keys to the join
    forces a separate shuffle. A small lookup is still broadcast.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def range_bucket_id(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> Column:
    """Return a bucket ID expression that splits the ordered groups into ranges of similar size.

    Boundaries are keys sampled from the input, so only the last bucket can be empty, and larger
    groups get more buckets. Most groups contain no boundary and are not split: their rows get
    null and skip the binary search. This reads the input twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        rows.count() // min(num_partitions * _STRETCHES_PER_TASK, _MAX_RANGE_BUCKETS),
        _MIN_STRETCH,
    )
    sort_key = struct(*group, *order)
    group_hash_sql = f"xxhash64({', '.join(group)})"
    sampled_keys = rows.select(sort_key.alias("key"), *group).filter(
        f"pmod(xxhash64(key), {bucket_size}) = 0"
    )
    samples = sampled_keys.selectExpr(
        "to_json(key) AS key", f"{group_hash_sql} AS owner"
    ).collect()
    is_split = expr(
        f"{group_hash_sql} IN ({', '.join(f'{row.owner}L' for row in samples) or 'NULL'})"
    )
    bounds_json = f"[{','.join(row.key for row in samples)}]"
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(sampled_keys.schema["key"].dataType))
    )

    def advance_search(index: Column, step: Column) -> Column:
        exceeds_bound = sort_key > get(bounds, index + step - 1)
        return when(exceeds_bound, index + step).otherwise(index)

    search_steps = ", ".join(
        str(1 << power) for power in range(len(samples).bit_length(), -1, -1)
    )
    return when(
        is_split, aggregate(expr(f"array({search_steps})"), lit(0), advance_search)
    )


def with_lag_columns(
    rows: DataFrame,
    value: str,
    names: Sequence[str],
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the columns in ``names``, holding ``value`` lagged by 1, 2, ... rows within each group.

    Equivalent to ``lag`` but avoids a window over a large group: rows are shuffled and sorted once,
    by group and range bucket, and each bucket's last few rows are copied into the next buckets.
    The group and order columns must uniquely identify a row. The input is read several times, so
    it should be materialized.
    """
    rows = rows.drop(*names)
    max_lag = len(names)
    sort_cols = [*group, *order]
    bucketed_df = rows.withColumn("_stretch", range_bucket_id(rows, group, order))
    reverse_row_number = row_number().over(
        Window.partitionBy("_stretch").orderBy(*map(desc, sort_cols))
    )
    overlap_df = (
        bucketed_df.filter("_stretch IS NOT NULL")
        .select(*sort_cols, value, "_stretch", reverse_row_number.alias("_from_end"))
        .filter(col("_from_end") <= max_lag)
        .withColumn(
            "_stretch", expr(f"explode(sequence(_stretch + 1, _stretch + {max_lag}))")
        )
    )
    bucket_window = Window.partitionBy(*group, "_stretch").orderBy(*order)
    lag_cols = {
        name: lag(value, offset).over(bucket_window)
        for offset, name in enumerate(names, 1)
    }
    return (
        bucketed_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(lag_cols)
        .filter("_from_end IS NULL")
        .drop("_stretch", "_from_end")
    )
