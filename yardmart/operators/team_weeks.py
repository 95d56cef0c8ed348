"""Co-locate each team-week's rows in size-bounded partitions with a single shuffle.

Most rows are unique, so map-side aggregation saves nothing while holding a whole input split in
memory. It only helps with skewed keys, such as a huge roster or many duplicates. An exact count
over the three key columns detects skew and determines the number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

PARTITION_COLUMN = "_task"

# A task holds its rows in memory; at the upper bound, player stats take about 200 MB.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 250_000
_CROWD = 50_000
# Count weeks and teams by hash bucket to bound the result size regardless of key cardinality.
_WEEK_SLOTS, _TEAM_SLOTS = 4096, 1024
_WEEK_BUCKET_EXPR = f"pmod(xxhash64(season, week), {_WEEK_SLOTS})"
_TEAM_BUCKET_EXPR = f"pmod(xxhash64(team), {_TEAM_SLOTS})"


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses the available cores and keeps each partition small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _FEWEST_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / _MOST_ROWS_PER_TASK), parallelism, 2)


def by_team_week(
    rows: DataFrame,
    transform_partitioned: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route each team-week to one of two transforms based on skew, and union the results.

    ``transform_partitioned`` receives rows partitioned by ``PARTITION_COLUMN``, with few weeks per
    partition; a grouping that includes that column needs no further shuffle. ``transform_skewed``
    receives oversized team-weeks unshuffled and must distribute them itself. Keys are counted
    eagerly.
    """
    bucket_stats = _collect_bucket_stats(rows)
    num_partitions = estimate_num_partitions(
        rows.sparkSession, sum(week.size for week in bucket_stats)
    )

    def repartition_and_transform(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn(
            PARTITION_COLUMN, _task(bucket_stats, num_partitions)
        ).repartitionById(num_partitions, col(PARTITION_COLUMN))
        return transform_partitioned(partitioned).drop(PARTITION_COLUMN)

    skewed_buckets = [
        f"{week.slot * _TEAM_SLOTS + team}L"
        for week in bucket_stats
        for team in week.crowds
    ]
    if not skewed_buckets:
        return repartition_and_transform(rows)
    is_skewed = expr(
        f"{_WEEK_BUCKET_EXPR} * {_TEAM_SLOTS} + {_TEAM_BUCKET_EXPR} IN ({', '.join(skewed_buckets)})"
    )
    return repartition_and_transform(rows.filter(~is_skewed)).unionByName(
        transform_skewed(rows.filter(is_skewed))
    )


def has_skewed_keys(rows: DataFrame) -> bool:
    """Return whether any team-week may exceed the skew threshold. Rows are counted eagerly."""
    return any(week.crowds for week in _collect_bucket_stats(rows))


def _collect_bucket_stats(rows: DataFrame) -> list[Row]:
    """Collect each week bucket's skewed team buckets (``crowds``) and non-skewed row count."""
    return sorted(
        rows.selectExpr(f"{_WEEK_BUCKET_EXPR} AS slot", f"{_TEAM_BUCKET_EXPR} AS team")
        .groupBy("slot", "team")
        .count()
        .groupBy("slot")
        .agg(
            expr(f"sum(if(count > {_CROWD}, 0, count)) AS size"),
            expr(f"collect_list(if(count > {_CROWD}, team, NULL)) AS crowds"),
        )
        .collect()
    )


def _task(weeks: Sequence[Row], num_partitions: int) -> Column:
    """Assign partition IDs by splitting the ordered week and team buckets into equal row ranges."""
    *offsets, total_rows = accumulate((week.size for week in weeks), initial=0)
    map_entries = ", ".join(
        f"{w.slot}L, array({offset}L, {w.size}L)" for w, offset in zip(weeks, offsets)
    )
    week_range = expr(
        f"try_element_at(CAST(map({map_entries}) AS MAP<LONG, ARRAY<LONG>>), {_WEEK_BUCKET_EXPR})"
    )
    position = week_range[0] + week_range[1] * expr(_TEAM_BUCKET_EXPR) / _TEAM_SLOTS
    return coalesce(
        (position * num_partitions / max(total_rows, 1)).cast("int"), lit(0)
    )
