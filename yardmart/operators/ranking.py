"""Ranking within groups that are too large for one task, such as all teams in a week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from yardmart.runtime import checkpoint

Ordering = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, but only
    applies up to a configured threshold. For a larger ``k``, this falls back to :func:`rank_all`.
    """
    if k < 1:
        raise ValueError(f"A ranking needs at least one place, not {k}.")
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = rank_all(df, group_cols, order_by)
    else:
        rank_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k)


def rank_all(df: DataFrame, group_cols: Sequence[str], order_by: Ordering) -> DataFrame:
    """Add each row's ``rank`` within its group, distributing every group across many tasks.

    Rows are range-partitioned, sorted and numbered within each partition. A row's rank is its local
    row number plus its group's row count in preceding partitions. Group columns must be non-null
    and have low cardinality, like seasons and weeks.
    """
    # Range boundaries are sampled, so checkpoint the sort to keep it consistent across both reads.
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Sorted input yields at most one row per group plus one per partition, small enough to broadcast.
    partition_stats = sorted_df.groupBy(*group_cols, "_part").agg(
        F.min("_place").alias("first_place"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    ) - col("size")
    offsets = partition_stats.select(
        *group_cols,
        "_part",
        (preceding_count - col("first_place") + 1).alias("_offset"),
    )
    return sorted_df.join(broadcast(offsets), [*group_cols, "_part"]).select(
        *df.columns, expr("CAST(_place + _offset AS INT) AS rank")
    )
