"""Aggregate expressions with no direct built-in equivalent in Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts.

    Ties resolve to the smallest value. Unlike ``mode``, which buffers all of a group's values in
    memory, this keeps a single candidate.
    """
    candidate = when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    return F.min(candidate)[value_col]
