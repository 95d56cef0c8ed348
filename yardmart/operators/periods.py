"""Generic per-period metrics for any entity, such as a team, an event type or a region.

An *entity* has a total in each *period* of a *cycle*, summed over its *contributors*. In
football, these are a team, a week, a season and the players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, sqrt, struct, when

from yardmart.functions.numbers import meets_threshold, safe_divide
from yardmart.model import DEFAULT_THRESHOLDS


def rolling_std(total: Column, lag_1: Column, lag_2: Column) -> Column:
    """Return the sample standard deviation of a total and up to two lags; null if it has no lags.

    It is computed from pairwise differences, so equal spreads give exactly equal results.
    """
    squared_diff = (total - lag_1) ** 2
    three_period_variance = (
        squared_diff + (total - lag_2) ** 2 + (lag_1 - lag_2) ** 2
    ) / 6
    return sqrt(coalesce(three_period_variance, squared_diff / 2))


def build_period_mart(
    facts: DataFrame,
    series: Sequence[str],
    period: str,
    contributor: str,
    amount: str,
    parts: Sequence[str] = (),
    dependency_threshold: float = DEFAULT_THRESHOLDS.high_dependency,
) -> DataFrame:
    """Aggregate facts to one row per series and period, with dependency and volatility metrics.

    ``series`` lists the entity and cycle columns, and ``parts`` lists extra measures to sum. The
    result adds ``total``, ``top_contributor`` (the non-null contributor with the highest sum, ties
    broken by smallest ID), ``top_total``, ``top_share``, ``high_dependency_flag``, ``rolling_std``
    and ``change``. Facts are pre-aggregated per contributor, so the window has one row per period.
    """
    grain = [*series, period]
    extra_sums = [F.sum(name).alias(name) for name in parts]
    contributions = facts.groupBy(*grain, contributor).agg(
        F.sum(amount).alias("own"), *extra_sums
    )
    sort_key = struct((-col("own")).alias("negated"), col(contributor).alias("id"))
    period_totals = contributions.groupBy(*grain).agg(
        F.sum("own").alias("total"),
        F.min(when(col(contributor).isNotNull(), sort_key)).alias("top"),
        *extra_sums,
    )
    series_window = Window.partitionBy(*series).orderBy(period)
    lag_1, lag_2 = (lag("total", offset).over(series_window) for offset in (1, 2))
    top_total = -col("top.negated")
    top_share = safe_divide(top_total, "total")
    return period_totals.select(
        *grain,
        "total",
        *parts,
        col("top.id").alias("top_contributor"),
        top_total.alias("top_total"),
        top_share.alias("top_share"),
        meets_threshold(top_share, dependency_threshold).alias("high_dependency_flag"),
        rolling_std(col("total"), lag_1, lag_2).alias("rolling_std"),
        (col("total") - lag_1).alias("change"),
    )
