"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from yardmart.model import BINARY, INT, SEASON_KEY, WEEK_KEY, Table, build_schema
from yardmart.weeks import is_regular_season

QUANTILE_METRICS = (
    "team_total_yards",
    "pass_share",
    "top_player_share",
    "rolling_std_total_yards",
)
PERCENTILES = (5, 25, 50, 75, 95)

PLAYER_SKETCHES = Table(
    "summary_week_players",
    build_schema(season=INT, week=INT, players=BINARY),
    SEASON_KEY,
)


def metric_quantiles(
    mart: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles and the exact non-null count ``n`` per season and metric.

    Each estimate is an observed value with a rank error of at most ``n / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        mart.select("season", *[col(name).cast("double") for name in metrics])
        .unpivot("season", list(metrics), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("season", "metric")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("value"),
            lit(list(percentiles)).alias("percent"),
        )
        .select("season", "metric", "n", inline(arrays_zip("percent", "value")))
        .select("season", "metric", "percent", "n", "value")
    )


def weekly_player_sketches(stats: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of player ids per week. The input need not be deduplicated.

    By default a sketch takes at most 16 KB, and estimates have a standard error of 0.8 percent.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("player_id"), lg_config_k)
    appearances = stats.filter(is_regular_season()).filter("player_id IS NOT NULL")
    return appearances.groupBy(*WEEK_KEY).agg(sketch.alias("players"))


def running_player_counts(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, season-to-date and cumulative all-time distinct player counts.

    The union of all prior seasons' sketches is added to each season as week 0, so the running
    window can be partitioned by season. The unpartitioned window sees only one sketch per season.
    """
    prior_seasons = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    prior_sketch = when(
        count("*").over(prior_seasons) > 0, hll_union_agg("players").over(prior_seasons)
    )
    carryover_sketches = (
        sketches.groupBy("season")
        .agg(hll_union_agg("players").alias("players"))
        .withColumns({"week": lit(0), "players": prior_sketch})
    )
    is_actual_week = col("week") > 0

    def estimate_running_count(sketch: Column) -> Column:
        season_window = Window.partitionBy("season").orderBy("week")
        return hll_sketch_estimate(hll_union_agg(sketch).over(season_window))

    return (
        sketches.unionByName(carryover_sketches)
        .select(
            *WEEK_KEY,
            hll_sketch_estimate("players").alias("week_players"),
            estimate_running_count(when(is_actual_week, col("players"))).alias(
                "season_players"
            ),
            estimate_running_count(col("players")).alias("all_time_players"),
        )
        .filter(is_actual_week)
    )
