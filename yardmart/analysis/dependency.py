"""Top-player dependency risk, summarized by position and by streak.

Both public functions take team-game rows with their insights and all ``top_player_*`` columns,
as returned by :func:`yardmart.operators.marts.with_insights`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from yardmart.functions.numbers import safe_divide
from yardmart.model import TEAM_GAME_KEY, TEAM_SEASON_KEY
from yardmart.operators.hot_keys import range_bucket_id
from yardmart.runtime import checkpoint


def dependency_by_position(insights: DataFrame) -> DataFrame:
    """Count team-games and dependency flags by season and top-player position, including null."""
    positions = insights.groupBy(
        "season", col("top_player_position").alias("position")
    ).agg(
        count("*").alias("team_weeks"),
        count_if("high_dependency_flag").alias("flagged_weeks"),
        avg("top_player_share").alias("avg_top_player_share"),
    )
    # After aggregation each season has one row per position, so window partitions are tiny.
    season_flag_count = F.sum("flagged_weeks").over(Window.partitionBy("season"))
    return positions.withColumn(
        "share_of_flags", safe_divide("flagged_weeks", season_flag_count)
    )


def dependency_streaks(insights: DataFrame, min_games: int = 3) -> DataFrame:
    """Find streaks of consecutive games in which a team was flagged for the same player.

    To avoid skew from a team with very many rows, runs are first computed within range buckets
    of its season. Only runs that already qualify as streaks or touch a bucket boundary are then
    merged across buckets.
    """
    games = checkpoint(
        insights.select(
            *TEAM_GAME_KEY,
            expr("if(high_dependency_flag, top_player_id, NULL) AS player_id"),
            lit(1).alias("games"),
            col("top_player_share").alias("shares"),
        )
    )
    is_streak = col("player_id").isNotNull() & (col("games") >= min_games)
    is_first_run = col("run") == 1
    is_boundary_run = col("stretch").isNotNull() & (is_first_run | col("is_last"))
    partition_cols = ["team", "season"]
    order_cols = ["week", "opponent"]
    bucket_id = range_bucket_id(games, partition_cols, order_cols)
    streaks = (
        games.withColumns(
            {"stretch": bucket_id, "first_week": games.week, "last_week": games.week}
        )
        .transform(
            _merge_runs, [*partition_cols, "stretch"], order_cols, adjacent=lit(True)
        )
        .filter(is_streak | is_boundary_run)
        .transform(
            _merge_runs, partition_cols, ["stretch", "run"], adjacent=is_first_run
        )
        .filter(is_streak)
    )
    return streaks.select(
        *TEAM_SEASON_KEY,
        row_number()
        .over(Window.partitionBy(*partition_cols).orderBy("run"))
        .alias("streak_no"),
        "player_id",
        "first_week",
        "last_week",
        "games",
        expr("shares / games AS avg_share"),
    )


def _merge_runs(
    runs: DataFrame, within: Sequence[str], order: Sequence[str], adjacent: Column
) -> DataFrame:
    """Merge each run into the previous one if ``adjacent`` is true and the player is the same.

    The ``run`` column numbers the merged runs from 1 in each ``within`` group, and ``is_last``
    marks the final one.
    """
    window = Window.partitionBy(*within).orderBy(*order)
    same_player = col("player_id").eqNullSafe(lag("player_id").over(window))
    extends_run = lag("games").over(window).isNotNull() & adjacent & same_player
    return (
        runs.withColumns(
            {"is_new": ~extends_run, "is_last": lead("games").over(window).isNull()}
        )
        .withColumn("run", count_if("is_new").over(window))
        .groupBy(*within, "run", "player_id")
        .agg(
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
            F.sum("games").alias("games"),
            F.sum("shares").alias("shares"),
            F.max("is_last").alias("is_last"),
        )
    )
