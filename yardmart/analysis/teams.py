"""Team season aggregates: profiles, season-to-date rankings and defensive yards allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    struct,
)

from yardmart.functions.numbers import safe_divide
from yardmart.model import (
    DEFAULT_THRESHOLDS,
    TEAM_SEASON_KEY,
    TEAM_WEEK_KEY,
    WEEK_KEY,
    Thresholds,
)
from yardmart.operators.hot_keys import join_lookup
from yardmart.operators.ranking import rank_all


def season_profiles(
    mart: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate metrics per team and season, with the year-over-year change in average yards."""
    is_high_dependency = col("top_player_share") >= thresholds.high_dependency
    best_game = F.min(struct(-col("team_total_yards"), "week"))
    profiles = mart.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("games"),
        avg("team_total_yards").alias("avg_total_yards"),
        safe_divide(F.sum("team_pass_yards"), F.sum("team_total_yards")).alias(
            "pass_share"
        ),
        count_if(is_high_dependency).alias("high_dependency_games"),
        avg("rolling_std_total_yards").alias("avg_rolling_std"),
        best_game["week"].alias("best_week"),
    )
    prior_season_window = (
        Window.partitionBy("team").orderBy("season").rangeBetween(-1, -1)
    )
    yoy_change = col("avg_total_yards") - F.max("avg_total_yards").over(
        prior_season_window
    )
    return profiles.withColumn("season_change", yoy_change)


def season_to_date_ranking(metrics: DataFrame) -> DataFrame:
    """Rank teams each week by season-to-date average yards, with the week-over-week rank change.

    A team is ranked from its first game through the season's last played week. Its totals are
    forward-filled over bye weeks.
    """
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("week")
    running_totals = (
        metrics.groupBy(*TEAM_WEEK_KEY)
        .agg(count("*").alias("played"), F.sum("team_total_yards").alias("gained"))
        .withColumns(
            {
                "games": F.sum("played").over(season_window),
                "yards": F.sum("gained").over(season_window),
                "next_week": lead("week").over(season_window),
            }
        )
    )
    # Small enough to broadcast: one row per season.
    last_weeks = metrics.groupBy("season").agg(F.max("week").alias("last_week"))
    running_averages = running_totals.join(broadcast(last_weeks), "season").selectExpr(
        "season",
        "explode(sequence(week, coalesce(next_week - 1, last_week))) AS week",
        "team",
        "games",
        "yards / games AS avg_total_yards",
    )
    ranked = rank_all(running_averages, WEEK_KEY, [desc("avg_total_yards"), "team"])
    return ranked.withColumn(
        "places_gained", lag("rank").over(season_window) - col("rank")
    )


def defense_yards_allowed(metrics: DataFrame) -> DataFrame:
    """Compare each team's yards allowed per season with its opponents' averages against others.

    Each offense's baseline is a leave-one-out average, computed by subtracting its games against
    this defense from its season totals. This avoids a game-level self-join.
    """
    matchups = metrics.groupBy(*TEAM_SEASON_KEY, "opponent").agg(
        count("*").alias("games"),
        F.sum("team_pass_yards").alias("passing"),
        F.sum("team_rush_yards").alias("rushing"),
    )
    offense_totals = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("all_games"), expr("sum(passing + rushing) AS all_yards")
    )
    baseline_yards = expr(
        "try_divide(all_yards - passing - rushing, all_games - games)"
    )
    games_with_baseline = expr("sum(games) FILTER (WHERE usual IS NOT NULL)")
    return (
        join_lookup(matchups, offense_totals, TEAM_SEASON_KEY)
        .withColumn("usual", baseline_yards)
        .groupBy("season", col("opponent").alias("team"))
        .agg(
            F.sum("games").alias("games"),
            F.sum("passing").alias("pass_yards_allowed"),
            F.sum("rushing").alias("rush_yards_allowed"),
            expr("sum(passing + rushing) / sum(games) AS avg_yards_allowed"),
            (expr("sum(usual * games)") / games_with_baseline).alias(
                "avg_yards_expected"
            ),
        )
    )
