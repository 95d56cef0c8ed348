"""Game results derived from the schedule: completed games, box scores and standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, least, struct, when

from yardmart.functions.numbers import safe_divide
from yardmart.model import GAME_KEY, TEAM_GAME_KEY, TEAM_SEASON_KEY, WEEK_KEY
from yardmart.weeks import is_regular_season


def scheduled_team_games(schedule: DataFrame) -> DataFrame:
    """Return one row per team for each regular-season game with both teams set, played or not."""
    return (
        schedule.filter(is_regular_season())
        .filter("home_team IS NOT NULL AND away_team IS NOT NULL")
        .selectExpr(
            *WEEK_KEY,
            "stack(2, home_team, away_team, away_team, home_team) AS (team, opponent)",
        )
    )


def _filter_completed_games(schedule: DataFrame) -> DataFrame:
    """Filter to regular-season schedule rows with two distinct teams and non-null scores."""
    return (
        schedule.filter(is_regular_season())
        .filter(
            "home_team != away_team AND home_score IS NOT NULL AND away_score IS NOT NULL"
        )
        .select(*GAME_KEY, struct("home_score", "away_score").alias("score"))
    )


def played_games(schedule: DataFrame) -> DataFrame:
    """Return completed games, deduplicated by keeping the row with the highest home score."""
    games = (
        _filter_completed_games(schedule)
        .groupBy(*GAME_KEY)
        .agg(F.max("score").alias("score"))
    )
    return games.select(*GAME_KEY, "score.*")


def unpivot_games(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team: ``team``, ``opponent``, ``scored``, ``conceded``."""
    return games.selectExpr(
        *WEEK_KEY,
        """
        stack(2,
            home_team, away_team, true, home_score, away_score,
            away_team, home_team, false, away_score, home_score
        ) AS (team, opponent, at_home, scored, conceded)
        """,
    )


def result() -> Column:
    """Encode a team's game result as 1 for a win, 0.5 for a draw and 0 for a loss."""
    scored = col("scored")
    conceded = col("conceded")
    return when(scored > conceded, 1.0).when(scored == conceded, 0.5).otherwise(0.0)


def box_scores(schedule: DataFrame, yards: DataFrame) -> DataFrame:
    """Return completed games with each team's total yards and pass share, null where missing.

    ``yards`` holds ``team_pass_yards`` and ``team_total_yards`` per team and game, as totals or
    partial sums. Scores and yards are unioned and aggregated per team pair and week. This replaces
    two outer joins with one shuffle, and also works on streams, where an outer join would require
    a watermark.
    """
    home_scores = _filter_completed_games(schedule).toDF(*TEAM_GAME_KEY, "score")
    team_yards = yards.select(*TEAM_GAME_KEY, "team_pass_yards", "team_total_yards")

    def aggregate_team_stats(team_filter: Column) -> Column:
        total_yards = F.sum(when(team_filter, col("team_total_yards")))
        pass_yards = F.sum(when(team_filter, col("team_pass_yards")))
        return struct(
            F.max(when(team_filter, col("score"))).alias("score_at_home"),
            total_yards.alias("total_yards"),
            safe_divide(pass_yards, total_yards).alias("pass_share"),
        )

    pair_key = [
        least("team", "opponent").alias("one"),
        greatest("team", "opponent").alias("other"),
    ]
    is_first_team = col("team") < col("opponent")
    return (
        home_scores.unionByName(team_yards, allowMissingColumns=True)
        .groupBy(*pair_key, *WEEK_KEY)
        .agg(
            aggregate_team_stats(is_first_team).alias("its_side"),
            aggregate_team_stats(~is_first_team).alias("other_side"),
        )
        .selectExpr(
            *WEEK_KEY,
            """
            stack(2,
                one, other, its_side, other_side,
                other, one, other_side, its_side
            ) AS (home_team, away_team, home, away)
            """,
        )
        .filter("home.score_at_home IS NOT NULL")
        .selectExpr(
            *GAME_KEY,
            "home.score_at_home.*",
            "home.total_yards AS home_total_yards",
            "away.total_yards AS away_total_yards",
            "home.pass_share AS home_pass_share",
            "away.pass_share AS away_pass_share",
        )
    )


def standings(games: DataFrame, averages: DataFrame) -> DataFrame:
    """Aggregate wins, losses, draws and points per team and season, and join average yards."""
    team_records = (
        unpivot_games(games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("count_if(scored > conceded) AS wins"),
            expr("count_if(scored < conceded) AS losses"),
            expr("count_if(scored = conceded) AS draws"),
            F.sum("scored").alias("points_for"),
            F.sum("conceded").alias("points_against"),
            avg(result()).alias("win_share"),
        )
    )
    avg_yards = averages.select(*TEAM_SEASON_KEY, "avg_total_yards")
    return team_records.join(avg_yards, list(TEAM_SEASON_KEY), "left")
