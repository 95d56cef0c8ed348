"""Ratings, sketches and ML models. Models are trained on seasons before the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.analysis import sketches
from yardmart.analysis.games import played_games
from yardmart.analysis.teams import season_profiles
from yardmart.models import adjusted_yards
from yardmart.models.elo import elo_ratings
from yardmart.models.game_winner import predict_winners
from yardmart.models.offense_styles import cluster_styles
from yardmart.models.positions import infer_positions
from yardmart.models.team_groups import find_connected_components
from yardmart.models.yard_forecast import forecast_yards
from yardmart.operators.normalize import normalize_player_stats
from yardmart.queries.audits import SCHEDULED_TEAM_GAMES_SQL
from yardmart.queries.inputs import (
    CURRENT_SEASON,
    create_empty_store,
    build_feed_marts,
    game_schedule,
    player_stats,
)


def opponent_adjusted_yards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's yards gained and allowed per game, adjusted for opponent strength."""
    return adjusted_yards.opponent_adjusted_yards(
        build_feed_marts(spark, sf_dir).yards()
    )


def team_elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's Elo rating before and after every week it played."""
    return elo_ratings(played_games(game_schedule(spark, sf_dir)))


def comparable_team_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group teams by connected component of each season's schedule graph."""
    return find_connected_components(game_schedule(spark, sf_dir))


TEAM_GROUPS_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT season, team, opponent FROM ({SCHEDULED_TEAM_GAMES_SQL})),
reach AS (
    SELECT season, team, team AS reached FROM links
    UNION
    SELECT reach.season, reach.team, links.opponent
    FROM reach JOIN links ON links.season = reach.season AND links.team = reach.reached
)
SELECT season, team, min(reached) AS group_team, count(*) AS group_size
FROM reach
GROUP BY season, team
"""


def approx_metric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-season quantiles of the mart metrics for comparison with the thresholds."""
    return sketches.metric_quantiles(build_feed_marts(spark, sf_dir).team_weeks())


def approx_distinct_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store weekly player sketches and estimate running distinct counts from the sketches alone."""
    store = create_empty_store(spark)
    weekly_sketches = sketches.weekly_player_sketches(player_stats(spark, sf_dir))
    store.replace_present(sketches.PLAYER_SKETCHES, weekly_sketches)
    return sketches.running_player_counts(store.read(sketches.PLAYER_SKETCHES))


def forecast_team_yards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast current-season team-game yards from earlier weeks, alongside the actual values."""
    return forecast_yards(build_feed_marts(spark, sf_dir).yards(), CURRENT_SEASON)


def predict_game_winner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the home win probability for each current-season game, alongside the actual result."""
    games = played_games(game_schedule(spark, sf_dir))
    return predict_winners(
        games, build_feed_marts(spark, sf_dir).yards(), CURRENT_SEASON
    )


def cluster_offense_styles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster team-seasons into four offensive styles by yardage and pass share."""
    return cluster_styles(season_profiles(build_feed_marts(spark, sf_dir).team_weeks()))


def infer_player_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each current-season player's position from their stats, alongside the listed one."""
    return infer_positions(
        normalize_player_stats(player_stats(spark, sf_dir)), CURRENT_SEASON
    )
