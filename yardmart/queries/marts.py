"""Queries for team metrics and derived marts across every regular season in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.model import INSIGHTS, TEAM_GAME_KEY
from yardmart.operators import marts
from yardmart.plans.pack import publish_view
from yardmart.queries.core import PLAYER_STATS_SQL
from yardmart.queries.inputs import build_feed_marts, create_mart_store
from yardmart.runtime import checkpoint


def team_week_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum yards and touchdowns per team and game from deduplicated player stats."""
    return build_feed_marts(spark, sf_dir).metrics()


METRICS_FROM_STATS_SQL = """
SELECT season, week, team, opponent,
    sum(passing_yards)::BIGINT AS team_pass_yards,
    sum(rushing_yards)::BIGINT AS team_rush_yards,
    sum(receiving_yards)::BIGINT AS team_receiving_yards,
    sum(passing_tds)::BIGINT AS team_pass_tds,
    sum(rushing_tds)::BIGINT AS team_rush_tds,
    sum(receiving_tds)::BIGINT AS team_receiving_tds,
    sum(player_total_yards_official)::BIGINT AS team_total_yards
FROM lines
WHERE team IS NOT NULL AND opponent IS NOT NULL
GROUP BY season, week, team, opponent
"""
METRICS_SQL = f"WITH lines AS ({PLAYER_STATS_SQL}) {METRICS_FROM_STATS_SQL}"


def top_player(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the player stat row with the most official yards for each team and week."""
    return build_feed_marts(spark, sf_dir).top_players()


TOP_PLAYERS_FROM_STATS_SQL = """
SELECT season, week, team, player_id AS top_player_id, player_name AS top_player_name,
    position AS top_player_position, player_total_yards_official AS top_player_yards
FROM lines
WHERE team IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY season, week, team
    ORDER BY player_total_yards_official DESC,
        player_id NULLS LAST, player_name NULLS LAST, position NULLS LAST
)
"""
TOP_PLAYERS_SQL = f"WITH lines AS ({PLAYER_STATS_SQL}) {TOP_PLAYERS_FROM_STATS_SQL}"

# All metrics and derived columns per team and game. Most other statements select from this query.
TEAM_GAMES_FROM_STATS_SQL = f"""
SELECT *,
    team_pass_yards / nullif(team_total_yards, 0) + 0.0 AS pass_share,
    top_player_yards / nullif(team_total_yards, 0) + 0.0 AS top_player_share,
    coalesce(top_player_share >= 0.45, false) AS high_dependency_flag,
    stddev_samp(team_total_yards) OVER (games ROWS 2 PRECEDING) AS rolling_std_total_yards,
    lag(team_total_yards) OVER games AS prev_week_yards,
    team_total_yards - prev_week_yards AS wow_change
FROM ({METRICS_FROM_STATS_SQL})
JOIN ({TOP_PLAYERS_FROM_STATS_SQL}) USING (season, week, team)
WINDOW games AS (PARTITION BY season, team ORDER BY week, opponent)
"""
TEAM_GAMES_SQL = f"WITH lines AS ({PLAYER_STATS_SQL}) {TEAM_GAMES_FROM_STATS_SQL}"


def pass_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yardage and the passing share of total yards per team and game."""
    return build_feed_marts(spark, sf_dir).yards()


PASS_SHARES_SQL = f"""
SELECT season, week, team, opponent, team_pass_yards, team_rush_yards, team_total_yards, pass_share
FROM ({TEAM_GAMES_SQL})
"""


def join_top_player(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each team's game metrics with its top player of the week."""
    totals = checkpoint(build_feed_marts(spark, sf_dir).totals())
    return marts.join_top_player(marts.select_metrics(totals), totals)


METRICS_WITH_TOP_PLAYER_SQL = f"""
SELECT * FROM ({METRICS_SQL}) LEFT JOIN ({TOP_PLAYERS_SQL}) USING (season, week, team)
"""


def top_player_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top player's share of total yards per team and game."""
    insights = build_feed_marts(spark, sf_dir).insights()
    return insights.select(
        *TEAM_GAME_KEY, "top_player_yards", "team_total_yards", "top_player_share"
    )


TOP_PLAYER_SHARES_SQL = f"""
SELECT season, week, team, opponent, top_player_yards, team_total_yards, top_player_share
FROM ({TEAM_GAMES_SQL})
"""


def dependency_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top player's ID and the high-dependency flag per team and game."""
    insights = build_feed_marts(spark, sf_dir).insights()
    return insights.select(*TEAM_GAME_KEY, "top_player_id", "high_dependency_flag")


DEPENDENCY_FLAGS_SQL = f"""
SELECT season, week, team, opponent, top_player_id, high_dependency_flag FROM ({TEAM_GAMES_SQL})
"""


def team_week_insights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the insights mart: pass share, top player, top player share and the dependency flag."""
    return build_feed_marts(spark, sf_dir).insights().select(*INSIGHTS.columns)


INSIGHTS_SQL = f"""
SELECT season, week, team, opponent, team_total_yards, pass_share,
    top_player_name, top_player_yards, top_player_share, high_dependency_flag
FROM ({TEAM_GAMES_SQL})
"""


def rolling_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the volatility mart: the rolling three-game standard deviation of team total yards."""
    return marts.compute_rolling_volatility(
        checkpoint(build_feed_marts(spark, sf_dir).yards())
    )


VOLATILITY_SQL = f"""
SELECT season, week, team, opponent, rolling_std_total_yards FROM ({TEAM_GAMES_SQL})
"""


def join_volatility_opponent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return non-null volatility with the opponent and total yards of each window's last game.

    Volatility is keyed by team and game, which includes the opponent, so no join is needed.
    """
    return (
        build_feed_marts(spark, sf_dir)
        .volatility()
        .filter("rolling_std_total_yards IS NOT NULL")
        .select(*TEAM_GAME_KEY, "team_total_yards", "rolling_std_total_yards")
    )


VOLATILITY_WITH_OPPONENT_SQL = f"""
SELECT season, week, team, opponent, team_total_yards, rolling_std_total_yards
FROM ({TEAM_GAMES_SQL})
WHERE rolling_std_total_yards IS NOT NULL
"""


def period_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's change in total yards since its previous game."""
    return marts.compute_period_change(
        checkpoint(build_feed_marts(spark, sf_dir).yards())
    )


PERIOD_CHANGES_SQL = f"""
SELECT season, week, team, opponent, team_total_yards, prev_week_yards, wow_change
FROM ({TEAM_GAMES_SQL})
WHERE prev_week_yards IS NOT NULL
"""


def season_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the game count and average total yards per team and season."""
    return marts.season_average(build_feed_marts(spark, sf_dir).yards())


SEASON_AVERAGES_SQL = f"""
SELECT season, team, count(*) AS games, sum(team_total_yards) / count(*) AS avg_total_yards
FROM ({METRICS_SQL})
GROUP BY season, team
"""


def mart_team_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three mart tables and publish the SQL view ``mart_team_week`` over them."""
    store, _ = create_mart_store(spark, sf_dir)
    return publish_view(store)


MART_FROM_STATS_SQL = f"""
SELECT season, week, team, opponent, team_total_yards, team_pass_yards, team_rush_yards,
    pass_share, top_player_name, top_player_yards, top_player_share, rolling_std_total_yards
FROM ({TEAM_GAMES_FROM_STATS_SQL})
"""
MART_SQL = f"WITH lines AS ({PLAYER_STATS_SQL}) {MART_FROM_STATS_SQL}"
