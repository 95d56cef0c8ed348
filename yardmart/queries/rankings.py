"""The ten weekly and season ranking queries, and the query pack that runs them against a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.operators import leaderboards
from yardmart.plans.pack import publish_view, run_pack
from yardmart.queries.inputs import (
    CURRENT_SEASON,
    CURRENT_WEEK,
    build_feed_marts,
    create_mart_store,
)
from yardmart.queries.marts import MART_SQL, PERIOD_CHANGES_SQL, SEASON_AVERAGES_SQL
from yardmart.runtime import checkpoint
from yardmart.weeks import Weeks

WEEKLY_RANK_SQL = """
season, week,
row_number() OVER (PARTITION BY season, week ORDER BY {}, team, opponent)::INT AS rank
"""


def top_offenses_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams with the most total yards each week."""
    return leaderboards.top_offenses_week(build_feed_marts(spark, sf_dir).yards())


TOP_OFFENSES_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("team_total_yards DESC")}, team, opponent, team_total_yards
FROM ({MART_SQL})
QUALIFY rank <= 10
"""


def top_offenses_season_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams with the highest average total yards each season."""
    return leaderboards.top_offenses_season_avg(build_feed_marts(spark, sf_dir).yards())


TOP_SEASON_AVERAGES_SQL = f"""
SELECT season,
    row_number() OVER (PARTITION BY season ORDER BY avg_total_yards DESC, team)::INT AS rank,
    team, avg_total_yards
FROM ({SEASON_AVERAGES_SQL})
QUALIFY rank <= 10
"""


def most_consistent_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams with the lowest rolling standard deviation of total yards each week."""
    return leaderboards.most_consistent_week(
        build_feed_marts(spark, sf_dir).volatility()
    )


MOST_CONSISTENT_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("round(rolling_std_total_yards, 6)")},
    team, rolling_std_total_yards
FROM ({MART_SQL})
WHERE rolling_std_total_yards IS NOT NULL
QUALIFY rank <= 10
"""


def most_volatile_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams with the highest rolling standard deviation of total yards each week."""
    return leaderboards.most_volatile_week(build_feed_marts(spark, sf_dir).volatility())


MOST_VOLATILE_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("round(rolling_std_total_yards, 6) DESC")},
    team, rolling_std_total_yards
FROM ({MART_SQL})
WHERE rolling_std_total_yards IS NOT NULL
QUALIFY rank <= 10
"""


def high_dependency_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams with the highest top player share of total yards each week."""
    return leaderboards.high_dependency_week(build_feed_marts(spark, sf_dir).insights())


HIGH_DEPENDENCY_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("top_player_share DESC")},
    team, opponent, top_player_name, top_player_yards, top_player_share
FROM ({MART_SQL})
WHERE top_player_share IS NOT NULL
QUALIFY rank <= 10
"""


def most_balanced_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams whose pass share is closest to 50% each week."""
    return leaderboards.most_balanced_week(build_feed_marts(spark, sf_dir).yards())


MOST_BALANCED_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("abs(pass_share - 0.5)")}, team, opponent, pass_share
FROM ({MART_SQL})
WHERE pass_share IS NOT NULL
QUALIFY rank <= 10
"""


def one_dimensional_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten teams whose pass share is farthest from 50% each week."""
    return leaderboards.one_dimensional_week(build_feed_marts(spark, sf_dir).yards())


ONE_DIMENSIONAL_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("abs(pass_share - 0.5) DESC")}, team, opponent, pass_share
FROM ({MART_SQL})
WHERE pass_share IS NOT NULL
QUALIFY rank <= 10
"""


def top_player_impact_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten players with the largest share of their team's total yards each week."""
    return leaderboards.top_player_impact_week(
        build_feed_marts(spark, sf_dir).insights()
    )


TOP_PLAYER_IMPACT_SQL = (
    f"SELECT * EXCLUDE (top_player_yards) FROM ({HIGH_DEPENDENCY_SQL})"
)


def biggest_wow_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twenty largest absolute game-to-game changes in total yards each season."""
    return leaderboards.biggest_wow_change(
        checkpoint(build_feed_marts(spark, sf_dir).yards())
    )


BIGGEST_CHANGES_SQL = f"""
SELECT season,
    row_number() OVER (
        PARTITION BY season ORDER BY abs(wow_change) DESC, team, week, opponent
    )::INT AS rank,
    team, week, team_total_yards, prev_week_yards, wow_change
FROM ({PERIOD_CHANGES_SQL})
QUALIFY rank <= 20
"""


def summary_pack_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all teams by total yards each week, with pass share, top player share and volatility."""
    return leaderboards.summary_pack_week(build_feed_marts(spark, sf_dir).team_weeks())


WEEK_SUMMARY_SQL = f"""
SELECT {WEEKLY_RANK_SQL.format("team_total_yards DESC")}, team, opponent,
    team_total_yards, pass_share, top_player_name, top_player_share, rolling_std_total_yards
FROM ({MART_SQL})
"""


def period_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the marts for the full feed, then read the current week from the view.

    Partition pruning limits the scan to that week on both sides of the view's joins.
    """
    store, _ = create_mart_store(spark, sf_dir)
    return publish_view(store).filter(
        Weeks.of(CURRENT_SEASON, CURRENT_WEEK).condition()
    )


CURRENT_SEASON_SQL = f"season = {CURRENT_SEASON}"
CURRENT_WEEK_SQL = f"season = {CURRENT_SEASON} AND week = {CURRENT_WEEK}"
CURRENT_MART_SQL = f"SELECT * FROM ({MART_SQL}) WHERE {CURRENT_WEEK_SQL}"


def query_pack_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the marts, run all ten queries on the view for the current week and combine results."""
    store, _ = create_mart_store(spark, sf_dir)
    pack_run = run_pack(spark, store.root, CURRENT_SEASON, CURRENT_WEEK)
    pack_run.raise_failures()
    return pack_run.gathered()


PACK_RESULTS_SQL = f"""
SELECT 'top_offenses_week' AS query_name, rank, team, team_total_yards::DOUBLE AS value
FROM ({TOP_OFFENSES_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'top_offenses_season_avg', rank, team, avg_total_yards
FROM ({TOP_SEASON_AVERAGES_SQL}) WHERE {CURRENT_SEASON_SQL}
UNION ALL SELECT 'most_consistent_week', rank, team, rolling_std_total_yards
FROM ({MOST_CONSISTENT_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'most_volatile_week', rank, team, rolling_std_total_yards
FROM ({MOST_VOLATILE_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'high_dependency_week', rank, team, top_player_share
FROM ({HIGH_DEPENDENCY_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'most_balanced_week', rank, team, pass_share
FROM ({MOST_BALANCED_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'one_dimensional_week', rank, team, pass_share
FROM ({ONE_DIMENSIONAL_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'top_player_impact_week', rank, team, top_player_share
FROM ({TOP_PLAYER_IMPACT_SQL}) WHERE {CURRENT_WEEK_SQL}
UNION ALL SELECT 'biggest_wow_change', rank, team, wow_change
FROM ({BIGGEST_CHANGES_SQL}) WHERE {CURRENT_SEASON_SQL}
UNION ALL SELECT 'summary_pack_week', rank, team, team_total_yards
FROM ({WEEK_SUMMARY_SQL}) WHERE {CURRENT_WEEK_SQL}
"""
