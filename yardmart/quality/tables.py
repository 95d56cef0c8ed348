"""Grain, consistency and schedule reconciliation checks for the core tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    trim,
    upper,
    when,
    xxhash64,
)

from yardmart.analysis.games import scheduled_team_games
from yardmart.model import (
    GAMES,
    PLAYER_STATS,
    METRICS,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    TEAM_WEEK_KEY,
    WEEK_KEY,
)
from yardmart.operators.hot_keys import join_lookup
from yardmart.operators.repeats import MAX_BROADCAST_KEYS
from yardmart.runtime import checkpoint


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return non-null values of the ``key`` column that occur more than once in a week."""
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(*WEEK_KEY, col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_grain_violations(
    games: DataFrame, lines: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return games, players and teams with more than one row per week in their core table."""
    checks = [
        (GAMES, games, "game_id"),
        (PLAYER_STATS, lines, "player_id"),
        (METRICS, metrics, "team"),
    ]
    violations = [
        find_duplicate_keys(df, key).select(lit(table.name).alias("table_name"), "*")
        for table, df, key in checks
    ]
    return reduce(DataFrame.union, violations)


def reconcile_schedule(schedule: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return team-games that appear in the schedule or the stats, but not both.

    ``problem`` is ``no_stats`` if the stats are missing, ``wrong_opponent`` if the team was
    scheduled against a different opponent that week, or ``not_scheduled`` if it had no game.
    """
    team_games = scheduled_team_games(schedule)
    scheduled_games = team_games.distinct().withColumn("side_scheduled", lit(True))
    scheduled_teams = (
        team_games.select(*TEAM_WEEK_KEY)
        .distinct()
        .withColumn("team_scheduled", lit(True))
    )
    problem = (
        when(col("side_scheduled"), "no_stats")
        .when(col("team_scheduled"), "wrong_opponent")
        .otherwise("not_scheduled")
    )
    return (
        scheduled_games.join(
            metrics.select(*TEAM_GAME_KEY, "team_total_yards"),
            list(TEAM_GAME_KEY),
            "full",
        )
        .filter("side_scheduled IS NULL OR team_total_yards IS NULL")
        .transform(join_lookup, scheduled_teams, TEAM_WEEK_KEY, "left")
        .select(*TEAM_GAME_KEY, problem.alias("problem"), "team_total_yards")
    )


def reconcile_passes(metrics: DataFrame) -> DataFrame:
    """Return team-games with a passing/receiving mismatch, a sign of missing or duplicate rows."""
    return metrics.selectExpr(
        *TEAM_GAME_KEY,
        "team_pass_yards",
        "team_receiving_yards",
        "team_pass_yards - team_receiving_yards AS yard_gap",
        "team_pass_tds - team_receiving_tds AS td_gap",
    ).filter("yard_gap != 0 OR td_gap != 0")


def filter_variant_candidates(schedule: DataFrame, lines: DataFrame) -> DataFrame:
    """Prefilter player stats to a superset of the rows :func:`find_team_code_variants` needs.

    Hashes of team codes missing from the schedule are broadcast to drop other rows before any
    shuffle. If there are too many codes to broadcast, the input is returned unfiltered.
    """
    code_hash = xxhash64(*TEAM_SEASON_KEY)
    scheduled_teams = scheduled_team_games(schedule).select(*TEAM_SEASON_KEY).distinct()
    unmatched_teams = (
        lines.select(*TEAM_SEASON_KEY)
        .distinct()
        .join(scheduled_teams, list(TEAM_SEASON_KEY), "anti")
    )
    unmatched_hashes = checkpoint(
        unmatched_teams.select(code_hash.alias("unknown_code"))
    )
    if unmatched_hashes.count() > MAX_BROADCAST_KEYS:
        return lines
    return lines.join(
        broadcast(unmatched_hashes), code_hash == col("unknown_code"), "semi"
    )


def find_team_code_variants(schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Return team codes in the stats but not the schedule, with team-game counts and total yards.

    Codes are matched exactly everywhere else, so a padded or lowercase variant is treated as a
    separate team. ``likely_team`` is the scheduled code that matches after trimming and
    uppercasing: the minimum if several match, or null if none do. ``totals`` holds team-game
    totals, where a team's rows with a null opponent in a week also count as one team-game.
    """
    scheduled_teams = scheduled_team_games(schedule).select(*TEAM_SEASON_KEY).distinct()
    normalized_code = upper(trim("team"))
    team_lookup = scheduled_teams.groupBy(
        "season", normalized_code.alias("folded")
    ).agg(F.min("team").alias("likely_team"))
    return (
        totals.groupBy(*TEAM_SEASON_KEY)
        .agg(count("*").alias("sides"), F.sum("team_total_yards").alias("total_yards"))
        .join(scheduled_teams, list(TEAM_SEASON_KEY), "anti")
        .withColumn("folded", normalized_code)
        .join(team_lookup, ["season", "folded"], "left")
        .select(*TEAM_SEASON_KEY, "likely_team", "sides", "total_yards")
    )
