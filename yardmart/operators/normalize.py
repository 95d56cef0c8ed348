"""Normalize raw schedules and player statistics from any supported layout into the core tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, when
from pyspark.sql.types import StructType

from yardmart.model import GAMES, PLAYER_STATS, MEASURES, WEEK_KEY
from yardmart.operators import conform
from yardmart.operators.repeats import deduplicate_stats, distinct_rows
from yardmart.weeks import FIRST_WEEK, Weeks

# Feed aliases for core columns. If several columns map to one name, the leftmost is used.
GAME_ALIASES = {"gameday": "game_date"}
STATS_ALIASES = {"recent_team": "team", "opponent_team": "opponent"}
# Feed columns that take precedence for a core column, regardless of position.
PREFERRED_STATS_COLUMNS = {"player_display_name": "player_name"}


def official_total_yards() -> Column:
    """Return passing plus rushing yards. Adding receiving yards would double-count passes."""
    return expr("passing_yards + rushing_yards")


def require_week(stats: DataFrame) -> DataFrame:
    """Raise if the ``week`` column is missing, as rows would otherwise be counted in every week."""
    if "week" not in stats.columns:
        raise ValueError(
            f"Player statistics need a week column; found {stats.columns}."
        )
    return stats


def conform_games(schedule: DataFrame, weeks: Weeks | None = None) -> DataFrame:
    """Conform the schedule for ``weeks`` to the core schema, leaving IDs and duplicates as is."""
    return (
        schedule.transform(conform.rename_aliases, GAME_ALIASES)
        .transform(conform.keep_leftmost, GAMES.columns)
        .transform(conform.stamp_period, weeks)
        .transform(conform.conform_schema, GAMES.schema)
    )


def fill_game_ids(games: DataFrame, feed_columns: Sequence[str]) -> DataFrame:
    """Generate IDs from team codes in weeks where no game has one; leave other weeks unchanged."""
    away = "coalesce(away_team, 'None')" if "away_team" in feed_columns else "'AWAY'"
    home = "coalesce(home_team, 'None')" if "home_team" in feed_columns else "'HOME'"
    generated_id = expr(f"concat(season, '_W', week, '_', {away}, '_at_', {home})")
    if "game_id" not in feed_columns:
        return games.withColumn("game_id", generated_id)
    # At most 18 rows per season are broadcast; a window would put a whole week into one task.
    id_counts = games.groupBy(*WEEK_KEY).agg(count("game_id").alias("given_ids"))
    return (
        games.join(broadcast(id_counts), list(WEEK_KEY), "left")
        .withColumn(
            "game_id",
            when(col("given_ids") == 0, generated_id).otherwise(col("game_id")),
        )
        .select(*games.columns)
    )


def normalize_games(schedule: DataFrame, weeks: Weeks | None = None) -> DataFrame:
    """Build conformed, deduplicated rows of ``core_games``, generating IDs for weeks with none."""
    if "week" in schedule.columns:
        return distinct_rows(
            fill_game_ids(conform_games(schedule, weeks), schedule.columns)
        )
    # Every week gets the same games, so deduplicate a single week before replicating it.
    seasons = None if weeks is None else weeks.whole_seasons()
    single_week_df = distinct_rows(
        conform_games(schedule.withColumn("week", lit(FIRST_WEEK)), seasons)
    )
    games = conform.stamp_period(single_week_df.drop("week"), weeks).select(
        *GAMES.columns
    )
    return fill_game_ids(games, schedule.columns)


def resolve_stats_columns(stats: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Map feed columns to core column names, also keeping the passthrough columns in ``carry``."""
    return (
        require_week(stats)
        .transform(conform.prefer_columns, PREFERRED_STATS_COLUMNS)
        .transform(conform.rename_aliases, STATS_ALIASES)
        .transform(conform.keep_leftmost, [*PLAYER_STATS.columns, *carry])
    )


def cast_stats_columns(resolved_df: DataFrame) -> DataFrame:
    """Cast resolved stat lines to the full core schema, followed by any passthrough columns."""
    passthrough_fields = [
        field for field in resolved_df.schema if field.name not in PLAYER_STATS.columns
    ]
    return (
        conform.coerce_measures(resolved_df, MEASURES)
        .withColumn("player_total_yards_official", official_total_yards())
        .transform(
            conform.conform_schema,
            StructType([*PLAYER_STATS.schema, *passthrough_fields]),
        )
    )


def conform_player_stats(
    stats: DataFrame, weeks: Weeks | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Conform the statistics for ``weeks`` to the core schema without deduplicating or shuffling."""
    return cast_stats_columns(
        conform.stamp_period(resolve_stats_columns(stats, carry), weeks)
    )


def normalize_player_stats(stats: DataFrame, weeks: Weeks | None = None) -> DataFrame:
    """Build rows of ``core_player_game_stats``.

    Rows that are identical after conforming are deduplicated. A revised stat line differs from the
    original, so both are kept. Batch output is clustered by week, so a store can write it without
    repartitioning.
    """
    lines = conform_player_stats(stats, weeks)
    total_col = "player_total_yards_official"
    if lines.isStreaming:
        return distinct_rows(lines)
    return deduplicate_stats(lines.drop(total_col)).withColumn(
        total_col, official_total_yards()
    )
