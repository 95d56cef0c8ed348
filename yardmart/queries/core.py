"""Queries that build core tables from current and archive feeds, plus the intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.model import GAMES, MEASURES, TEAM_GAME_KEY, WEEK_KEY
from yardmart.operators import conform, normalize, repeats
from yardmart.queries.inputs import game_schedule, player_stats
from yardmart.sources.feeds import read_table

IS_NUMBER_SQL = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
COERCE_INTEGER_SQL = (
    f"CASE WHEN {IS_NUMBER_SQL} THEN trunc({{0}}::DOUBLE)::BIGINT ELSE 0 END"
)
GENERATED_GAME_ID_SQL = """
printf('%d_W%d_%s_at_%s', season, week, coalesce(away_team, 'None'), coalesce(home_team, 'None'))
"""


def scan_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read raw regular-season schedule rows, with the week filter pushed down to the scan."""
    return conform.stamp_period(game_schedule(spark, sf_dir))


REGULAR_SCHEDULE_SQL = "SELECT * FROM game_schedule WHERE week BETWEEN 1 AND 18"


def scan_player_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read raw regular-season player stats. Fails if the feed has no week column."""
    return conform.stamp_period(normalize.require_week(player_stats(spark, sf_dir)))


REGULAR_STATS_SQL = "SELECT * FROM player_stats WHERE week BETWEEN 1 AND 18"


def rename_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename schedule columns to their canonical names."""
    return conform.rename_aliases(game_schedule(spark, sf_dir), normalize.GAME_ALIASES)


RENAMED_SCHEDULE_SQL = "SELECT * RENAME (gameday AS game_date) FROM game_schedule"


def prefer_display_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the short player name with the display name, even when the display name is null."""
    return conform.prefer_columns(
        player_stats(spark, sf_dir), normalize.PREFERRED_STATS_COLUMNS
    )


FULL_NAME_STATS_SQL = """
SELECT * EXCLUDE (player_name) RENAME (player_display_name AS player_name) FROM player_stats
"""


def drop_repeated_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the archive's core columns without casting, keeping the first of two team columns."""
    return normalize.resolve_stats_columns(read_table(spark, sf_dir, "archive_stats"))


RESOLVED_ARCHIVE_SQL = """
SELECT season, week, recent_team AS team, opponent, player_id, player_name,
    passing_yards, passing_tds, rushing_yards, rushing_tds, receptions, receiving_yards
FROM archive_stats
"""


def coerce_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coerce all eight measures to integers for every archive row."""
    coerced_stats = conform.coerce_measures(
        read_table(spark, sf_dir, "archive_stats"), MEASURES
    )
    return coerced_stats.select(*WEEK_KEY, "player_id", *MEASURES)


ARCHIVE_MEASURE_COLUMNS_SQL = f"""
{COERCE_INTEGER_SQL.format("passing_yards")} AS passing_yards,
{COERCE_INTEGER_SQL.format("passing_tds")} AS passing_tds,
0::BIGINT AS rushing_attempts,
{COERCE_INTEGER_SQL.format("rushing_yards")} AS rushing_yards,
{COERCE_INTEGER_SQL.format("rushing_tds")} AS rushing_tds,
{COERCE_INTEGER_SQL.format("receptions")} AS receptions,
{COERCE_INTEGER_SQL.format("receiving_yards")} AS receiving_yards,
0::BIGINT AS receiving_tds
"""
ARCHIVE_MEASURES_SQL = f"""
SELECT season, week, player_id, {ARCHIVE_MEASURE_COLUMNS_SQL} FROM archive_stats
"""


def stamp_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the archive schedule, which has no week column, across all regular-season weeks."""
    return conform.stamp_period(read_table(spark, sf_dir, "archive_schedule"))


EXPLODED_SCHEDULE_SQL = (
    "SELECT *, unnest(range(1, 19))::INT AS week FROM archive_schedule"
)


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the archive schedule to the core columns and order, filling missing ones with null."""
    return conform.conform_schema(
        read_table(spark, sf_dir, "archive_schedule"), GAMES.schema
    )


CONFORMED_SCHEDULE_SQL = """
SELECT season, NULL::INT AS week, NULL::VARCHAR AS game_id, game_date, home_team, away_team,
    NULL::INT AS home_score, NULL::INT AS away_score
FROM archive_schedule
"""


def fallback_game_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return regular-season schedule rows, generating IDs from team codes for weeks with no IDs."""
    schedule = game_schedule(spark, sf_dir)
    return normalize.fill_game_ids(normalize.conform_games(schedule), schedule.columns)


SCHEDULE_ROWS_SQL = f"""
SELECT season, week, game_id,
    CASE WHEN regexp_full_match(gameday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_cast(gameday AS DATE) END AS game_date,
    home_team, away_team, home_score, away_score
FROM ({REGULAR_SCHEDULE_SQL})
"""
SCHEDULE_ROWS_WITH_IDS_SQL = f"""
SELECT * REPLACE (
    if(count(game_id) OVER (PARTITION BY season, week) = 0, {GENERATED_GAME_ID_SQL}, game_id) AS game_id
)
FROM ({SCHEDULE_ROWS_SQL})
"""


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the conformed schedule rows, leaving the source game IDs unchanged."""
    return repeats.distinct_rows(normalize.conform_games(game_schedule(spark, sf_dir)))


DISTINCT_SCHEDULE_ROWS_SQL = f"SELECT DISTINCT * FROM ({SCHEDULE_ROWS_SQL})"


def official_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published stat row's yards and official total, which excludes receiving yards."""
    yard_columns = [
        "passing_yards",
        "rushing_yards",
        "receiving_yards",
        "player_total_yards_official",
    ]
    return normalize.conform_player_stats(player_stats(spark, sf_dir)).select(
        *TEAM_GAME_KEY, "player_id", *yard_columns
    )


MEASURE_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, 0)::BIGINT AS {name}" for name in MEASURES
)
PUBLISHED_STATS_SQL = f"""
SELECT * EXCLUDE (published_at), passing_yards + rushing_yards AS player_total_yards_official,
    published_at
FROM (
    SELECT season, week, game_id, team, opponent_team AS opponent, player_id,
        player_display_name AS player_name, position, {MEASURE_COLUMNS_SQL}, published_at
    FROM ({REGULAR_STATS_SQL})
)
"""
OFFICIAL_TOTALS_SQL = f"""
SELECT season, week, team, opponent, player_id,
    passing_yards, rushing_yards, receiving_yards, player_total_yards_official
FROM ({PUBLISHED_STATS_SQL})
"""


def normalize_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the current schedule feed into the core games table."""
    return normalize.normalize_games(game_schedule(spark, sf_dir))


GAMES_SQL = f"SELECT DISTINCT * FROM ({SCHEDULE_ROWS_WITH_IDS_SQL})"


def normalize_weekless_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the archive schedule (no weeks, IDs or scores) into the core games table."""
    return normalize.normalize_games(read_table(spark, sf_dir, "archive_schedule"))


ARCHIVE_GAMES_SQL = f"""
SELECT DISTINCT season, week, {GENERATED_GAME_ID_SQL} AS game_id, game_date, home_team, away_team,
    NULL::INT AS home_score, NULL::INT AS away_score
FROM ({EXPLODED_SCHEDULE_SQL})
"""


def normalize_player_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the current stats feed into the core player stats table."""
    return normalize.normalize_player_stats(player_stats(spark, sf_dir))


PLAYER_STATS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (published_at) FROM ({PUBLISHED_STATS_SQL})"
)


def normalize_archive_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the archive (legacy names, string measures) into the core player stats table."""
    return normalize.normalize_player_stats(read_table(spark, sf_dir, "archive_stats"))


ARCHIVE_PLAYER_STATS_SQL = f"""
SELECT DISTINCT *, passing_yards + rushing_yards AS player_total_yards_official
FROM (
    SELECT season, week, NULL::VARCHAR AS game_id, recent_team AS team, opponent, player_id,
        player_name, NULL::VARCHAR AS position, {ARCHIVE_MEASURE_COLUMNS_SQL}
    FROM archive_stats
    WHERE week BETWEEN 1 AND 18
)
"""
