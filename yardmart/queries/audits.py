"""Data-quality checks over the whole feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.marts import YARD_SUMS, aggregate_team_week_metrics
from yardmart.operators.normalize import normalize_games, normalize_player_stats
from yardmart.quality import feeds, tables
from yardmart.queries.core import (
    GAMES_SQL,
    IS_NUMBER_SQL,
    PLAYER_STATS_SQL,
    PUBLISHED_STATS_SQL,
    REGULAR_SCHEDULE_SQL,
)
from yardmart.queries.inputs import build_feed_marts, game_schedule, player_stats
from yardmart.queries.marts import METRICS_SQL
from yardmart.sources.feeds import read_table


def load_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a load makes of every raw row of each week."""
    return feeds.audit_row_counts(player_stats(spark, sf_dir))


LOAD_ACCOUNTING_SQL = f"""
WITH raw AS (SELECT season, week, count(*) AS raw_rows FROM player_stats GROUP BY season, week),
lines AS (
    SELECT season, week, team IS NULL OR opponent IS NULL AS unassigned,
        player_total_yards_official AS yards
    FROM ({PLAYER_STATS_SQL})
)
SELECT season, week, raw_rows,
    if(week BETWEEN 1 AND 18, 0, raw_rows) AS out_of_range_rows,
    if(week BETWEEN 1 AND 18, raw_rows - count(yards), 0) AS repeated_rows,
    count(*) FILTER (unassigned) AS unassigned_lines,
    count(*) FILTER (NOT unassigned) AS counted_lines,
    coalesce(sum(yards) FILTER (unassigned), 0)::BIGINT AS unassigned_yards,
    coalesce(sum(yards) FILTER (NOT unassigned), 0)::BIGINT AS counted_yards
FROM raw LEFT JOIN lines USING (season, week)
GROUP BY season, week, raw_rows
"""


def grain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The games, players and teams with more than one row in a week of their core table."""
    lines = normalize_player_stats(player_stats(spark, sf_dir))
    games = normalize_games(game_schedule(spark, sf_dir))
    return tables.find_grain_violations(
        games, lines, aggregate_team_week_metrics(lines)
    )


GRAIN_VIOLATIONS_SQL = f"""
SELECT table_name, season, week, key_value, count(*) AS row_count
FROM (
    SELECT 'core_games' AS table_name, season, week, game_id AS key_value FROM ({GAMES_SQL})
    UNION ALL SELECT 'core_player_game_stats', season, week, player_id FROM ({PLAYER_STATS_SQL})
    UNION ALL SELECT 'core_team_week_metrics', season, week, team FROM ({METRICS_SQL})
)
WHERE key_value IS NOT NULL
GROUP BY table_name, season, week, key_value
HAVING count(*) > 1
"""


def schedule_stats_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scheduled sides without statistics, and statistics that the schedule does not support."""
    yards = build_feed_marts(spark, sf_dir).yards()
    return tables.reconcile_schedule(game_schedule(spark, sf_dir), yards)


SCHEDULED_TEAM_GAMES_SQL = f"""
WITH fixtures AS (
    SELECT * FROM ({REGULAR_SCHEDULE_SQL}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT season, week, home_team AS team, away_team AS opponent FROM fixtures
UNION SELECT season, week, away_team, home_team FROM fixtures
"""
UNMATCHED_TEAM_GAMES_SQL = f"""
WITH sides AS ({SCHEDULED_TEAM_GAMES_SQL}), metrics AS ({METRICS_SQL})
SELECT season, week, team, opponent, 'no_stats' AS problem, NULL::BIGINT AS team_total_yards
FROM sides ANTI JOIN metrics USING (season, week, team, opponent)
UNION ALL
SELECT season, week, team, opponent,
    CASE WHEN EXISTS (
        SELECT 1 FROM sides AS other
        WHERE other.season = metrics.season AND other.week = metrics.week
            AND other.team = metrics.team
    ) THEN 'wrong_opponent' ELSE 'not_scheduled' END,
    team_total_yards
FROM metrics ANTI JOIN sides USING (season, week, team, opponent)
"""


def team_code_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Team codes that the schedule does not know, each with the team that was likely meant."""
    schedule = game_schedule(spark, sf_dir)
    lines = tables.filter_variant_candidates(
        schedule, build_feed_marts(spark, sf_dir).lines
    )
    return tables.find_team_code_variants(schedule, FeedMarts(lines).totals(YARD_SUMS))


TEAM_CODE_VARIANTS_SQL = f"""
WITH scheduled AS (SELECT DISTINCT season, team FROM ({SCHEDULED_TEAM_GAMES_SQL}))
SELECT season, team,
    (
        SELECT min(team) FROM scheduled
        WHERE season = stray.season AND upper(trim(team, ' ')) = upper(trim(stray.team, ' '))
    ) AS likely_team,
    count(DISTINCT (week, opponent)) AS sides,
    sum(player_total_yards_official)::BIGINT AS total_yards
FROM ({PLAYER_STATS_SQL}) AS stray ANTI JOIN scheduled USING (season, team)
WHERE team IS NOT NULL
GROUP BY season, team
"""


def pass_receive_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sides whose passing and receiving yards or touchdowns disagree."""
    return tables.reconcile_passes(build_feed_marts(spark, sf_dir).metrics())


PASS_RECEIVE_GAPS_SQL = f"""
SELECT season, week, team, opponent, team_pass_yards, team_receiving_yards,
    team_pass_yards - team_receiving_yards AS yard_gap,
    team_pass_tds - team_receiving_tds AS td_gap
FROM ({METRICS_SQL})
WHERE yard_gap != 0 OR td_gap != 0
"""


def measure_coercion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many of the archive's values the conversion to whole numbers zeroes or cuts."""
    return feeds.audit_coercion(read_table(spark, sf_dir, "archive_stats"))


COERCION_AUDIT_SQL = f"""
WITH cells AS (
    SELECT season, measure, cell,
        CASE WHEN {IS_NUMBER_SQL.format("cell")} THEN cell::DOUBLE END AS number
    FROM archive_stats UNPIVOT INCLUDE NULLS (cell FOR measure IN (
        passing_yards, passing_tds, rushing_yards, rushing_tds, receptions, receiving_yards
    ))
)
SELECT season, measure,
    count(*) - count(cell) AS null_values,
    count(cell) - count(number) AS junk_values,
    count(*) FILTER (number != trunc(number)) AS cut_values,
    count(*) FILTER (number = trunc(number)) AS whole_values,
    coalesce(sum(trunc(number)::BIGINT), 0)::BIGINT AS total
FROM cells
GROUP BY season, measure
"""


def late_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines that came after their week's usual load, which call for running it again."""
    return feeds.count_late_arrivals(
        player_stats(spark, sf_dir), game_schedule(spark, sf_dir)
    )


LATE_ARRIVALS_SQL = f"""
WITH load_days AS (
    SELECT season, week, max(game_date) + 2 AS load_day
    FROM ({GAMES_SQL})
    WHERE game_date IS NOT NULL
    GROUP BY season, week
), lines AS (
    SELECT * EXCLUDE (published_at), min(published_at) AS first_seen
    FROM ({PUBLISHED_STATS_SQL})
    GROUP BY ALL
)
SELECT season, week, load_day,
    count(player_total_yards_official) AS line_count,
    count(*) FILTER (first_seen >= load_day) AS late_lines,
    count(DISTINCT team) FILTER (first_seen >= load_day) AS late_teams,
    sum(if(first_seen >= load_day, player_total_yards_official, 0))::BIGINT AS late_yards
FROM load_days LEFT JOIN lines USING (season, week)
GROUP BY season, week, load_day
"""
