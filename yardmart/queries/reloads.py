"""Queries that reload corrected weeks into tables and reports, and measure the impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.model import PLAYER_STATS, WEEK_KEY
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.marts import with_trend
from yardmart.operators.normalize import normalize_player_stats
from yardmart.operators.reloads import COMPARED_COLUMNS, Corrections, diff_marts
from yardmart.plans.load import load_weeks, reload_weeks
from yardmart.plans.pack import publish_view
from yardmart.plans.refresh import refresh_weeks, write_marts, write_reports
from yardmart.plans.status import check_reports, find_stale_weeks
from yardmart.quality.feeds import audit_reload_requests
from yardmart.queries.core import PLAYER_STATS_SQL
from yardmart.queries.inputs import (
    create_empty_store,
    game_schedule,
    create_mart_store,
    player_stats,
)
from yardmart.queries.marts import MART_SQL, TEAM_GAMES_SQL
from yardmart.queries.reports import FEED_WEEKS_SQL, REPORTS_FOR_WEEKS_SQL, REPORTS_SQL
from yardmart.runtime import checkpoint, create_scratch_folder
from yardmart.sources.feeds import read_table
from yardmart.weeks import Weeks, collect_distinct_seasons

EFFECTIVE_REQUESTS_SQL = """
SELECT season, week, request_id
FROM (
    SELECT *, unnest(range(first_week, last_week + 1))::INT AS week
    FROM reload_requests
    WHERE 1 <= first_week AND first_week <= last_week AND last_week <= 18
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY season, week ORDER BY requested_at DESC, request_id DESC
)
"""

# SQL prefix that shadows `player_stats` with the corrected feed. Append a parenthesized subquery.
FROM_CORRECTED_FEED_SQL = f"""
WITH in_force AS ({EFFECTIVE_REQUESTS_SQL}),
corrected AS (
    SELECT * FROM player_stats ANTI JOIN in_force USING (season, week)
    UNION ALL
    SELECT * EXCLUDE (request_id)
    FROM reload_stats SEMI JOIN in_force USING (request_id, season, week)
),
player_stats AS (SELECT * FROM corrected)
SELECT * FROM
"""


def _read_corrections(
    spark: SparkSession, sf_dir: str
) -> tuple[Corrections, DataFrame]:
    """Return the effective reload requests and their raw player stats."""
    corrections = Corrections.from_requests(
        read_table(spark, sf_dir, "reload_requests")
    )
    return corrections, corrections.select(read_table(spark, sf_dir, "reload_stats"))


def reload_corrected_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a store, reload the requested weeks and return the mart view."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    seasons = collect_distinct_seasons(schedule, stats)
    folder = create_scratch_folder(spark)
    store = load_weeks(
        schedule, stats, seasons, "1-18", folder / "store", folder / "reports"
    )
    requests = read_table(spark, sf_dir, "reload_requests")
    reload_stats = read_table(spark, sf_dir, "reload_stats")
    reload_weeks(schedule, requests, reload_stats, store, folder / "reports")
    return publish_view(store)


CORRECTED_MART_SQL = f"{FROM_CORRECTED_FEED_SQL} ({MART_SQL})"


def sink_replace_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the player stats, overwrite or clear each requested week and return the table."""
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    corrections, reload_stats = _read_corrections(spark, sf_dir)
    weeks = Weeks.of(collect_distinct_seasons(stats))
    store.replace_weeks(
        PLAYER_STATS, normalize_player_stats(stats), weeks, gathered=True
    )
    store.replace_weeks(
        PLAYER_STATS,
        normalize_player_stats(reload_stats),
        corrections.weeks,
        gathered=True,
    )
    return store.read(PLAYER_STATS)


CORRECTED_PLAYER_STATS_SQL = f"{FROM_CORRECTED_FEED_SQL} ({PLAYER_STATS_SQL})"


def sink_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all reports, rewrite only those for corrected weeks and flag any others left stale."""
    store, weeks = create_mart_store(spark, sf_dir)
    report_folder = create_scratch_folder(spark)
    write_reports(store, weeks, report_folder)
    corrections, reload_stats = _read_corrections(spark, sf_dir)
    write_marts(store, FeedMarts.of(reload_stats), corrections.weeks)
    write_reports(store, corrections.weeks, report_folder)
    is_rewritten = corrections.weeks.condition().alias("rewritten")
    return check_reports(store, report_folder).select(
        *WEEK_KEY, "path", "markdown", is_rewritten, "stale"
    )


REPORTS_AFTER_CORRECTIONS_SQL = f"""
WITH requested AS ({EFFECTIVE_REQUESTS_SQL}),
report_weeks AS ({FEED_WEEKS_SQL} UNION SELECT season, week FROM requested)
SELECT season, week, fresh.path,
    if(request_id IS NULL, original.markdown, fresh.markdown) AS markdown,
    request_id IS NOT NULL AS rewritten,
    request_id IS NULL AND original.markdown != fresh.markdown AS stale
FROM ({FROM_CORRECTED_FEED_SQL} ({REPORTS_FOR_WEEKS_SQL})) AS fresh
LEFT JOIN ({REPORTS_SQL}) AS original USING (season, week)
LEFT JOIN requested USING (season, week)
"""


def reload_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mart rows that corrections add, remove or change, including later games' volatility.

    Seasons without a reload request cannot change, so they are not read.
    """
    corrections, reload_stats = _read_corrections(spark, sf_dir)
    feed_marts = FeedMarts.of(
        player_stats(spark, sf_dir), corrections.weeks.whole_seasons()
    )
    old_insights = checkpoint(feed_marts.insights().select(*COMPARED_COLUMNS))
    reload_insights = checkpoint(
        FeedMarts.of(reload_stats).insights().select(*COMPARED_COLUMNS)
    )
    new_insights = corrections.replace(old_insights, reload_insights)
    return diff_marts(with_trend(old_insights), with_trend(new_insights))


MART_CHANGES_SQL = f"""
SELECT season, week, team, opponent,
    CASE
        WHEN was.team_total_yards IS NULL THEN 'added'
        WHEN now.team_total_yards IS NULL THEN 'removed'
        WHEN was.team_pass_yards != now.team_pass_yards
            OR was.team_rush_yards != now.team_rush_yards
            OR was.top_player_yards != now.top_player_yards
            OR was.top_player_name IS DISTINCT FROM now.top_player_name THEN 'changed'
        WHEN abs(was.rolling_std_total_yards - now.rolling_std_total_yards) > 0.000001
            OR (was.rolling_std_total_yards IS NULL) != (now.rolling_std_total_yards IS NULL)
            THEN 'volatility_only'
    END AS change,
    was.team_total_yards AS old_total_yards, now.team_total_yards AS new_total_yards,
    was.rolling_std_total_yards AS old_rolling_std, now.rolling_std_total_yards AS new_rolling_std
FROM ({MART_SQL}) AS was
FULL JOIN ({CORRECTED_MART_SQL}) AS now USING (season, week, team, opponent)
WHERE change IS NOT NULL
"""


def reload_request_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reload request's outcome (rejected, superseded or applied) and row counts."""
    requests = read_table(spark, sf_dir, "reload_requests")
    return audit_reload_requests(requests, read_table(spark, sf_dir, "reload_stats"))


REQUEST_OUTCOMES_SQL = f"""
WITH in_force AS ({EFFECTIVE_REQUESTS_SQL}),
used AS (SELECT * FROM reload_stats SEMI JOIN in_force USING (request_id, season, week))
SELECT request_id, season, first_week, last_week,
    CASE
        WHEN first_week IS NULL OR last_week IS NULL THEN 'incomplete'
        WHEN first_week > last_week THEN 'reversed'
        WHEN first_week < 1 OR last_week > 18 THEN 'out_of_range'
        WHEN weeks_in_force = 0 THEN 'superseded'
        WHEN weeks_in_force = last_week - first_week + 1 THEN 'in_force'
        ELSE 'partly_superseded'
    END AS outcome,
    weeks_in_force, returned_rows, used_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM in_force WHERE request_id = request.request_id) AS weeks_in_force,
        (SELECT count(*) FROM reload_stats WHERE request_id = request.request_id) AS returned_rows,
        (SELECT count(*) FROM used WHERE request_id = request.request_id) AS used_rows
    FROM reload_requests AS request
)
"""


def stale_mart_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an interrupted reload by correcting only player stats; return stale mart weeks."""
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    weeks = Weeks.of(collect_distinct_seasons(stats))
    store.replace_weeks(
        PLAYER_STATS, normalize_player_stats(stats), weeks, gathered=True
    )
    refresh_weeks(store, weeks)
    corrections, reload_stats = _read_corrections(spark, sf_dir)
    store.replace_weeks(
        PLAYER_STATS,
        normalize_player_stats(reload_stats),
        corrections.weeks,
        gathered=True,
    )
    return find_stale_weeks(store)


STALE_WEEKS_SQL = f"""
WITH versions AS (
    SELECT * FROM ({TEAM_GAMES_SQL}) UNION ALL SELECT * FROM ({FROM_CORRECTED_FEED_SQL} ({TEAM_GAMES_SQL}))
), unmatched AS (
    SELECT 'core_team_week_metrics' AS table_name, season, week, team, opponent FROM versions
    GROUP BY season, week, team, opponent, team_pass_yards, team_rush_yards, team_receiving_yards,
        team_pass_tds, team_rush_tds, team_receiving_tds
    HAVING count(*) = 1
    UNION
    SELECT 'mart_team_week_insights', season, week, team, opponent FROM versions
    GROUP BY season, week, team, opponent, team_total_yards, pass_share, top_player_name,
        top_player_yards
    HAVING count(*) = 1
    UNION
    SELECT 'mart_team_week_volatility', season, week, team, opponent FROM versions
    GROUP BY season, week, team, opponent, round(rolling_std_total_yards, 6)
    HAVING count(*) = 1
)
SELECT table_name, season, week, count(*) AS stale_sides FROM unmatched GROUP BY ALL
"""
