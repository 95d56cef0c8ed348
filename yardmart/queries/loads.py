"""End-to-end loads into a new store: backfills, incremental runs and out-of-order rebuilds."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, str_to_map, zeroifnull

from yardmart.model import GAMES, METRICS, VOLATILITY, WEEK_KEY
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.normalize import normalize_games
from yardmart.plans.changes import load_changes
from yardmart.plans.load import load_weeks
from yardmart.plans.pack import publish_view, read_joined_marts
from yardmart.plans.refresh import rebuild_volatility
from yardmart.plans.status import build_inventory, summarize_weeks
from yardmart.queries.core import (
    ARCHIVE_GAMES_SQL,
    ARCHIVE_PLAYER_STATS_SQL,
    GAMES_SQL,
    PLAYER_STATS_SQL,
)
from yardmart.queries.inputs import (
    CURRENT_SEASON,
    CURRENT_WEEK,
    create_empty_store,
    game_schedule,
    player_stats,
    create_store_before_current_week,
)
from yardmart.queries.marts import MART_FROM_STATS_SQL, METRICS_SQL, TEAM_GAMES_SQL
from yardmart.runtime import checkpoint, create_scratch_folder
from yardmart.sources.feeds import read_table
from yardmart.weeks import REGULAR_SEASON, Weeks, collect_distinct_seasons

_FIRST_RUN_CUTOFF = datetime(2025, 12, 1)


def backfill_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every regular season, including reports, and return the joined mart tables."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    seasons = collect_distinct_seasons(schedule, stats)
    folder = create_scratch_folder(spark)
    store = load_weeks(
        schedule, stats, seasons, "1-18", folder / "store", folder / "reports"
    )
    return read_joined_marts(store)


JOINED_MARTS_SQL = f"""
SELECT season, week, team, opponent, team_pass_yards, team_rush_yards, team_receiving_yards,
    team_pass_tds, team_rush_tds, team_receiving_tds, team_total_yards, pass_share, top_player_name,
    top_player_yards, top_player_share, high_dependency_flag, rolling_std_total_yards
FROM ({TEAM_GAMES_SQL})
"""


def backfill_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill from the archive feeds, which use legacy schemas, and return the mart view."""
    schedule = read_table(spark, sf_dir, "archive_schedule")
    stats = read_table(spark, sf_dir, "archive_stats")
    seasons = collect_distinct_seasons(schedule, stats)
    folder = create_scratch_folder(spark)
    store = load_weeks(
        schedule, stats, seasons, "1-18", folder / "store", folder / "reports"
    )
    return publish_view(store)


ARCHIVE_MART_SQL = f"WITH lines AS ({ARCHIVE_PLAYER_STATS_SQL}) {MART_FROM_STATS_SQL}"


def backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a backfill after writing the core tables, resume it and return the store inventory."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    seasons = collect_distinct_seasons(schedule, stats)
    folder = create_scratch_folder(spark)
    output_paths = (folder / "store", folder / "reports")
    run_backfill = partial(
        load_weeks, schedule, stats, seasons, "1-18", *output_paths, run_id="backfill"
    )
    run_backfill(until="core")
    return build_inventory(run_backfill())


INVENTORY_SQL = f"""
WITH metrics AS ({METRICS_SQL})
SELECT table_name, season, week, count(*) AS row_count, sum(yards)::BIGINT AS total_yards
FROM (
    SELECT 'core_games' AS table_name, season, week, NULL AS yards FROM ({GAMES_SQL})
    UNION ALL
    SELECT 'core_player_game_stats', season, week, player_total_yards_official FROM ({PLAYER_STATS_SQL})
    UNION ALL SELECT 'core_team_week_metrics', season, week, team_total_yards FROM metrics
    UNION ALL SELECT 'mart_team_week_insights', season, week, team_total_yards FROM metrics
    UNION ALL SELECT 'mart_team_week_volatility', season, week, NULL FROM metrics
)
GROUP BY table_name, season, week
"""


def load_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill earlier weeks, load the current week in a separate run and return the mart view."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    store, report_folder = create_store_before_current_week(spark, sf_dir)
    load_weeks(schedule, stats, CURRENT_SEASON, CURRENT_WEEK, store.root, report_folder)
    return publish_view(store)


MART_TO_DATE_SQL = f"""
WITH lines AS (
    SELECT * FROM ({PLAYER_STATS_SQL}) WHERE (season, week) <= ({CURRENT_SEASON}, {CURRENT_WEEK})
)
{MART_FROM_STATS_SQL}
"""


def load_changed_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two incremental loads, the first as of 2025-12-01, and summarize the store after each."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    report_folder = create_scratch_folder(spark)

    def run_incremental_load(number: int, cutoff: datetime | None) -> DataFrame:
        new_row_counts = load_changes(
            schedule, stats, store.root, report_folder, cutoff
        )
        serialized_counts = ",".join(
            f"{season} {week}:{count}"
            for (season, week), count in new_row_counts.items()
        )
        new_rows = str_to_map(lit(serialized_counts))[concat_ws(" ", *WEEK_KEY)].cast(
            "long"
        )
        week_summary = checkpoint(summarize_weeks(store))
        return week_summary.select(
            lit(number).alias("run_no"),
            *WEEK_KEY,
            new_rows.isNotNull().alias("loaded"),
            zeroifnull(new_rows).alias("new_rows"),
            *week_summary.drop(*WEEK_KEY).columns,
        )

    return run_incremental_load(1, _FIRST_RUN_CUTOFF).union(
        run_incremental_load(2, None)
    )


def _scheduled_run_sql(number: int, as_of_filter: str, new_rows_filter: str) -> str:
    return f"""
    SELECT * FROM (
        WITH seen AS (SELECT * FROM player_stats WHERE {as_of_filter}), player_stats AS (SELECT * FROM seen)
        SELECT {number} AS run_no, season, week, new_rows > 0 AS loaded, new_rows, line_count,
            coalesce(total_yards, 0) AS total_yards, avg_rolling_std
        FROM (SELECT season, week, count(*) AS line_count FROM ({PLAYER_STATS_SQL}) GROUP BY ALL)
        JOIN (SELECT season, week, count(*) FILTER ({new_rows_filter}) AS new_rows FROM seen GROUP BY ALL)
            USING (season, week)
        LEFT JOIN (
            SELECT season, week, sum(team_total_yards)::BIGINT AS total_yards,
                avg(rolling_std_total_yards) AS avg_rolling_std
            FROM ({TEAM_GAMES_SQL}) GROUP BY ALL
        ) USING (season, week)
    )
    """


SCHEDULED_RUNS_SQL = f"""
{_scheduled_run_sql(1, f"published_at IS NULL OR published_at < '{_FIRST_RUN_CUTOFF}'", "true")}
UNION ALL {_scheduled_run_sql(2, "true", f"published_at >= '{_FIRST_RUN_CUTOFF}'")}
"""


def sink_create_aligned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the games table from the archive, then insert the current schedule by column name."""
    store = create_empty_store(spark)
    for feed in ("archive_schedule", "game_schedule"):
        store.replace_present(GAMES, normalize_games(read_table(spark, sf_dir, feed)))
    return store.read(GAMES)


ALL_GAMES_SQL = f"""
WITH current_games AS ({GAMES_SQL})
SELECT * FROM ({ARCHIVE_GAMES_SQL}) ANTI JOIN current_games USING (season, week)
UNION ALL SELECT * FROM current_games
"""


def sink_replace_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all odd weeks, then the current season's even weeks, and return the volatility table.

    The second batch rebuilds its season from all stored metrics; other seasons are unchanged.
    """
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    odd_weeks = Weeks.of(collect_distinct_seasons(stats), REGULAR_SEASON[::2])
    even_weeks = Weeks.of(CURRENT_SEASON, REGULAR_SEASON[1::2])
    for batch_weeks in (odd_weeks, even_weeks):
        store.replace_weeks(
            METRICS, FeedMarts.of(stats, batch_weeks).metrics(), batch_weeks
        )
        rebuild_volatility(store, batch_weeks.seasons)
    return store.read(VOLATILITY)


REBUILT_VOLATILITY_SQL = f"""
SELECT season, week, team, opponent,
    stddev_samp(team_total_yards) OVER (
        PARTITION BY season, team ORDER BY week, opponent ROWS 2 PRECEDING
    ) AS rolling_std_total_yards
FROM ({METRICS_SQL})
WHERE season = {CURRENT_SEASON} OR week IN (1, 3, 5, 7, 9, 11, 13, 15, 17)
"""
