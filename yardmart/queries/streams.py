"""Queries that replay the feeds through each streaming job, restarting it after every batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardmart.model import INSIGHTS, PLAYER_STATS, METRICS
from yardmart.queries.inputs import (
    create_empty_store,
    build_feed_marts,
    game_schedule,
    player_stats,
)
from yardmart.queries.marts import METRICS_SQL, TEAM_GAMES_SQL
from yardmart.queries.reloads import FROM_CORRECTED_FEED_SQL
from yardmart.runtime import create_scratch_folder
from yardmart.sources.feeds import read_table
from yardmart.sources.store import Store
from yardmart.streaming import jobs
from yardmart.streaming.feeds import RELOAD_SCHEMA, SCHEDULE_SCHEMA, STATS_SCHEMA
from yardmart.streaming.replay import ReplaySource, replay_batches
from yardmart.streaming.sinks import StreamRunConfig

StatsJob = Callable[[DataFrame, Store, StreamRunConfig], StreamingQuery]


def _replay_stats(spark: SparkSession, sf_dir: str, job: StatsJob) -> Store:
    stats_source = ReplaySource(player_stats(spark, sf_dir), STATS_SCHEMA)
    store = create_empty_store(spark)
    config = StreamRunConfig(create_scratch_folder(spark))
    replay_batches(lambda: job(stats_source.stream, store, config), stats_source)
    return store


def stream_player_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core player stats table, loaded incrementally from the stats stream."""
    return _replay_stats(spark, sf_dir, jobs.stream_lines).read(PLAYER_STATS)


def stream_team_week_insights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the insights mart, updated incrementally from the stats stream."""
    return _replay_stats(spark, sf_dir, jobs.stream_insights).read(INSIGHTS)


def stream_rolling_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total yards, rolling standard deviation and week-over-week change per team-game.

    Values affected by late-arriving records are recomputed.
    """
    return _replay_stats(spark, sf_dir, jobs.stream_trends).read(jobs.TRENDS)


TRENDS_SQL = f"""
SELECT season, week, team, opponent, team_total_yards, rolling_std_total_yards, wow_change
FROM ({TEAM_GAMES_SQL})
"""


def stream_arrival_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return record counts by publication date, season and week."""
    return _replay_stats(spark, sf_dir, jobs.stream_arrivals).read(
        jobs.DAILY_ARRIVALS_TABLE
    )


DAILY_ARRIVALS_SQL = """
SELECT published_at::DATE AS published_day, season, week, count(*) AS row_count,
    count(*) FILTER (team IS NULL OR opponent_team IS NULL) AS unassigned_rows,
    sum(coalesce(passing_yards, 0) + coalesce(rushing_yards, 0))::BIGINT AS total_yards,
    max(published_at) AS last_published_at
FROM player_stats
WHERE published_at IS NOT NULL
GROUP BY published_day, season, week
"""


def stream_week_reloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored metrics after streamed corrections overwrite the affected weeks."""
    store = create_empty_store(spark)
    config = StreamRunConfig(create_scratch_folder(spark))
    store.replace_present(METRICS, build_feed_marts(spark, sf_dir).metrics())
    requests_df = read_table(spark, sf_dir, "reload_requests")
    source = ReplaySource(read_table(spark, sf_dir, "reload_stats"), RELOAD_SCHEMA)
    replay_batches(
        lambda: jobs.stream_reloads(source.stream, requests_df, store, config), source
    )
    return store.read(METRICS)


CORRECTED_METRICS_SQL = f"{FROM_CORRECTED_FEED_SQL} ({METRICS_SQL})"


def stream_game_box_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the box scores, updated incrementally from the schedule and stats streams."""
    schedule_source = ReplaySource(game_schedule(spark, sf_dir), SCHEDULE_SCHEMA)
    stats_source = ReplaySource(player_stats(spark, sf_dir), STATS_SCHEMA)
    store = create_empty_store(spark)
    config = StreamRunConfig(create_scratch_folder(spark))

    def start_query() -> StreamingQuery:
        return jobs.stream_box_scores(
            schedule_source.stream, stats_source.stream, store, config
        )

    replay_batches(start_query, schedule_source, stats_source)
    return store.read(jobs.BOX_SCORES)
