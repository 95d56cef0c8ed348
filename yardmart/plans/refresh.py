"""Refresh the stored marts and reports for a set of weeks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from yardmart.model import (
    DEFAULT_THRESHOLDS,
    INSIGHTS,
    PLAYER_STATS,
    METRICS,
    VOLATILITY,
    Thresholds,
)
from yardmart.operators import marts
from yardmart.operators.feed_marts import FeedMarts
from yardmart.operators.report import weekly_reports
from yardmart.operators.team_weeks import estimate_num_partitions
from yardmart.runtime import checkpoint, run_concurrently, session_settings
from yardmart.sources.files import AnyPath
from yardmart.sources.report_files import write_report_files
from yardmart.sources.store import Store
from yardmart.weeks import Weeks


def limit_split_size(stored: DataFrame) -> AbstractContextManager[None]:
    """Temporarily limit input splits so that tasks can sort a table of this size in memory.

    Rows are many times larger in memory than on disk, so splits are sized by row count.
    """
    min_partitions = str(estimate_num_partitions(stored.sparkSession, stored.count()))
    return session_settings(
        stored.sparkSession, {"spark.sql.files.minPartitionNum": min_partitions}
    )


def read_team_game_totals(store: Store, weeks: Weeks | None = None) -> DataFrame:
    """Aggregate the weeks' stored player stats once into the team-game totals used by all marts."""
    player_stats = store.read(PLAYER_STATS, weeks)
    with limit_split_size(player_stats):
        return checkpoint(marts.side_totals(player_stats))


def refresh_metrics(
    store: Store, totals: DataFrame, weeks: Weeks, *, gathered: bool = False
) -> None:
    """Overwrite the weeks' metrics. Set ``gathered`` if ``totals`` is already clustered by week."""
    store.replace_weeks(METRICS, marts.select_metrics(totals), weeks, gathered=gathered)


def rebuild_volatility(store: Store, seasons: Sequence[int]) -> None:
    """Rebuild volatility for entire seasons from their stored metrics.

    A late-arriving or corrected week also changes the rolling standard deviation of later games.
    """
    metrics = store.read(METRICS, Weeks.of(seasons))
    store.replace_seasons(
        VOLATILITY, marts.compute_rolling_volatility(metrics), seasons
    )


def refresh_marts(
    store: Store,
    totals: DataFrame,
    weeks: Weeks,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Refresh insights and volatility. The weeks' metrics must already be stored."""
    insights = marts.build_team_week_insights(totals, thresholds)
    run_concurrently(
        store.spark,
        lambda: store.replace_weeks(INSIGHTS, insights, weeks, gathered=True),
        lambda: rebuild_volatility(store, weeks.seasons),
    )


def refresh_weeks(
    store: Store, weeks: Weeks, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Recompute metrics, insights and volatility from the weeks' stored player stats."""
    totals = read_team_game_totals(store, weeks)
    refresh_metrics(store, totals, weeks)
    refresh_marts(store, totals, weeks, thresholds)


def write_marts(store: Store, feed: FeedMarts, weeks: Weeks) -> None:
    """Write metrics, insights and volatility from one feed pass, without storing player stats."""
    totals = checkpoint(feed.totals().filter(weeks.condition()))
    insights = marts.build_team_week_insights(totals, feed.thresholds)
    other_week_metrics = store.read_or_empty(METRICS, weeks.whole_seasons() - weeks)
    season_metrics = marts.select_metrics(totals).unionByName(
        other_week_metrics, allowMissingColumns=True
    )
    run_concurrently(
        store.spark,
        lambda: refresh_metrics(store, totals, weeks, gathered=True),
        lambda: store.replace_weeks(INSIGHTS, insights, weeks, gathered=True),
        lambda: store.replace_seasons(
            VOLATILITY, marts.compute_rolling_volatility(season_metrics), weeks.seasons
        ),
    )


def build_reports_from_store(
    store: Store, weeks: Weeks, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the weeks' reports from the store, omitting sections whose mart is missing."""
    return weekly_reports(
        weeks,
        store.read(METRICS, weeks),
        store.read_optional(INSIGHTS, weeks),
        store.read_optional(VOLATILITY, weeks),
        thresholds,
    )


def write_reports(
    store: Store,
    weeks: Weeks,
    folder: AnyPath,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Write report files for the given weeks, leaving other weeks' reports unchanged."""
    with limit_split_size(store.read(METRICS, weeks)):
        write_report_files(build_reports_from_store(store, weeks, thresholds), folder)
