"""Shared inputs for the built-in queries: feed readers, scratch stores and the current week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.operators.feed_marts import FeedMarts
from yardmart.plans.load import LoadPipeline
from yardmart.plans.refresh import write_marts
from yardmart.runtime import create_scratch_folder
from yardmart.sources.feeds import read_table
from yardmart.sources.files import Location
from yardmart.sources.store import Store
from yardmart.weeks import FIRST_WEEK, Weeks, collect_distinct_seasons

# Used by queries that target a single season or week.
CURRENT_SEASON = 2025
CURRENT_WEEK = 3


def player_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the current player stats feed."""
    return read_table(spark, sf_dir, "player_stats")


def game_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the current schedule feed."""
    return read_table(spark, sf_dir, "game_schedule")


def build_feed_marts(spark: SparkSession, sf_dir: str) -> FeedMarts:
    """Build the marts for every regular season in the current feed."""
    return FeedMarts.of(player_stats(spark, sf_dir))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in shared scratch space."""
    return Store(spark, create_scratch_folder(spark))


def create_mart_store(spark: SparkSession, sf_dir: str) -> tuple[Store, Weeks]:
    """Create a store of the feed's metrics, insights and volatility; return it and its weeks."""
    stats = player_stats(spark, sf_dir)
    store = create_empty_store(spark)
    weeks = Weeks.of(collect_distinct_seasons(stats))
    write_marts(store, FeedMarts.of(stats), weeks)
    return store, weeks


def create_store_before_current_week(
    spark: SparkSession, sf_dir: str
) -> tuple[Store, Location]:
    """Backfill all weeks before the current one and return the new store and its report folder."""
    schedule = game_schedule(spark, sf_dir)
    stats = player_stats(spark, sf_dir)
    past_seasons = [
        season
        for season in collect_distinct_seasons(schedule, stats)
        if season < CURRENT_SEASON
    ]
    past_weeks = Weeks.of(past_seasons) | Weeks.of(
        CURRENT_SEASON, range(FIRST_WEEK, CURRENT_WEEK)
    )
    store = create_empty_store(spark)
    report_folder = create_scratch_folder(spark)
    LoadPipeline(schedule, stats, past_weeks, store, report_folder).run()
    return store, report_folder
