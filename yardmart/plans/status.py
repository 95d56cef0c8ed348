"""Inventory summaries and staleness checks for stored tables and report files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from yardmart.model import (
    DEFAULT_THRESHOLDS,
    INSIGHTS,
    PLAYER_STATS,
    LOADED_TABLES,
    METRICS,
    TEAM_GAME_KEY,
    VOLATILITY,
    WEEK_KEY,
    Table,
    Thresholds,
)
from yardmart.operators import marts
from yardmart.operators.leaderboards import comparison_value
from yardmart.plans.refresh import (
    limit_split_size,
    build_reports_from_store,
    read_team_game_totals,
)
from yardmart.runtime import checkpoint
from yardmart.sources.files import AnyPath
from yardmart.sources.report_files import read_report_files
from yardmart.sources.store import MissingTableError, Store
from yardmart.weeks import Weeks

_YARD_COLUMNS = ("player_total_yards_official", "team_total_yards")


def build_inventory(store: Store) -> DataFrame:
    """Return the row count and, where applicable, total yards for each table and week."""

    def summarize_table(table: Table) -> DataFrame:
        yards_column = next(
            (name for name in _YARD_COLUMNS if name in table.columns), None
        )
        total_yards = F.sum(yards_column) if yards_column else lit(None).cast("long")
        return (
            store.read(table)
            .groupBy(*WEEK_KEY)
            .agg(count("*").alias("row_count"), total_yards.alias("total_yards"))
            .select(lit(table.name).alias("table_name"), "*")
        )

    summaries = [summarize_table(table) for table in LOADED_TABLES if store.has(table)]
    if not summaries:
        raise MissingTableError(f"{store.root} has no tables; load them first.")
    return reduce(DataFrame.union, summaries)


def summarize_weeks(store: Store) -> DataFrame:
    """Return the row count, total yards and mean volatility for each week with player stats."""
    agg_exprs = {
        PLAYER_STATS: "count(*) AS line_count",
        METRICS: "sum(team_total_yards) AS total_yards",
        VOLATILITY: "avg(rolling_std_total_yards) AS avg_rolling_std",
    }
    row_counts, total_yards, avg_volatility = (
        store.read_or_empty(table).groupBy(*WEEK_KEY).agg(expr(agg_expr))
        for table, agg_expr in agg_exprs.items()
    )
    joined = row_counts.join(total_yards, list(WEEK_KEY), "left").join(
        avg_volatility, list(WEEK_KEY), "left"
    )
    return joined.fillna({"total_yards": 0})


def find_stale_weeks(
    store: Store, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count team-games that are out of sync with stored player stats, per derived table and week.

    Loads are not atomic across tables, and ingesting or streaming player stats does not refresh
    the marts. The result lists the weeks that need a refresh and is empty for a consistent store.
    """
    totals = read_team_game_totals(store)
    metrics = marts.select_metrics(totals)
    expected_tables = [
        (METRICS, metrics),
        (INSIGHTS, marts.build_team_week_insights(totals, thresholds)),
        (VOLATILITY, marts.compute_rolling_volatility(metrics)),
    ]

    def count_stale_rows(table: Table, expected: DataFrame) -> DataFrame:
        stored = store.read(table) if store.has(table) else expected.limit(0)
        values = struct(
            *[
                comparison_value(name)
                for name in table.columns
                if name not in TEAM_GAME_KEY
            ]
        )
        return (
            stored.select(*TEAM_GAME_KEY, values.alias("stored"))
            .join(
                expected.select(*TEAM_GAME_KEY, values.alias("fresh")),
                list(TEAM_GAME_KEY),
                "full",
            )
            .filter("stored IS DISTINCT FROM fresh")
            .groupBy(lit(table.name).alias("table_name"), *WEEK_KEY)
            .agg(count("*").alias("stale_sides"))
        )

    return reduce(
        DataFrame.union,
        [count_stale_rows(table, expected) for table, expected in expected_tables],
    )


def check_reports(
    store: Store, report_dir: AnyPath, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Read report files and flag as ``stale`` those that differ from a rebuild from the store.

    A reload only rewrites reports for the reloaded weeks, but can change later weeks' volatility.
    """
    reports = read_report_files(store.spark, report_dir)
    weeks = Weeks.found_in(reports)
    with limit_split_size(store.read(METRICS, weeks)):
        expected = checkpoint(build_reports_from_store(store, weeks, thresholds))
    return reports.join(
        expected.select(*WEEK_KEY, col("markdown").alias("fresh")), list(WEEK_KEY)
    ).select(*reports.columns, (col("markdown") != col("fresh")).alias("stale"))
