"""Aggregate player stat lines into team metrics, insights and volatility.

All aggregations over stat lines use map-side partial aggregation, so even a team with a huge
roster shuffles only one row per task and team-game.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from yardmart.functions.numbers import meets_threshold, safe_divide
from yardmart.model import (
    DEFAULT_THRESHOLDS,
    INSIGHTS,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    TEAM_WEEK_KEY,
    VOLATILITY,
    WEEK_KEY,
    Thresholds,
)
from yardmart.operators.hot_keys import join_lookup, with_lag_columns
from yardmart.operators.periods import rolling_std
from yardmart.operators.team_weeks import (
    PARTITION_COLUMN,
    by_team_week,
    has_skewed_keys,
)

# Player measures that are summed per team-game, mapped to their output column names.
YARD_SUMS = {"passing_yards": "team_pass_yards", "rushing_yards": "team_rush_yards"}
METRIC_SUMS = {
    **YARD_SUMS,
    "receiving_yards": "team_receiving_yards",
    "passing_tds": "team_pass_tds",
    "rushing_tds": "team_rush_tds",
    "receiving_tds": "team_receiving_tds",
}
_TOP_PLAYER_EXPRS = (
    "best.player_id AS top_player_id",
    "best.player_name AS top_player_name",
    "best.position AS top_player_position",
    "-best.negated_yards AS top_player_yards",
)


def measure_sums(sums: Mapping[str, str]) -> list[Column]:
    """Return aggregate expressions for the given sums, followed by ``team_total_yards``."""
    total = expr("sum(passing_yards) + sum(rushing_yards) AS team_total_yards")
    return [*(F.sum(measure).alias(name) for measure, name in sums.items()), total]


def aggregate_team_week_metrics(
    lines: DataFrame, sums: Mapping[str, str] = METRIC_SUMS
) -> DataFrame:
    """Sum stat lines per team-game, excluding rows with a null team or opponent.

    The input must already be deduplicated.
    """
    return (
        lines.filter(has_both_teams()).groupBy(*TEAM_GAME_KEY).agg(*measure_sums(sums))
    )


def has_both_teams() -> Column:
    """Return a predicate for rows whose team and opponent are both non-null."""
    return expr("team IS NOT NULL AND opponent IS NOT NULL")


def player_sort_key() -> Column:
    """Return a struct that sorts stat lines by official yards, highest first.

    Ties are broken by player ID, name and position, each ascending with nulls last.
    """
    return expr("""
        struct(
            -player_total_yards_official AS negated_yards,
            player_id IS NULL AS no_id, player_id,
            player_name IS NULL AS no_name, player_name,
            position IS NULL AS no_position, position
        )
        """)


def select_top_players(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Select the minimum :func:`player_sort_key` per team and week as ``top_player_*`` columns."""
    return (
        rows.filter("team IS NOT NULL")
        .groupBy("team", *WEEK_KEY)
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(*TEAM_WEEK_KEY, *_TOP_PLAYER_EXPRS)
    )


def top_players(lines: DataFrame) -> DataFrame:
    """Return the single top stat line for each team and week, regardless of opponent.

    Duplicates do not affect the result, so the input need not be deduplicated.
    """
    return select_top_players(lines, player_sort_key())


def side_totals(
    lines: DataFrame,
    sums: Mapping[str, str] = METRIC_SUMS,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate deduplicated stat lines into the team-game sums and ``best_line`` the marts need.

    Rows with a null opponent are included, since one may be the week's top stat line. If the input
    is already partitioned by ``dealt_by`` columns that co-locate each team-game, no shuffle occurs.
    """
    # Selecting the top line needs a sort, which is fastest with the highest-cardinality key first.
    grouped = lines.filter("team IS NOT NULL").groupBy(
        "team", "opponent", *WEEK_KEY, *dealt_by
    )
    totals = grouped.agg(
        *measure_sums(sums), F.min(player_sort_key()).alias("best_line")
    )
    return totals.select(
        *TEAM_GAME_KEY, *sums.values(), "team_total_yards", "best_line"
    )


def select_metrics(totals: DataFrame) -> DataFrame:
    """Select the metrics from :func:`side_totals` for rows with both a team and an opponent."""
    return totals.filter(has_both_teams()).drop("best_line")


def join_top_player(metrics: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each team-game to the team's top player of the week from :func:`side_totals`.

    The join reuses the partitioning of the top-player aggregation, unless a team-week is so skewed
    that Spark must be able to split it. ``totals`` is read twice, so it should be materialized.
    """
    top_players_df = select_top_players(totals, col("best_line"))
    if has_skewed_keys(totals):
        return join_lookup(metrics, top_players_df, TEAM_WEEK_KEY, "left")
    return metrics.join(top_players_df, list(TEAM_WEEK_KEY), "left")


def with_pass_share(team_games: DataFrame) -> DataFrame:
    """Add ``pass_share``, the ratio of passing yards to total yards."""
    return team_games.withColumn(
        "pass_share", safe_divide("team_pass_yards", "team_total_yards")
    )


def with_dependency(
    team_games: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``top_player_share`` and the ``high_dependency_flag`` that it raises."""
    top_share = safe_divide("top_player_yards", "team_total_yards")
    return team_games.withColumns(
        {
            "top_player_share": top_share,
            "high_dependency_flag": meets_threshold(
                top_share, thresholds.high_dependency
            ),
        }
    )


def with_insights(
    team_games: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add both shares and the dependency flag to metrics already joined to their top player."""
    return with_dependency(with_pass_share(team_games), thresholds)


def build_team_week_insights(
    totals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build rows of ``mart_team_week_insights`` from :func:`side_totals`, clustered by week."""

    def enrich_via_window(team_games: DataFrame) -> DataFrame:
        top_player = F.min("best_line").over(
            Window.partitionBy("team", *WEEK_KEY, PARTITION_COLUMN)
        )
        return (
            select_metrics(team_games.withColumn("best", top_player))
            .selectExpr("*", *_TOP_PLAYER_EXPRS)
            .drop("best")
        )

    def enrich_via_join(team_games: DataFrame) -> DataFrame:
        return join_top_player(select_metrics(team_games), team_games).hint(
            "rebalance", *WEEK_KEY
        )

    projected_df = totals.select(
        *TEAM_GAME_KEY, "team_pass_yards", "team_total_yards", "best_line"
    )
    team_games = by_team_week(projected_df, enrich_via_window, enrich_via_join)
    return with_insights(team_games, thresholds).select(*INSIGHTS.columns)


def with_trend(team_games: DataFrame) -> DataFrame:
    """Add ``prev_week_yards``, ``wow_change`` and ``rolling_std_total_yards``.

    Lags count a team's games within the season rather than weeks, so byes are skipped. Games in
    the same week are ordered by opponent. All three columns are null for a team's first game. The
    input is read several times, so it should be materialized.
    """
    yard_cols = ["team_total_yards", "prev_week_yards", "yards_before_that"]
    lagged_df = with_lag_columns(
        team_games,
        value=yard_cols[0],
        names=yard_cols[1:],
        group=["team", "season"],
        order=["week", "opponent"],
    )
    return lagged_df.withColumns(
        {
            "wow_change": expr("team_total_yards - prev_week_yards"),
            "rolling_std_total_yards": rolling_std(*map(col, yard_cols)),
        }
    ).drop("yards_before_that")


def compute_rolling_volatility(metrics: DataFrame) -> DataFrame:
    """Build rows of ``mart_team_week_volatility`` from the metrics of whole seasons."""
    return with_trend(metrics).select(*VOLATILITY.columns)


def compute_period_change(metrics: DataFrame) -> DataFrame:
    """Return the change in total yards for each team-game that has a previous game."""
    return (
        with_trend(metrics)
        .filter("prev_week_yards IS NOT NULL")
        .select(*TEAM_GAME_KEY, "team_total_yards", "prev_week_yards", "wow_change")
    )


def season_average(metrics: DataFrame) -> DataFrame:
    """Return average total yards per game for each team and season. Byes do not count as zero."""
    return metrics.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("games"), avg("team_total_yards").alias("avg_total_yards")
    )


def join_marts(metrics: DataFrame, *marts: DataFrame) -> DataFrame:
    """Left-join each mart's additional columns to the metrics; unmatched team-games get nulls.

    The join key includes the opponent, so a team with two games in a week keeps exactly two rows.
    """
    joined = metrics
    for mart in marts:
        new_cols = [name for name in mart.columns if name not in joined.columns]
        joined = joined.join(
            mart.select(*TEAM_GAME_KEY, *new_cols), list(TEAM_GAME_KEY), "left"
        )
    return joined
