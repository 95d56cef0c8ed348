"""The ten analysis queries over the team-week mart.

Each query ranks within every week or season in its input, so filter the mart first to query just
one. Ranks are unique: ties are broken by team, then opponent, in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from yardmart.model import SEASON_KEY, WEEK_KEY
from yardmart.operators.marts import compute_period_change, season_average
from yardmart.operators.ranking import rank_all, top_k

ROLLING_STD_COLUMN = "rolling_std_total_yards"
TIE_BREAK = ("team", "opponent")
BALANCED_PASS_SHARE = 0.5


def comparison_value(metric: str) -> Column:
    """Return the metric expression used for ranking and threshold checks.

    Standard deviations are rounded to six decimals, because floating-point error can make equal
    values differ.
    """
    return F.round(metric, 6) if metric == ROLLING_STD_COLUMN else col(metric)


def rank_weekly_top_k(
    team_games: DataFrame, metric: str, order_by: Column, k: int, columns: Sequence[str]
) -> DataFrame:
    """Rank the top ``k`` team-games of each week, excluding rows where the metric is null."""
    non_null_df = team_games.filter(col(metric).isNotNull())
    return top_k(non_null_df, WEEK_KEY, [order_by, *TIE_BREAK], k).select(
        *WEEK_KEY, "rank", "team", *columns
    )


def top_offenses_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the offenses with the most total yards."""
    total_col = "team_total_yards"
    return rank_weekly_top_k(
        mart, total_col, desc(total_col), k, ["opponent", total_col]
    )


def top_offenses_season_avg(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the offenses with the highest average total yards in each season."""
    ranked = top_k(
        season_average(mart), SEASON_KEY, [desc("avg_total_yards"), "team"], k
    )
    return ranked.select("season", "rank", "team", "avg_total_yards")


def most_consistent_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the teams with the lowest rolling standard deviation of total yards."""
    return rank_weekly_top_k(
        mart,
        ROLLING_STD_COLUMN,
        comparison_value(ROLLING_STD_COLUMN).asc(),
        k,
        [ROLLING_STD_COLUMN],
    )


def most_volatile_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the teams with the highest rolling standard deviation of total yards."""
    return rank_weekly_top_k(
        mart,
        ROLLING_STD_COLUMN,
        comparison_value(ROLLING_STD_COLUMN).desc(),
        k,
        [ROLLING_STD_COLUMN],
    )


def high_dependency_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the teams with the highest top-player share, regardless of the dependency flag."""
    columns = ["opponent", "top_player_name", "top_player_yards", "top_player_share"]
    return rank_weekly_top_k(
        mart, "top_player_share", desc("top_player_share"), k, columns
    )


def most_balanced_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the offenses whose pass share is closest to 50%."""
    return rank_weekly_top_k(
        mart, "pass_share", _imbalance().asc(), k, ["opponent", "pass_share"]
    )


def one_dimensional_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the offenses whose pass share is farthest from 50%."""
    return rank_weekly_top_k(
        mart, "pass_share", _imbalance().desc(), k, ["opponent", "pass_share"]
    )


def top_player_impact_week(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the players with the largest share of their team's offense."""
    return high_dependency_week(mart, k).drop("top_player_yards")


def biggest_wow_change(mart: DataFrame, k: int = 20) -> DataFrame:
    """Return each season's largest absolute game-over-game changes in total yards."""
    order_by = [F.abs("wow_change").desc(), "team", "week", "opponent"]
    return top_k(compute_period_change(mart), SEASON_KEY, order_by, k).select(
        "season",
        "rank",
        "team",
        "week",
        "team_total_yards",
        "prev_week_yards",
        "wow_change",
    )


def summary_pack_week(mart: DataFrame) -> DataFrame:
    """Rank all team-games per week by total yards, with shares and volatility, keeping nulls."""
    columns = [
        "team",
        "opponent",
        "team_total_yards",
        "pass_share",
        "top_player_name",
        "top_player_share",
        ROLLING_STD_COLUMN,
    ]
    order_by = [desc("team_total_yards"), *TIE_BREAK]
    return rank_all(mart.select(*WEEK_KEY, *columns), WEEK_KEY, order_by).select(
        *WEEK_KEY, "rank", *columns
    )


def _imbalance() -> Column:
    return F.abs(col("pass_share") - BALANCED_PASS_SHARE)
