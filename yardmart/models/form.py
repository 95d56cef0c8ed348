"""Point-in-time team form features, computed from earlier weeks only to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardmart.model import TEAM_WEEK_KEY

# Form is a weighted average, smoothed toward 0 by pseudo-games. Games from past seasons are
# down-weighted relative to current-season games.
_PRIOR_PSEUDO_GAMES = 2.0
_PAST_GAME_WEIGHT = 0.3

_CURRENT_SEASON_WINDOW = "PARTITION BY team, season ORDER BY week"
_PAST_SEASONS_WINDOW = "PARTITION BY team ORDER BY season"
_PRECEDING_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def compute_prior_form(observations: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute form features for each observed team-week from the team's earlier weeks.

    ``value_cols`` are zero-centered and null where not observed. Each yields ``<value>_current``
    and ``<value>_past``, the current-season and past-season components of a smoothed average.
    Rows are pre-aggregated by week, so a team's window has at most 18 rows per season.
    """
    weekly = observations.groupBy(*TEAM_WEEK_KEY).agg(
        *[
            expr(f"{agg}({name}) AS {name}_{agg}")
            for name in value_cols
            for agg in ("sum", "count")
        ]
    )
    features = []
    for name in value_cols:
        current_games = _preceding_sum_sql(f"{name}_count", _CURRENT_SEASON_WINDOW)
        past_games = _preceding_sum_sql(f"{name}_count", _PAST_SEASONS_WINDOW)
        weight = f"({_PRIOR_PSEUDO_GAMES}D + {current_games} + {_PAST_GAME_WEIGHT}D * {past_games})"
        past_sum = f"{_PAST_GAME_WEIGHT}D * {_preceding_sum_sql(f'{name}_sum', _PAST_SEASONS_WINDOW)}"
        features += [
            f"{_preceding_sum_sql(f'{name}_sum', _CURRENT_SEASON_WINDOW)} / {weight} AS {name}_current",
            f"{past_sum} / {weight} AS {name}_past",
        ]
    return weekly.repartition("team").selectExpr(*TEAM_WEEK_KEY, *features)


def _preceding_sum_sql(column: str, window: str) -> str:
    return f"coalesce(sum({column}) OVER ({window} {_PRECEDING_FRAME}), 0)"
