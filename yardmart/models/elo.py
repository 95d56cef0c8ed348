"""Weekly Elo ratings, computed for all teams and seasons at once.

Each week depends on the previous one, so there is one iteration per week. An iteration is fully
parallel: ratings are joined to the week's games, and the changes are summed per team. Each
iteration reads only its own week, so the games are scanned once in total.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lit,
)

from yardmart.analysis.games import unpivot_games, result
from yardmart.model import TEAM_GAME_KEY, TEAM_SEASON_KEY, TEAM_WEEK_KEY
from yardmart.operators.hot_keys import join_lookup
from yardmart.runtime import checkpoint, materialize_scratch_table
from yardmart.weeks import FIRST_WEEK, REGULAR_SEASON

_WEEKS_PER_CHECKPOINT = 6


def elo_ratings(
    games: DataFrame,
    initial_rating: float = 1500.0,
    k_factor: float = 20.0,
    scale: float = 400.0,
) -> DataFrame:
    """Return each team's rating before and after every week in which it played.

    Every season starts at ``initial_rating``. A game changes a rating by ``k_factor`` times the
    difference between the actual result and the result expected from the ratings before that
    week. A rating lead of ``scale`` means odds of ten to one.
    """
    team_weeks = materialize_scratch_table(_build_team_weeks_with_byes(games), ["week"])
    calculator = _EloCalculator(team_weeks, k_factor, scale)
    teams = (
        team_weeks.filter(col("week") == FIRST_WEEK).select(*TEAM_SEASON_KEY).distinct()
    )
    ratings = teams.withColumn("rating", lit(float(initial_rating)))
    histories = []
    for offset in range(0, len(REGULAR_SEASON), _WEEKS_PER_CHECKPOINT):
        weeks = REGULAR_SEASON[offset : offset + _WEEKS_PER_CHECKPOINT]
        ratings = checkpoint(calculator.play(ratings, weeks))
        weekly_ratings = explode("history").alias("week", "rating_after")
        histories.append(ratings.select(*TEAM_SEASON_KEY, weekly_ratings))
    rating_before = lag("rating_after", 1, initial_rating).over(
        Window.partitionBy(*TEAM_SEASON_KEY).orderBy("week")
    )
    return (
        reduce(DataFrame.union, histories)
        .filter("rating_after IS NOT NULL")
        .select(*TEAM_WEEK_KEY, rating_before.alias("rating_before"), "rating_after")
    )


def _build_team_weeks_with_byes(games: DataFrame) -> DataFrame:
    """Return one row per team-game, plus a row with a null ``result`` for each bye week."""
    team_games = unpivot_games(games).select(*TEAM_GAME_KEY, result().alias("result"))
    bye_weeks = array_except(lit(list(REGULAR_SEASON)), collect_set("week"))
    byes = team_games.groupBy(*TEAM_SEASON_KEY).agg(explode(bye_weeks).alias("week"))
    return team_games.unionByName(byes, allowMissingColumns=True)


@dataclass(frozen=True)
class _EloCalculator:
    """Applies Elo updates over the team-games and byes of all seasons."""

    sides: DataFrame
    k_factor: float
    scale: float

    def play(self, ratings: DataFrame, weeks: Sequence[int]) -> DataFrame:
        """Update ``rating`` and map each week to its new rating in ``history`` (null for byes)."""
        expected_sql = f"1 / (1 + power(10, (other - rating) / {self.scale!r}D))"
        new_rating_sql = (
            f"max(rating) + sum({self.k_factor!r}D * (result - {expected_sql}))"
        )
        history_cols: dict[int, str] = {}
        for week in weeks:
            team_games = self._with_both_ratings(
                week, ratings, ["rating", *history_cols.values()]
            )
            ratings = team_games.groupBy(*TEAM_SEASON_KEY).agg(
                expr(f"coalesce({new_rating_sql}, max(rating)) AS rating"),
                *[expr(f"max({name}) AS {name}") for name in history_cols.values()],
                expr(f"{new_rating_sql} AS after_week_{week}"),
            )
            history_cols[week] = f"after_week_{week}"
        entries = ", ".join(f"{week}, {name}" for week, name in history_cols.items())
        return ratings.selectExpr(
            *TEAM_SEASON_KEY, "rating", f"map({entries}) AS history"
        )

    def _with_both_ratings(
        self, week: int, ratings: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Add the team's ``columns`` and the opponent's rating (``other``) to a week's rows.

        Joining the ratings twice would double the query plan every week. Instead, each team-game
        emits a mirrored row that passes its rating to the opponent in ``note``. Mirrored rows
        remain in the output, with ``result`` and ``columns`` set to null.
        """
        with_mirrored_rows = (
            join_lookup(self.sides.filter(f"week = {week}"), ratings, TEAM_SEASON_KEY)
            .selectExpr(
                "*",
                "explode(if(result IS NULL, array(true), array(true, false))) AS own",
            )
            .selectExpr(
                "season",
                "if(own, team, opponent) AS team",
                "if(own, opponent, team) AS opponent",
                "if(own, NULL, rating) AS note",
                *[f"if(own, {name}, NULL) AS {name}" for name in ["result", *columns]],
            )
        )
        opponent_rating_sql = (
            "max(note) OVER (PARTITION BY team, opponent, season) AS other"
        )
        return with_mirrored_rows.selectExpr("*", opponent_rating_sql)
