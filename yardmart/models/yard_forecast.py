"""Forecast a team's total yards in a game from its own form and that of the opposing defense."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from yardmart.model import TEAM_GAME_KEY, TEAM_WEEK_KEY, WEEK_KEY
from yardmart.models.form import compute_prior_form
from yardmart.models.scoring import linear_score
from yardmart.runtime import checkpoint

_FEATURES = [
    "gained_current",
    "gained_past",
    "allowed_current",
    "allowed_past",
    "stray_code",
]


def forecast_yards(metrics: DataFrame, season: int) -> DataFrame:
    """Forecast each team-game in ``season`` with a ridge regression fitted on earlier seasons.

    Forecasts use earlier weeks only. Without training data, they fall back to the team's own form.
    """
    games = checkpoint(
        metrics.select(*TEAM_GAME_KEY, col("team_total_yards").alias("actual_yards"))
    )
    is_training = col("season") < season
    is_target = col("season") == season
    (mean_yards,) = games.filter(is_training).agg(avg("actual_yards")).first()
    features_df = checkpoint(_with_features(games, mean_yards or 0.0))
    if mean_yards is None:
        forecast = col("gained_current")
    else:
        assembled_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(features_df)
        regression = LinearRegression(
            labelCol="actual_yards", regParam=0.01, solver="normal"
        )
        forecast = linear_score(
            regression.fit(assembled_df.filter(is_training)), _FEATURES
        )
    return features_df.filter(is_target).select(
        *TEAM_GAME_KEY, "actual_yards", forecast.alias("predicted_yards")
    )


def _with_features(games: DataFrame, mean_yards: float) -> DataFrame:
    observations = games.withColumn(
        "surplus", col("actual_yards") - mean_yards
    ).selectExpr(
        *WEEK_KEY,
        "stack(2, team, surplus, NULL, opponent, NULL, surplus) AS (team, gained, allowed)",
    )
    form = compute_prior_form(observations, ["gained", "allowed"])
    offense = form.select(*TEAM_WEEK_KEY, "gained_current", "gained_past")
    defense = form.selectExpr(
        *WEEK_KEY, "team AS opponent", "allowed_current", "allowed_past"
    )
    # A padded or lower-case team code is a typo in a row or two, so that "team" has few yards.
    is_malformed_code = expr("CAST(team != upper(trim(team)) AS DOUBLE)")
    return (
        games.join(offense, list(TEAM_WEEK_KEY))
        .join(defense, [*WEEK_KEY, "opponent"])
        .withColumn("stray_code", is_malformed_code)
    )
