"""Predict the home win probability from both teams' prior point margins and yards."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, struct

from yardmart.analysis.games import unpivot_games
from yardmart.model import GAME_KEY, TEAM_WEEK_KEY, WEEK_KEY
from yardmart.models.form import compute_prior_form
from yardmart.models.scoring import linear_score
from yardmart.runtime import checkpoint

_FEATURES = ["points_current", "points_past", "yards_current", "yards_past"]


def predict_winners(games: DataFrame, metrics: DataFrame, season: int) -> DataFrame:
    """Fit a logistic regression on earlier seasons and predict each game in ``season``.

    Predictions use earlier weeks only. With no training data, the probability is 0.5.
    """
    examples = checkpoint(_with_features(games, metrics))
    training = examples.filter(col("season") < season)
    if training.isEmpty():
        log_odds = lit(0.0)
    else:
        vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            training
        )
        regression = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
        model = regression.fit(
            vectors.withColumn("label", col("home_won").cast("double"))
        )
        log_odds = linear_score(model, _FEATURES)
    probability = (1 / (1 + exp(-log_odds))).alias("home_win_probability")
    return examples.filter(col("season") == season).select(
        *GAME_KEY, "home_won", probability
    )


def _with_features(games: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each game's outcome and the home-minus-away difference for each feature."""
    points = unpivot_games(games).selectExpr(
        *TEAM_WEEK_KEY, "double(scored) - conceded AS points"
    )
    # Yards gained count as negative for the opponent, which centers the feature on 0.
    yards = metrics.selectExpr(
        *WEEK_KEY,
        "stack(2, team, team_total_yards, opponent, -team_total_yards) AS (team, yards)",
    )
    observations = points.unionByName(yards, allowMissingColumns=True)
    form = checkpoint(
        compute_prior_form(observations, ["points", "yards"]).select(
            *TEAM_WEEK_KEY, struct(*_FEATURES)
        )
    )
    return (
        games.join(form.toDF(*WEEK_KEY, "home_team", "home"), [*WEEK_KEY, "home_team"])
        .join(form.toDF(*WEEK_KEY, "away_team", "away"), [*WEEK_KEY, "away_team"])
        .selectExpr(
            *GAME_KEY,
            "home_score > away_score AS home_won",
            *[f"home.{name} - away.{name} AS {name}" for name in _FEATURES],
        )
    )
