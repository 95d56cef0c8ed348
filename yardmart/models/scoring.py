"""Predictions from a fitted linear model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return a fitted model's linear predictor as a column expression.

    Weights are rounded to seven decimals to keep predictions reproducible, because their last
    digits depend on the order in which tasks finish.
    """
    intercept, *weights = (
        round(float(w), 7) for w in (model.intercept, *model.coefficients)
    )
    return sum(
        (col(name) * weight for name, weight in zip(feature_cols, weights)),
        lit(intercept),
    )
