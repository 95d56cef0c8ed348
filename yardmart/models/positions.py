"""Predict player positions from their stats to impute positions missing from the feed."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from yardmart.analysis.players import PLAYER_SEASON_KEY
from yardmart.functions.aggregates import mode_from_counts
from yardmart.model import MEASURES
from yardmart.runtime import checkpoint

# Per-game means are bucketed on a log2 scale in units of 0.25, from 0 (mean <= 0) up to this cap.
_MAX_BUCKET = 11
_FEATURE_VOCABULARY = [
    f"{name}:{bucket}" for name in MEASURES for bucket in range(_MAX_BUCKET + 1)
]


def infer_positions(player_stats: DataFrame, season: int) -> DataFrame:
    """Train on earlier seasons and predict a position for each player in ``season``.

    The model is naive Bayes over the bucketed means of a player's measures, so it trains in a
    single counting pass and uses no id, name or team features. The prediction is null if no
    earlier player has a listed position. The model has a class for every position, however rare.
    """
    encoder = CountVectorizerModel.from_vocabulary(
        _FEATURE_VOCABULARY, "traits", "features"
    )
    players = encoder.transform(
        checkpoint(aggregate_player_seasons(player_stats)).withColumn(
            "traits", _feature_tokens()
        )
    )
    training = players.filter(
        (col("season") < season) & col("listed_position").isNotNull()
    )
    target_players = players.filter(col("season") == season)
    label_indexer = StringIndexer(inputCol="listed_position", outputCol="label").fit(
        training
    )
    if label_indexer.labels:
        model = NaiveBayes(smoothing=0.1).fit(label_indexer.transform(training))
        decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_position",
            labels=label_indexer.labels,
        )
        predictions = decoder.transform(model.transform(target_players))
    else:
        predictions = target_players.withColumn(
            "predicted_position", lit(None).cast("string")
        )
    return predictions.select("player_id", "listed_position", "predicted_position")


def _feature_tokens() -> Column:
    bucket_sql = f"least(ceil(log2(1 + 4 * greatest({{}}, 0))), {_MAX_BUCKET})"
    return array(
        *[expr(f"concat('{name}:', {bucket_sql.format(name)})") for name in MEASURES]
    )


def aggregate_player_seasons(player_stats: DataFrame) -> DataFrame:
    """Return the most frequent ``listed_position`` and each measure's mean per player-season."""
    by_position = (
        player_stats.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEY, "position")
        .agg(count("*").alias("lines"), *[F.sum(name).alias(name) for name in MEASURES])
    )
    return by_position.groupBy(*PLAYER_SEASON_KEY).agg(
        mode_from_counts("position", "lines").alias("listed_position"),
        *[expr(f"sum({name}) / sum(lines) AS {name}") for name in MEASURES],
    )
