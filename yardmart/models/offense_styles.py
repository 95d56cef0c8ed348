"""Cluster offensive styles by total yards and pass share instead of using fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit, stddev_pop, struct

from yardmart.model import TEAM_SEASON_KEY
from yardmart.runtime import checkpoint

Center = tuple[float, float]

# Maps each profile column used for clustering to its standardized column name.
_AXES = {"avg_total_yards": "x", "pass_share": "y"}


def cluster_styles(
    profiles: DataFrame, num_styles: int = 4, min_games: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster team-seasons with k-means, adding ``style`` and that style's unscaled means.

    Both features are scaled to unit variance. Styles are numbered from 1 by ascending total
    yards. There are fewer than ``num_styles`` only if there are fewer distinct points.
    """
    is_eligible = (col("games") >= min_games) & col("pass_share").isNotNull()
    points = _standardize_features(
        checkpoint(profiles.filter(is_eligible).select(*TEAM_SEASON_KEY, *_AXES))
    )
    centers = (
        [(0.0, 0.0)] if points.isEmpty() else _fit_centers(points, num_styles, seed)
    )
    assigned = points.select(
        *TEAM_SEASON_KEY, *_AXES, _nearest_center(centers)["style"].alias("style")
    )
    # Small enough to broadcast: one row per style.
    means = assigned.groupBy("style").agg(
        avg("avg_total_yards").alias("center_total_yards"),
        avg("pass_share").alias("center_pass_share"),
    )
    return assigned.join(broadcast(means), "style").select(
        *assigned.columns, "center_total_yards", "center_pass_share"
    )


def _standardize_features(points: DataFrame) -> DataFrame:
    """Add each feature divided by its standard deviation; a constant feature becomes 0."""
    stddevs = points.agg(*[stddev_pop(name).alias(name) for name in _AXES]).first()
    return points.withColumns(
        {
            axis: col(name) / stddevs[name] if stddevs[name] else lit(0.0)
            for name, axis in _AXES.items()
        }
    )


def _fit_centers(points: DataFrame, num_styles: int, seed: int) -> list[Center]:
    """Run k-means, then reseed each empty cluster at the point farthest from its nearest center."""
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    model = KMeans(k=num_styles, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
    centers = [(float(x), float(y)) for x, y in model.clusterCenters()]
    while True:
        nearest = _nearest_center(centers)
        clusters = (
            points.groupBy(nearest["style"].alias("style"))
            .agg(F.max(struct(nearest["distance"], "x", "y")).alias("outermost"))
            .collect()
        )
        centers = sorted(centers[cluster.style - 1] for cluster in clusters)
        distance, x, y = max(cluster.outermost for cluster in clusters)
        if len(centers) == num_styles or distance == 0:
            return centers
        centers.append((x, y))


def _nearest_center(centers: Sequence[Center]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its ``style``."""
    candidates = [
        f"struct(power(x - {x!r}D, 2) + power(y - {y!r}D, 2) AS distance, {style} AS style)"
        for style, (x, y) in enumerate(centers, start=1)
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")
