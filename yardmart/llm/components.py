"""Distributed and in-memory connected components over edge lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from yardmart.operators.hot_keys import join_lookup
from yardmart.runtime import materialize_scratch_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to the minimum id in its component, ``to``.

    The minimum ids themselves are omitted. Alternates large-star and small-star steps (Kiveris et
    al., 2014): iterations are logarithmic in component size, the edge count never grows, and each
    step is an aggregation with map-side combine plus a join whose skewed keys Spark can split.
    """
    id_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("to")
    )
    edges_df = materialize_scratch_table(oriented_df.filter("id != to").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_scratch_table(_small_star(_large_star(edges_df)))
    return edges_df


def relabel(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each row's ``label`` with the minimum id in that label's component."""
    joined_df = df.join(components_df.toDF("label", "smallest"), "label", "left")
    return joined_df.withColumn("label", coalesce("smallest", "label")).drop("smallest")


def local_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node in their component, in memory."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("to").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df).toDF("to", "lowest"), ["to"], "left"
    )
    return joined_df.selectExpr("id", "coalesce(lowest, to) AS to")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df), ["id"])
    return joined_df.selectExpr(
        "if(to = lowest, id, to) AS id", "lowest AS to"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, true, to, false) AS (node, is_upper)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("count(*) > 1 AND max(is_upper) AS unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0
