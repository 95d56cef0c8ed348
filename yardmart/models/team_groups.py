"""Connected components of each season's schedule graph, within which ratings are comparable.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every team
into the vertex with the lowest seeded hash among itself and its neighbours. The graph shrinks
geometrically, so the iteration count grows with the logarithm of the number of teams rather than
with the graph's diameter, and no component has to be collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from yardmart.analysis.games import scheduled_team_games
from yardmart.model import TEAM_SEASON_KEY
from yardmart.operators.hot_keys import join_lookup
from yardmart.runtime import checkpoint


def find_connected_components(schedule: DataFrame) -> DataFrame:
    """Label each scheduled team with its component's smallest team code and its size."""
    edges = checkpoint(scheduled_team_games(schedule).drop("week").distinct())
    mappings = []
    while True:
        mappings.append(_choose_merge_targets(edges, seed=len(mappings)))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    # Compose the mappings in reverse, smallest first, so each join is only as large as its iteration.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("season", "target", "final")
        labels = join_lookup(
            mapping, final_labels, ["season", "target"], "left"
        ).selectExpr(*TEAM_SEASON_KEY, "coalesce(final, target) AS target")
    labels = checkpoint(labels)
    components = labels.groupBy("season", "target").agg(
        F.min("team").alias("group_team"), count("*").alias("group_size")
    )
    return join_lookup(labels, components, ["season", "target"]).drop("target")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each team to the ``target`` with the lowest hash among itself and its opponents."""
    # Use hashes instead of random numbers so that task retries are deterministic.
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("code"))
        for endpoint in ("team", "opponent")
    ]
    return edges.groupBy(*TEAM_SEASON_KEY).agg(
        F.min(least(*candidates))["code"].alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets and drop self-loops. Edges are bidirectional."""
    opponent_targets = targets.toDF("season", "opponent", "other")
    return (
        join_lookup(edges, targets, TEAM_SEASON_KEY)
        .transform(join_lookup, opponent_targets, ["season", "opponent"])
        .filter("target != other")
        .selectExpr("season", "target AS team", "other AS opponent")
        .distinct()
    )
