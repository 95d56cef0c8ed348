"""Tests for nearest-neighbour search and embedding grouping against exact pairwise distances."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import min_node_by_component
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    data_folder,
    make_df,
    collect_sorted_rows,
)
from yardmart.llm import queries
from yardmart.llm.neighbours import PrefixForest, nearest_neighbours
from yardmart.llm.quantizer import ProductQuantizer
from yardmart.llm.similar_vectors import group_similar_vectors
from yardmart.llm.vectors import l2_normalize
from yardmart.sources.feeds import read_table

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


def make_embeddings_df(points):
    return make_df(SCHEMA, enumerate(points.tolist()))


def compute_recall(results, points):
    """Return mean recall@10, asserting that the reported distances are exact and sorted."""
    recalls = []
    for query_id in {row[0] for row in results}:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        recalls.append(np.isin(distances.argsort()[:10], ids).mean())
    return np.mean(recalls)


def test_recall_across_many_shards_with_varying_vector_norms():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 3, (1500, 1)) + 10
    df = make_embeddings_df(points)
    results = collect_sorted_rows(
        nearest_neighbours(df, df.filter("vec_id % 6 = 0"), shard_rows=200)
    )
    assert len(results) == 2500 and compute_recall(results, points) >= 0.95


def test_nearest_vectors_query_recall(spark):
    sf_dir = data_folder("sf0.1")
    rows = read_table(spark, sf_dir, "embeddings").orderBy("vec_id").collect()
    results = collect_sorted_rows(queries.nearest_vectors(spark, sf_dir))
    assert {row[0] for row in results} == set(range(0, len(rows), 100))
    assert compute_recall(results, np.array([row.embedding for row in rows])) >= 0.9


def test_search_visits_few_rows_on_clustered_data():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 32)).repeat(25, axis=0) + 0.2 * rng.normal(
        size=(5000, 32)
    )
    forest, hits = PrefixForest(points, trees=32), []
    for point, hashes in zip(points[::20], forest.hashes(points[::20])):
        visited = np.zeros(len(points), bool)
        rows, _ = forest.search(point, hashes, 10, 0.97, visited)
        hits.append(
            np.isin(np.linalg.norm(points - point, axis=1).argsort()[:10], rows)
        )
        assert visited.mean() < 0.02
    assert np.mean(hits) >= 0.97


def test_nearest_neighbours_handles_edge_case_rows():
    rows = [(1, [1.0, 0.0]), (5, [1.0, 3.0]), (4, [1.0, -3.0]), (3, [1.0]), (3, [1.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    df = make_df(SCHEMA, rows).selectExpr("*", "0 AS rank", "'x' AS vector")
    assert collect_sorted_rows(
        nearest_neighbours(df, df.filter("vec_id NOT BETWEEN 2 AND 9"))
    ) == [
        (1, 1, 3, 0.0),
        (1, 2, 4, 3.0),
        (1, 3, 5, 3.0),
    ]
    single_row_df = df.filter("vec_id = 1")
    assert collect_sorted_rows(nearest_neighbours(single_row_df, single_row_df)) == []
    assert collect_sorted_rows(nearest_neighbours(df.limit(0), df.limit(0))) == []


def test_estimated_distances_are_within_quantization_error():
    points = l2_normalize(np.random.default_rng(3).normal(size=(3000, 32)))
    quantizer = ProductQuantizer.fit(points, 40, min_cosine=0.9, recall=0.995)
    list_ids, codes, error = quantizer.encode(points)
    members = list_ids[:, 0] == 7
    estimated = np.sqrt(quantizer.squared_distances(7, codes[members], points).clip(0))
    exact = np.linalg.norm(points[members, None] - points, axis=2)
    assert (np.abs(estimated - exact) <= error[members, None] + 1e-3).all()
    assert 1 < quantizer.probes < 20 and error.mean() < 0.4


def test_groups_match_brute_force_when_clusters_span_many_tiles():
    rng = np.random.default_rng(4)
    clusters = rng.normal(size=(3, 30)).repeat(150, axis=0) + 0.2 * rng.normal(
        size=(450, 30)
    )
    duplicates = clusters[:1].repeat(300, axis=0)
    outliers = rng.normal(size=(250, 30))
    points = rng.permutation(np.vstack([clusters, duplicates, outliers]))
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.9
    group_ids = min_node_by_component(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    assert collect_sorted_rows(
        group_similar_vectors(make_embeddings_df(points), recall=1.0, tile_rows=32)
    ) == [
        (i, adjacency[i].sum() - 1, group_id, i == group_id)
        for i, group_id in group_ids.items()
    ]


@pytest.mark.parametrize("spread", [0.23, 0.35])
def test_cluster_spanning_many_inverted_lists_keeps_all_edges(spread):
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=64) + spread * rng.normal(size=(3000, 64))
    points = l2_normalize(
        rng.permutation(np.vstack([cluster, rng.normal(size=(1000, 64))]))
    )
    expected_degrees = (points @ points.T >= 0.9).sum(axis=1) - 1
    degrees = np.array(
        collect_sorted_rows(
            group_similar_vectors(make_embeddings_df(points)), "vec_id", "n_links"
        )
    )[:, 1]
    assert (
        degrees.sum() == expected_degrees.sum() and (degrees == expected_degrees).all()
    )


def test_full_recall_covers_every_similar_pair_even_far_from_centroids():
    rng = np.random.default_rng(7)
    base, orthogonal = (l2_normalize(rng.normal(size=(50_000, 64))) for _ in range(2))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    sides = base, 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal
    quantizer = ProductQuantizer.fit(base[:4096], 64, min_cosine=0.9, recall=1.0)
    probes_by_side = [quantizer.encode(side)[0] for side in sides]
    is_candidate = np.zeros(len(base), bool)
    for side, probes, other_probes in zip(sides, probes_by_side, probes_by_side[::-1]):
        list_ids, offsets = quantizer.visits(side, probes)
        is_candidate |= np.logical_or.reduceat(
            list_ids == other_probes[:, 0].repeat(np.diff(offsets)), offsets[:-1]
        )
    assert is_candidate.all()


def test_matches_pairs_just_above_threshold_and_none_below():
    rng = np.random.default_rng(5)
    base, orthogonal = (l2_normalize(rng.normal(size=(2000, 64))) for _ in range(2))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([0.9001, 0.8999], 1000)[:, None]
    points = np.vstack(
        [base, 5 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    degrees = np.array(
        collect_sorted_rows(
            group_similar_vectors(make_embeddings_df(points)), "vec_id", "n_links"
        )
    )[:, 1]
    assert 0.98 <= degrees[::2].mean() <= 1 and not degrees[1::2].any()
    assert (degrees[:2000] == degrees[2000:]).all()


def test_grouping_handles_edge_case_rows():
    rows = [
        (1, [1e200, 0.0]),
        (2, [1e-200]),
        (2, [1e-200]),
        (3, [0.0, 1.0]),
        (None, [0.0, 1.0]),
    ]
    df = make_df(SCHEMA, [*rows, *enumerate(INVALID_VECTORS, 10)]).selectExpr(
        "*", "0 AS id", "1 AS kept"
    )
    assert collect_sorted_rows(group_similar_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 16))),
    ]
    assert collect_sorted_rows(group_similar_vectors(df.filter("vec_id = 10"))) == [
        (10, 0, 10, True)
    ]
    assert collect_sorted_rows(group_similar_vectors(df.limit(0))) == []


def test_transitive_embedding_groups_match_sql(spark, tmp_path):
    unit_vectors = [
        [math.cos(angle), math.sin(angle)] for angle in (0.8, 0, 0.4, 0.4, 2, 3)
    ]
    table = make_arrow_table(SCHEMA, enumerate([*INVALID_VECTORS, *unit_vectors]))
    pq.write_table(table, tmp_path / "embeddings.parquet")
    groups_df = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert_matches_sql(groups_df, queries.VECTOR_GROUPS_SQL, tmp_path)
