"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

The corpus is partitioned into shards of bounded size. Each shard is indexed in its own forest and
queried in batches, and the per-shard results are merged. Search depth needs no tuning: the search
stops once the target recall is guaranteed (Aumüller et al., 2019).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yardmart.llm.arrays import ranges
from yardmart.llm.tiles import compare_tiles, replicate_to_tiles
from yardmart.llm.vectors import get_count_and_dimension, to_matrix, deduplicate_vectors
from yardmart.operators.ranking import top_k
from yardmart.runtime import materialize_scratch_table

# Each 64-bit key holds the tree index followed by the hash bits.
HASH_BITS, MAX_TREES = 56, 256


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    trees: int = 64,
    shard_rows: int = 8192,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Find the ``k`` nearest corpus rows to each query by Euclidean distance.

    Returns ``query_id``, a 1-based ``rank``, ``key_col`` and the exact distance as ``score``. Each
    true neighbour is found with probability at least ``recall``. Ties go to the smaller key, the
    row with the query's own key is excluded, and a corpus with too few rows is returned in full.

    Rows are dropped if their key is null, or their vector is null, zero or contains a null or
    non-finite element. Rows are deduplicated by key, and shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if not 1 <= trees <= MAX_TREES:
        raise ValueError(f"A forest has 1 to {MAX_TREES} trees, not {trees}.")
    valid_queries, valid_corpus = (
        materialize_scratch_table(
            deduplicate_vectors(df, key_col, vector_col).filter("vector IS NOT NULL")
        )
        for df in (queries, corpus)
    )
    counts, dimensions = zip(
        get_count_and_dimension(valid_queries), get_count_and_dimension(valid_corpus)
    )
    dimension = max(dimensions)

    def search_shard(query_batch: pa.RecordBatch, shard: pa.RecordBatch) -> dict:
        corpus_ids = shard["id"].to_numpy()
        query_ids = query_batch["id"].to_numpy()
        forest = PrefixForest(to_matrix(shard["vector"], dimension), trees, seed)
        query_vectors = to_matrix(query_batch["vector"], dimension)
        results = [
            forest.search(query, hashes, k, recall, skipped=corpus_ids == query_id)
            for query_id, query, hashes in zip(
                query_ids, query_vectors, forest.hashes(query_vectors)
            )
        ]
        rows, distances = zip(*results)
        return {
            "query_id": np.repeat(query_ids, [len(neighbours) for neighbours in rows]),
            "id": corpus_ids[np.concatenate(rows)],
            "score": np.concatenate(distances),
        }

    combined = valid_queries.withColumn("is_left", lit(True)).union(
        valid_corpus.select("*", lit(False))
    )
    tiles = replicate_to_tiles(
        combined.withColumn("group", lit(0)), *map(lit, counts), shard_rows
    )
    shard_results = compare_tiles(
        tiles, search_shard, "query_id long, id long, score double"
    )
    nearest = top_k(shard_results, ["query_id"], ["score", "id"], k)
    return nearest.select("query_id", "rank", col("id").alias(key_col), "score")


class PrefixForest:
    """LSH Forest that stores each tree as a sorted array of random hyperplane hashes.

    Hashes with a common prefix form a contiguous range, so no tree nodes are stored. The arrays are
    concatenated, so one vectorized binary search covers every tree.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0) -> None:
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], 64)
        )
        radii = np.linalg.norm(vectors - self.centre, axis=1)
        self.radii = radii.min(), radii.max()
        keys = self.hashes(vectors).ravel()
        order = keys.argsort()
        self.keys, self.rows = keys[order], order // trees

    def hashes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's hash key in each tree."""
        centred = points - self.centre
        bits = [
            np.packbits(centred @ planes > 0, axis=1).view(">u8")
            for planes in self.planes
        ]
        tree_ids = np.arange(len(self.planes), dtype=np.uint64)
        return tree_ids << HASH_BITS | np.hstack(bits) >> (64 - HASH_BITS)

    def search(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        k: int,
        recall: float,
        skipped: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the nearest neighbours found.

        The search starts at the longest prefix that any tree shares with the query, then ascends
        all trees level by level, scoring the candidates that each shorter prefix adds. Visited
        rows are marked in the ``skipped`` mask in place.
        """
        low = high = self.keys.searchsorted(hashes)
        adjacent_keys = self.keys.take([low - 1, low], mode="clip")
        max_depth = HASH_BITS - int((adjacent_keys ^ hashes).min()).bit_length()
        rows, distances = np.zeros(0, int), np.zeros(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = np.uint64((1 << (HASH_BITS - depth)) - 1)
            start = self.keys.searchsorted(hashes & ~suffix_mask)
            end = self.keys.searchsorted(hashes | suffix_mask, "right")
            candidates = self.rows[
                ranges(np.append(start, high), np.append(low - start, end - high))
            ]
            low, high = start, end
            if len(candidates := np.unique(candidates[~skipped[candidates]])):
                skipped[candidates] = True
                rows = np.append(rows, candidates)
                candidate_distances = np.linalg.norm(
                    self.vectors[candidates] - query, axis=1
                )
                distances = np.append(distances, candidate_distances)
                top_indices = np.lexsort((rows, distances))[:k]
                rows = rows[top_indices]
                distances = distances[top_indices]
            if len(rows) == k:
                tree_miss_probability = (
                    1 - self._same_bit_chance(query, distances[-1]) ** depth
                )
                if tree_miss_probability ** len(self.planes) <= 1 - recall:
                    break
        return rows, distances

    def _same_bit_chance(self, query: np.ndarray, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability within ``distance``."""
        query_radius = math.dist(query, self.centre)
        # Within the indexed rows' range of radii, use the one that maximizes the angle to the query.
        row_radius = np.clip(
            math.sqrt(max(query_radius**2 - distance**2, 0)), *self.radii
        )
        if query_radius * row_radius == 0:
            return 0.0
        cosine = (query_radius**2 + row_radius**2 - distance**2) / (
            2 * query_radius * row_radius
        )
        return 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi
