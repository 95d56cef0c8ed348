"""Group near-duplicate embeddings with a product-quantised inverted index (IVF-PQ).

Each distinct vector is encoded into one inverted list. As a query, it probes its nearest lists
plus every list whose centroid is within its search radius, with no cap on their number. Lookup
tables give the approximate distance from each query (``visitors``) to each vector in the list
(``members``). A member is pruned only if that distance exceeds the threshold by more than its own
quantisation error, so quantisation causes no false negatives. The remaining pairs are verified by
exact cosine similarity. Each tile emits link counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit

from yardmart.llm.arrays import (
    from_bytes,
    offsets_to_parent_indices,
    to_bytes,
    to_list_array,
)
from yardmart.llm.bounded import sample_by_id
from yardmart.llm.columns import block_udf, with_fields
from yardmart.llm.components import connected_components, local_components, relabel
from yardmart.llm.quantizer import SUBSPACE_WIDTH, ProductQuantizer
from yardmart.llm.tiles import compare_tiles, replicate_to_tiles
from yardmart.llm.vectors import (
    get_count_and_dimension,
    to_matrix,
    l2_normalize,
    deduplicate_vectors,
)
from yardmart.runtime import materialize_scratch_table

_TILE_LINKS_SCHEMA = "id long, root long, links long"
_SAMPLE_PER_LIST = 64
# Allows for float32 rounding error in squared distances.
_ROUNDING_TOLERANCE = 1e-4


def group_similar_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    sample_rows: int = 262_144,
    tile_rows: int = 1024,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per ``key_col`` with ``n_links`` (the number of linked vectors),
    ``component_id`` (the smallest key in the connected component) and ``kept`` (whether the row
    has that key). There are no false positives. All links are found for a vector within the
    distance threshold of its list's centroid, as in a large cluster of near-duplicates. For other
    vectors, probing is tuned to reach ``recall`` for pairs exactly at the threshold. A ``recall``
    of 1 finds every link, but compares all pairs of unclustered vectors.

    All rows are indexed, but the quantiser is fitted on at most ``sample_rows``. The number of
    lists is the square root of the distinct vector count, capped at ``sample_rows // 64``.

    Vectors that are null, all zeros or contain a null or non-finite element have no links, and
    shorter vectors are zero-padded. Rows are deduplicated by key, rows with a null key are
    dropped, other columns are ignored, and empty input returns an empty result.
    """
    vectors_df = materialize_scratch_table(
        deduplicate_vectors(embeddings_df, key_col, vector_col)
    )
    distinct_df = materialize_scratch_table(
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    count, dim = get_count_and_dimension(distinct_df)
    if count:
        dim += -dim % SUBSPACE_WIDTH
        num_lists = max(1, min(math.isqrt(count), sample_rows // _SAMPLE_PER_LIST))
        sample = sample_by_id(
            distinct_df, min(sample_rows, num_lists * _SAMPLE_PER_LIST), count
        ).toArrow()
        training_vectors = l2_normalize(
            to_matrix(sample["vector"].combine_chunks(), dim)
        )
        quantizer = ProductQuantizer.fit(
            training_vectors, num_lists, min_cosine, recall, seed
        )
        links_df = materialize_scratch_table(
            _probe_index(
                _build_index(distinct_df, quantizer), quantizer, min_cosine, tile_rows
            )
        )
    else:
        links_df = distinct_df.selectExpr("id", "id AS root", "0L AS links")
    counts_df = distinct_df.join(
        links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    components_df = relabel(
        counts_df.selectExpr(
            "vector", "id AS label", "copies - 1 + coalesce(links, 0) AS links"
        ),
        connected_components(links_df.select("id", "root")),
    )
    component_id = coalesce("label", "id")
    return vectors_df.join(components_df, "vector", "left").select(
        col("id").alias(key_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


def _build_index(distinct_df: DataFrame, quantizer: ProductQuantizer) -> DataFrame:
    """Materialise vectors with their ``home`` list, ``lists`` to probe, ``codes`` and ``error``."""

    def encode(vectors: pa.Array) -> pa.Array:
        points = l2_normalize(to_matrix(vectors, quantizer.centroids.shape[1]))
        nearest_lists, codes, error = quantizer.encode(points)
        row_offsets = np.arange(len(points) + 1)
        fields = {
            "home": nearest_lists[:, 0],
            "lists": to_list_array(*quantizer.visits(points, nearest_lists)),
            "codes": from_bytes(
                codes.flatten(), row_offsets * codes.shape[1], pa.binary()
            ),
            "error": error,
        }
        return pa.record_batch(fields).to_struct_array()

    encoded = block_udf(
        encode, "home int, lists array<int>, codes binary, error float"
    )("vector")
    return materialize_scratch_table(with_fields(distinct_df, encoded))


def _probe_index(
    index_df: DataFrame, quantizer: ProductQuantizer, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Compare the queries probing each inverted list (left) with its members (right)."""
    common_cols = ("id", "copies", "vector", "home")
    queries_df = index_df.selectExpr(
        *common_cols, "explode(lists) AS group", "true AS is_left"
    )
    members_df = index_df.selectExpr(
        *common_cols, "home AS group", "false AS is_left", "lists", "codes", "error"
    )
    combined_df = members_df.unionByName(queries_df, allowMissingColumns=True)
    sizes_df = combined_df.groupBy("group").agg(
        count_if("is_left").alias("visitors"),
        count_if(~col("is_left")).alias("members"),
    )
    with_sizes_df = combined_df.join(broadcast(sizes_df), "group")
    tiles_df = replicate_to_tiles(
        with_sizes_df, col("visitors"), col("members"), tile_rows
    )
    compare = partial(_link_tile_vectors, quantizer, min_cosine)
    return compare_tiles(
        tiles_df.drop("visitors", "members"), compare, _TILE_LINKS_SCHEMA
    )


def _link_tile_vectors(
    quantizer: ProductQuantizer,
    min_cosine: float,
    visitors: pa.RecordBatch,
    members: pa.RecordBatch,
) -> dict | None:
    """Return each linked vector's link count and component root (smallest id) within a tile."""
    dim = quantizer.centroids.shape[1]
    queries = l2_normalize(to_matrix(visitors["vector"], dim))
    codes = to_bytes(members["codes"])[0].reshape(len(members), -1)
    radii = quantizer.radius + members["error"].to_numpy()[:, None]
    sq_distances = quantizer.squared_distances(
        members["group"][0].as_py(), codes, queries
    )
    is_candidate = (
        sq_distances <= radii**2 + _ROUNDING_TOLERANCE
    ) & _pair_dedup_mask(visitors, members)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    cols = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return None
    members = members.take(rows)
    visitors = visitors.take(cols)
    cosines = l2_normalize(to_matrix(members["vector"], dim)) @ queries[cols].T
    linked = is_candidate[np.ix_(rows, cols)] & (cosines >= min_cosine)

    ids, nodes = np.unique(
        np.append(members["id"], visitors["id"]), return_inverse=True
    )
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(
        degrees,
        nodes,
        np.append(linked @ visitors["copies"], linked.T @ members["copies"]),
    )
    member_idx, query_idx = np.nonzero(linked)
    roots = ids[
        local_components(nodes[member_idx], nodes[len(rows) + query_idx], len(ids))
    ]
    return {
        "id": ids[degrees > 0],
        "root": roots[degrees > 0],
        "links": degrees[degrees > 0],
    }


def _pair_dedup_mask(visitors: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Deduplicate pairs that probe each other's lists, keeping the smaller id as the query."""
    home_lists, home_idx = np.unique(visitors["home"].to_numpy(), return_inverse=True)
    probed_lists = members["lists"].flatten().to_numpy()
    member_idx = offsets_to_parent_indices(members["lists"].offsets)
    is_home = np.isin(probed_lists, home_lists)
    probes_home = np.zeros((len(members), len(home_lists)), bool)
    probes_home[
        member_idx[is_home], np.searchsorted(home_lists, probed_lists[is_home])
    ] = True
    is_mutual = probes_home[:, home_idx]
    return ~is_mutual | (visitors["id"].to_numpy() < members["id"].to_numpy()[:, None])
