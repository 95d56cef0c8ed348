"""Group near-duplicate documents using min-max LSH and exact Jaccard verification.

Groups are connected components, so a pair only needs comparing if it is not already connected:

1. Documents with identical shingle sets are deduplicated to the smallest id before banding.
2. Every member of a bucket is compared with the bucket's smallest id, the pivot. This connects a
   near-duplicate cluster of any size with about one comparison per document.
3. In buckets that still span several components, every cross-component pair is compared. This
   exhaustively covers what step 2 missed, so no bucket is capped and no candidate is dropped.

Comparisons run in tiles of bounded size: pairs are filtered by signature, then verified on text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, xxhash64

from yardmart.llm.arrays import to_bytes
from yardmart.llm.bounded import filter_by_ids
from yardmart.llm.columns import block_udf, sanitize_text, with_fields
from yardmart.llm.components import connected_components, relabel
from yardmart.llm.minmax import SKETCH_SCHEMA, MinMaxScheme
from yardmart.llm.tiles import compare_tiles, replicate_to_tiles
from yardmart.operators.hot_keys import join_lookup
from yardmart.runtime import materialize_scratch_table

# Target weight for each side of a tile. A text's weight is 1, plus 1 per _BYTES_PER_WEIGHT bytes.
TILE_WEIGHT, _BYTES_PER_WEIGHT = 256, 16 << 10


def group_near_duplicates(
    documents: DataFrame,
    scheme: MinMaxScheme | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Label each document with the smallest integer key in its near-duplicate component.

    Returns ``key_col``, ``n_shingles``, ``component_id``, ``kept`` (true for that smallest key) and
    ``n_rows``. By default, near duplicates have a Jaccard similarity of at least 0.8 on five-word
    shingles. Texts are never truncated, and null or blank texts match nothing.

    Rows that share a key count as one document of ``n_rows`` rows, represented by the text with the
    most shingles. Rows with a null key are dropped, other columns are ignored, and empty input
    returns an empty result.
    """
    groups = _assign_components(
        documents, scheme or MinMaxScheme(), key_col, text_col, tile_weight
    )
    return groups.select(
        col("id").alias(key_col),
        "n_shingles",
        col("label").alias("component_id"),
        expr("id = label AS kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    scheme: MinMaxScheme | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for each group of :func:`group_near_duplicates`.

    If several rows share a retained key, one row with the representative text is kept. All rows
    with a null key are kept.
    """
    groups = _assign_components(
        documents, scheme or MinMaxScheme(), key_col, text_col, TILE_WEIGHT
    )
    affected = materialize_scratch_table(groups.filter("id != label OR n_rows > 1"))
    unaffected = filter_by_ids(documents, key_col, affected.select("id"), "anti")
    duplicate_keys = affected.filter("id = label")
    deduplicated = (
        filter_by_ids(documents, key_col, duplicate_keys.select("id"), "semi")
        .select(
            col(key_col).cast("long").alias("id"),
            xxhash64(sanitize_text(text_col)).alias("version"),
            struct("*").alias("row"),
        )
        .groupBy("id", "version")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
        .join(duplicate_keys, ["id", "version"], "semi")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _assign_components(
    documents: DataFrame,
    scheme: MinMaxScheme,
    key_col: str,
    text_col: str,
    tile_weight: int,
) -> DataFrame:
    """Return one row per ``id`` with its component ``label`` and text hash (``version``)."""
    texts = (
        documents.select(
            col(key_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
        )
        .filter("id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )
    sketches = materialize_scratch_table(_compute_sketches(texts, scheme))
    distinct_sets = materialize_scratch_table(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct("id", "version", "weight", "signature")).alias("first"))
        .select("digest", "first.*")
    )
    members = materialize_scratch_table(_bucket_members(distinct_sets, scheme))
    candidate_docs = materialize_scratch_table(
        filter_by_ids(texts, "id", members.select("id"), "semi")
        .dropDuplicates(["id", "version"])
        .join(distinct_sets.select("id", "version", "signature"), ["id", "version"])
    )

    def find_components(candidates: DataFrame) -> DataFrame:
        tiles = replicate_to_tiles(
            candidates, col("left_size"), col("right_size"), tile_weight
        )
        return connected_components(
            _find_duplicate_edges(tiles, candidate_docs, scheme)
        )

    pivot_labels = find_components(_pivot_candidates(members))
    merged_labels = find_components(_cross_component_candidates(members, pivot_labels))
    labels = relabel(
        relabel(distinct_sets.selectExpr("digest", "id AS label"), pivot_labels),
        merged_labels,
    )
    return sketches.join(labels, "digest", "left").selectExpr(
        "id", "version", "n_rows", "n_shingles", "coalesce(label, id) AS label"
    )


def _compute_sketches(texts: DataFrame, scheme: MinMaxScheme) -> DataFrame:
    weight = expr(f"CAST(1 + octet_length(text) DIV {_BYTES_PER_WEIGHT} AS INT)")
    largest_sketch = F.max(
        struct("n_shingles", "version", "weight", "digest", "signature")
    )
    return (
        with_fields(
            texts, block_udf(scheme.sketch, SKETCH_SCHEMA)("text"), weight=weight
        )
        .groupBy("id")
        .agg(count("*").alias("n_rows"), largest_sketch.alias("sketch"))
        .select("id", "n_rows", "sketch.*")
    )


def _bucket_members(distinct_sets: DataFrame, scheme: MinMaxScheme) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with the smallest id as each ``pivot``."""
    band_rows = scheme.band_rows
    banded = distinct_sets.selectExpr(
        "*", f"explode(sequence(0, {scheme.bands - 1})) AS band"
    ).selectExpr(
        *("id", "weight", "band"),
        f"xxhash64(band, substr(signature, band * {band_rows} + 1, {band_rows})) AS bucket",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("size")
    )
    return banded.join(materialize_scratch_table(buckets.filter("size > 1")), "bucket")


def _pivot_candidates(members: DataFrame) -> DataFrame:
    """Build candidate groups with a pivot on the left and its buckets' members on the right."""
    candidates = members.selectExpr("pivot AS group", "id", "weight").distinct()
    group_sizes = candidates.groupBy("group").agg(F.sum("weight").alias("right_size"))
    return join_lookup(candidates, group_sizes, ["group"]).selectExpr(
        *("group", "id", "id AS label", "0 AS band", "id = group AS is_left"),
        *("false AS on_both_sides", "1 AS left_size", "right_size"),
    )


def _cross_component_candidates(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build candidate groups for buckets that span multiple components.

    The right side is the whole bucket. The left side excludes its largest component by weight.
    """
    labelled = relabel(
        members.filter("size > 2").withColumn("label", col("id")), components
    )
    mixed_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            F.sum("weight").alias("right_size"),
        )
        .filter("main.weight < right_size")
    )
    return join_lookup(labelled, mixed_buckets, ["bucket"]).selectExpr(
        *(
            "bucket AS group",
            "id",
            "label",
            "band",
            "label != main.label AS on_both_sides",
        ),
        "explode(if(label = main.label, array(false), array(false, true))) AS is_left",
        *("right_size - main.weight AS left_size", "right_size"),
    )


def _find_duplicate_edges(
    tiles: DataFrame, candidate_docs: DataFrame, scheme: MinMaxScheme
) -> DataFrame:
    """Return verified near-duplicate edges between labels, as a spanning forest per tile."""
    tiles = tiles.drop("left_size", "right_size").join(
        candidate_docs.select("id", "signature"), "id"
    )
    signature_matches = compare_tiles(
        tiles,
        partial(_filter_by_signature, scheme),
        "group long, tile long, is_left boolean, id long, label long, partners array<int>",
    )
    with_texts = signature_matches.join(candidate_docs.select("id", "text"), "id")
    return compare_tiles(
        with_texts, partial(_verify_candidate_pairs, scheme), "label long, other long"
    )


def _filter_by_signature(
    scheme: MinMaxScheme, left: pa.RecordBatch, right: pa.RecordBatch
) -> dict | None:
    """Filter a tile to rows whose signature meets ``min_agreement`` with one on the other side.

    Each left row lists its ``partners`` as indices into the retained right rows.
    """
    left_sigs, right_sigs = (
        to_bytes(side["signature"])[0].reshape(len(side), -1) for side in (left, right)
    )
    right_ids = right["id"].to_numpy()
    right_labels = right["label"].to_numpy()
    on_both_sides = right["on_both_sides"].to_numpy(zero_copy_only=False)
    band = left["band"][0].as_py()
    partners = {}
    for left_idx, (left_id, left_label) in enumerate(
        zip(left["id"].to_numpy(), left["label"].to_numpy())
    ):
        candidates = np.flatnonzero(
            (right_labels != left_label) & ~(on_both_sides & (right_ids < left_id))
        )
        matches = right_sigs[candidates] == left_sigs[left_idx]
        is_similar = (
            matches.view(np.uint8).sum(axis=1, dtype=np.uint32) >= scheme.min_agreement
        )
        if is_similar.any():
            # A pair that collides in several bands is only verified in the first one.
            earlier_bands = matches[is_similar].reshape(
                -1, scheme.bands, scheme.band_rows
            )[:, :band]
            if len(
                selected := candidates[is_similar][
                    ~earlier_bands.all(axis=2).any(axis=1)
                ]
            ):
                partners[left_idx] = selected
    if not partners:
        return None
    right_indices = np.unique(np.concatenate(list(partners.values())))
    filtered = pa.concat_batches([left.take(list(partners)), right.take(right_indices)])
    partner_lists = [
        right_indices.searchsorted(indices) for indices in partners.values()
    ] + [None] * len(right_indices)
    columns = {
        name: filtered[name] for name in ("group", "tile", "is_left", "id", "label")
    }
    return columns | {"partners": partner_lists}


def _verify_candidate_pairs(
    scheme: MinMaxScheme, left: pa.RecordBatch, right: pa.RecordBatch
) -> dict | None:
    """Verify pairs by exact Jaccard similarity, skipping those already connected in this tile."""
    rows = pa.concat_batches([right, left])
    sets = scheme.shingle_sets(rows["text"])
    labels = rows["label"].to_numpy().copy()
    edges = []
    for left_idx, partners in enumerate(left["partners"].to_pylist(), len(right)):
        for right_idx in partners:
            if labels[left_idx] != labels[right_idx] and scheme.are_near(
                sets[left_idx], sets[right_idx]
            ):
                min_label, max_label = sorted((labels[left_idx], labels[right_idx]))
                labels[labels == max_label] = min_label
                edges.append((min_label, max_label))
    return dict(zip(("label", "other"), zip(*edges)))
