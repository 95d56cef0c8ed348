"""Detect license text anywhere in a document, using only built-in Spark functions.

Texts are split into two-word shingles, which are grouped into short overlapping windows. Each
window's MinHash LSH bands are joined to those of the template windows to find candidate templates
and their start positions. Candidates are then verified by computing exact containment.
Retrieval cost scales with the amount of text, not with the number of templates.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from yardmart.llm.bounded import filter_by_ids
from yardmart.llm.license_templates import TEMPLATES, LicenseTemplate
from yardmart.runtime import materialize_scratch_table

# Window size and stride, in shingles. Any two adjacent shingles share a window.
WINDOW, STRIDE = 4, 3
BAND_ROWS = 2
MIN_TEMPLATE_WORDS = 3
# The templates and their band keys are broadcast; this many keys take about 100 MB.
MAX_BAND_KEYS = 1_000_000

_HASH_MASK = (1 << 31) - 1


def required_band_count(similarity: float, false_negative_rate: float) -> int:
    """Return the LSH band count that meets ``false_negative_rate`` at this Jaccard similarity."""
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**BAND_ROWS))
    )


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find, per document, the templates that match a passage with at least ``min_containment``.

    Returns ``key``, ``license``, ``template``, ``containment`` and the template's best passage:
    ``first_word`` and ``end_word`` (zero-based, end exclusive) and its ``wording``. Case,
    punctuation and line breaks are ignored. If several templates match the same passage, such as
    two versions of a license, only the best is kept, ranked by containment, length, then name.

    The worst case for retrieval is a three-word template, which fills half a window. The band
    count is chosen to keep the miss probability at that similarity within ``false_negative_rate``.
    Five consecutive words of any template exceed that similarity, and seven are always retrieved.

    Null and empty texts match nothing, and long texts are not truncated. Rows with the same key,
    including null, are treated as one document. Other columns are ignored, and empty input yields
    empty output.
    """
    num_bands = required_band_count(
        (MIN_TEMPLATE_WORDS - 1) / WINDOW, false_negative_rate
    )
    templates_df = _build_template_table(documents_df.sparkSession, templates)
    max_words = _validate_template_sizes(templates_df, num_bands)
    texts_df = documents_df.select(
        col(key).alias("id"), col(text).cast("string").alias("text")
    )
    candidates_df = materialize_scratch_table(
        _select_candidate_passages(
            _find_lsh_collisions(texts_df, templates_df, num_bands), min_containment
        )
    )
    passages_df = _fetch_passage_words(
        texts_df, candidates_df, reach=2 * (max_words + WINDOW)
    )
    matches_df = _compute_containment(passages_df, templates_df).filter(
        col("containment") >= min_containment
    )
    return _suppress_overlapping_matches(matches_df).select(
        col("id").alias(key),
        *("license", "template", "containment", "first_word", "end_word", "wording"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of templates tokenized into ``words``, numbered by descending name."""
    sorted_templates = sorted(
        templates, key=lambda template: template.name, reverse=True
    )
    template_array = from_json(
        lit(json.dumps([template._asdict() for template in sorted_templates])),
        "array<struct<license: string, name: string, text: string>>",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("number", "entry"))
        .select(
            "number",
            "entry.license",
            col("entry.name").alias("template"),
            _tokenize("entry.text").alias("words"),
        )
    )


def _validate_template_sizes(templates_df: DataFrame, num_bands: int) -> int:
    """Return the maximum word count, raising if templates are too short or too large in total."""
    size = F.size("words")
    min_words, max_words, total = templates_df.agg(
        F.min(size), F.max(size), F.sum(size)
    ).first()
    if min_words is None or min_words < MIN_TEMPLATE_WORDS:
        raise ValueError(
            f"A scan needs templates of at least {MIN_TEMPLATE_WORDS} words each."
        )
    if total * num_bands > MAX_BAND_KEYS:
        raise ValueError(
            f"One scan takes templates of {MAX_BAND_KEYS // num_bands} words in all."
        )
    return max_words


def _find_lsh_collisions(
    texts_df: DataFrame, templates_df: DataFrame, num_bands: int
) -> DataFrame:
    """Find windows that share a band key with a template, and the template's implied start."""
    template_words_df = templates_df.select(
        "number", "words", F.size("words").alias("length")
    )
    window_hashes = struct(*_window_shingle_hashes()).alias("piece")
    index_df = _compute_band_keys(template_words_df, 1, num_bands).select(
        "band_key", "number", "length", col("start").alias("offset"), window_hashes
    )
    windows_df = _compute_band_keys(
        texts_df.select("id", _tokenize("text").alias("words")), STRIDE, num_bands
    )
    collisions_df = windows_df.join(broadcast(index_df), "band_key")
    # A single common bigram, such as "of the", can cause a collision without indicating a match.
    template_hashes = [
        col("piece")[name] for name in index_df.schema["piece"].dataType.names
    ]
    shared_count = sum(
        (shingle.isin(template_hashes) & (col("start") + i < F.size("hashes"))).cast(
            "int"
        )
        for i, shingle in enumerate(_window_shingle_hashes())
    )
    return (
        collisions_df.filter(shared_count >= MIN_TEMPLATE_WORDS - 1)
        .selectExpr("id", "number", "length", "start", "start - offset AS anchor")
        .distinct()
    )


def _select_candidate_passages(
    collisions_df: DataFrame, min_containment: float
) -> DataFrame:
    """Select passages to verify, each as a document, template, word offset and word count."""
    # Each missing shingle isolates at most one other; the rest fall within colliding windows.
    min_covered = (2 * min_containment - 1) * (col("length") - 1) - 1
    # Pad both sides to allow for inserted or deleted words and partially overlapping windows.
    padding = expr("CAST(length / 4 AS INT)") + WINDOW - 2
    return (
        collisions_df.groupBy("id", "number", "length")
        .agg(
            collect_set("start").alias("starts"), collect_set("anchor").alias("anchors")
        )
        .filter(F.size("starts") * WINDOW >= min_covered)
        .withColumn("anchor", explode("anchors"))
        .withColumn("skipped", greatest(col("anchor") - padding, lit(0)))
        .select("id", "number", "skipped", (col("length") + 2 * padding).alias("taken"))
    )


def _compute_band_keys(df: DataFrame, stride: int, num_bands: int) -> DataFrame:
    """Explode ``words`` into one row per window and band, with its ``start`` and ``band_key``.

    The rows are never materialized or shuffled; they are only loop iterations in generated code.
    """
    rng = random.Random(0)
    multipliers = [
        [rng.getrandbits(31) | 1 for _ in range(BAND_ROWS)] for _ in range(num_bands)
    ]
    permutations = ", ".join(
        f"struct({', '.join(f'{m}L' for m in row)})" for row in multipliers
    )
    hashes = _map_bigrams(
        col("words"), lambda *pair: xxhash64(*pair).bitwiseAND(_HASH_MASK)
    )
    last_start = greatest(F.size("hashes") - WINDOW, lit(0))
    starts = concat(sequence(lit(0), last_start, lit(stride)), array(last_start))
    min_hashes = [
        least(
            *[
                (col(f"col{row + 1}") * h).bitwiseAND(_HASH_MASK)
                for h in _window_shingle_hashes()
            ]
        )
        for row in range(BAND_ROWS)
    ]
    return (
        df.withColumn("hashes", hashes)
        .drop("words")
        .withColumn("start", explode(when(F.size("hashes") > 0, starts)))
        .select("*", inline(expr(f"array({permutations})")))
        .withColumn("band_key", xxhash64(*min_hashes))
    )


def _window_shingle_hashes() -> list[Column]:
    """Return the shingle hashes of the window at ``start``, padded with the last hash if short."""
    last_index = F.size("hashes") - 1
    return [get("hashes", least(col("start") + i, last_index)) for i in range(WINDOW)]


def _fetch_passage_words(
    texts_df: DataFrame, candidates_df: DataFrame, reach: int
) -> DataFrame:
    """Add the ``words`` of each candidate passage, which is at most ``reach`` words long.

    Texts are split into chunks that overlap by ``reach`` words, so no row has to carry a full
    text or all of its passages.
    """
    stride, chunk_size = 3 * reach, 4 * reach

    def split_into_chunks(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words), lit(0)), lit(stride))
        return transform(
            starts, lambda i: concat_ws(" ", F.slice(words, i + 1, chunk_size))
        )

    # Use integer ids as they are, since nearby values pack more compactly than hashes.
    numeric_id = expr("coalesce(try_cast(string(id) AS BIGINT), xxhash64(id)) AS lot")
    # Pass the words as a lambda argument so each text is tokenized once, not once per chunk.
    chunks = posexplode(transform(array(_tokenize("text")), split_into_chunks)[0])
    filtered_df = filter_by_ids(
        texts_df.select("*", numeric_id),
        "lot",
        candidates_df.select(numeric_id),
        "semi",
    )
    return candidates_df.join(
        filtered_df.select(col("id").alias("owner"), chunks.alias("place", "section")),
        expr(f"id <=> owner AND skipped DIV {stride} = place"),
    ).withColumn(
        "words", expr(f"slice(split(section, ' '), skipped % {stride} + 1, taken)")
    )


def _compute_containment(passages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute the exact fraction of the template's distinct shingles found in each passage."""
    template_shingles_df = templates_df.select(
        *("number", "license", "template"),
        array_distinct(_shingles(col("words"))).alias("wanted"),
        F.size("words").alias("length"),
    )
    joined_df = (
        passages_df.join(broadcast(template_shingles_df), "number")
        .withColumn("present", _shingles(col("words")))
        .withColumn("shared", array_intersect("present", "wanted"))
    )
    first_pos, last_pos = (
        array_position("present", try_element_at("shared", lit(index))).cast("int")
        for index in (1, -1)
    )
    return joined_df.select(
        *("id", "number", "license", "template", "length"),
        (F.size("shared") / F.size("wanted")).alias("containment"),
        (col("skipped") + first_pos - 1).alias("first_word"),
        (col("skipped") + last_pos + 1).alias("end_word"),
        array_join(F.slice("words", first_pos, last_pos - first_pos + 2), " ").alias(
            "wording"
        ),
    )


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Keep each template's best match, unless a better match overlaps more than half of it."""
    sort_key = struct("containment", "length", "number", -col("first_word"))
    match = struct(sort_key.alias("merit"), *matches_df.drop("id").columns)
    best_matches_df = (
        matches_df.groupBy("id", "number")
        .agg(F.max(match).alias("match"))
        .groupBy("id")
        .agg(collect_list("match").alias("matches"))
    )

    def suppresses(other: Column, current: Column) -> Column:
        end = least(other.end_word, current.end_word)
        overlap = end - greatest(other.first_word, current.first_word)
        return (other.merit > current.merit) & (
            2 * overlap > current.end_word - current.first_word
        )

    unsuppressed = F.filter(
        "matches",
        lambda current: ~exists("matches", lambda other: suppresses(other, current)),
    )
    return best_matches_df.select("id", inline(unsuppressed))


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    return _map_bigrams(words, lambda *pair: concat_ws(" ", *pair))


def _map_bigrams(words: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each pair of consecutive words."""
    next_words = F.slice(words, 2, greatest(F.size(words), lit(0)))
    return transform(next_words, lambda word, i: func(get(words, i), word))
