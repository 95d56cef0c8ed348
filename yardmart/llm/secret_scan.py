"""Find and redact credentials, using broad regexes and a random forest to drop false positives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, inline, lit, xxhash64

from yardmart.llm.bounded import sample_by_id
from yardmart.llm.columns import block_udf, temp_column_name, sanitize_text
from yardmart.llm.forest import RandomForest
from yardmart.llm.secret_features import (
    PREFILTER_PATTERN,
    find_candidates,
    extract_features,
)

THRESHOLD = 0.5
REDACTED = "[REDACTED]"

_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")
_FINDING_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "score": pa.float64()}
)
_CANDIDATE_BATCH_SIZE = 4096


def train_secret_filter(
    findings_df: DataFrame, max_findings: int = 50_000, seed: int = 0
) -> RandomForest:
    """Fit a random forest on a deterministic sample of at most ``max_findings`` labelled findings.

    Expects the columns ``value``, ``before`` and ``after`` (the surrounding text), ``path`` and
    ``is_secret``. Unlabelled rows are ignored, null strings are treated as empty and rows are
    deduplicated. With no findings to train on, the model accepts every candidate.
    """
    labelled_df = (
        findings_df.filter("is_secret IS NOT NULL")
        .select(
            *(sanitize_text(name).alias(name) for name in _FEATURE_INPUT_COLUMNS),
            expr("boolean(is_secret)"),
        )
        .distinct()
        .withColumn("id", xxhash64(*_FEATURE_INPUT_COLUMNS, "is_secret"))
    )
    rows = sample_by_id(labelled_df, max_findings, labelled_df.count()).collect()
    features = np.array(
        [extract_features(*row[: len(_FEATURE_INPUT_COLUMNS)]) for row in rows],
        float,
        ndmin=2,
    )
    return RandomForest.fit(
        features, np.array([row.is_secret for row in rows], bool), seed=seed
    )


def find_secrets(
    documents_df: DataFrame,
    forest: RandomForest,
    threshold: float = THRESHOLD,
    key_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Return the candidates that score at least ``threshold``; a threshold of 0 returns them all.

    The output has ``key_col``, ``start`` and ``end`` (zero-based character offsets, end exclusive),
    ``kind`` and ``score``, but never the secret itself. ``path`` names the source path column.
    Texts are scanned in full regardless of length, and null texts and paths are treated as empty.
    Rows are scanned independently, so duplicate rows produce duplicate findings. Other columns are
    ignored, and empty input returns an empty result.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        findings_by_row = dict(_iter_findings_by_row(forest, threshold, texts, paths))
        return pa.array(
            map(findings_by_row.get, range(len(texts))), pa.list_(_FINDING_TYPE)
        )

    scan_udf = block_udf(
        scan_batch, "array<struct<start: long, end: long, kind: string, score: double>>"
    )
    return documents_df.select(
        key_col, inline(scan_udf(sanitize_text(text_col), _path(path)))
    )


def redact_secrets(
    documents_df: DataFrame,
    forest: RandomForest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
    path: str | None = None,
    length: str | None = None,
) -> DataFrame:
    """Replace every secret that :func:`find_secrets` detects with ``[REDACTED]``.

    ``length`` names a character count column to recompute for redacted rows. No rows are dropped.
    Other columns, null texts and texts without secrets are left unchanged.
    """

    def redact_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, findings in _iter_findings_by_row(forest, threshold, texts, paths):
            starts, ends, *_ = zip(*findings)
            text = texts[row].as_py()
            clean_spans = zip((0, *ends), (*starts, None))
            redacted[row] = REDACTED.join(text[start:end] for start, end in clean_spans)
        return pa.array(redacted, pa.string())

    redacted_col = temp_column_name()
    updates = {text_col: coalesce(redacted_col, text_col)}
    if length:
        updates[length] = coalesce(F.length(redacted_col), length)
    scanned_df = documents_df.withColumn(
        redacted_col,
        block_udf(redact_batch, "string")(sanitize_text(text_col), _path(path)),
    )
    return scanned_df.withColumns(updates).drop(redacted_col)


def _path(path_col: str | None) -> Column:
    return sanitize_text(path_col) if path_col else lit("")


def _iter_findings_by_row(
    forest: RandomForest, threshold: float, texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield the index and ordered findings of each row in the batch that contains secrets."""
    detected = (
        item
        for item in _score_candidates(forest, texts, paths)
        if item[-1] >= threshold
    )
    for row, findings in groupby(detected, key=lambda item: item[0]):
        yield row, [finding[1:] for finding in findings]


def _score_candidates(
    forest: RandomForest, texts: pa.Array, paths: pa.Array
) -> Iterator[tuple]:
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()
    candidates = ((row, c) for row in rows for c in find_candidates(texts[row].as_py()))
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        features = [
            extract_features(c.value, c.before, c.after, paths[row].as_py())
            for row, c in batch
        ]
        for (row, candidate), score in zip(
            batch, forest.predict(np.array(features, float))
        ):
            yield row, candidate.start, candidate.end, candidate.kind, score
