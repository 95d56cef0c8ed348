"""Train the toxicity model on labelled documents, and use it to score or filter a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from yardmart.llm.bounded import sample_by_id
from yardmart.llm.columns import block_udf, sanitize_text
from yardmart.llm.toxicity_model import ToxicityModel

THRESHOLD = 0.7


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_toxic: int = 1000,
    max_clean: int = 2000,
    max_bytes: int = 16 << 20,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on a deterministic sample of the documents labelled 1 or 0 in ``labels_df``.

    The sample is capped at ``max_toxic`` toxic texts, ``max_clean`` clean texts and ``max_bytes``
    in total; texts are never truncated. Null labels and keys are ignored, a key with conflicting
    labels is treated as toxic, and rows are deduplicated. If either class has no examples, the
    model scores every text 0.
    """
    unique_labels_df = (
        labels_df.filter(col(key_col).isNotNull() & col(label_col).isNotNull())
        .groupBy(col(key_col).alias("id"))
        .agg(F.max(col(label_col).cast("boolean")).alias("toxic"))
    )
    counts = dict(unique_labels_df.groupBy("toxic").count().collect())
    toxic_df, clean_df = (
        sample_by_id(
            unique_labels_df.filter(col("toxic") == label), limit, counts.get(label, 0)
        )
        for label, limit in ((True, max_toxic), (False, max_clean))
    )
    cumulative_window = Window.orderBy(xxhash64(lit(seed), "id"), "id")
    examples = (
        documents_df.select(col(key_col).alias("id"), col(text_col).alias("text"))
        .join(broadcast(toxic_df.union(clean_df)), "id")
        .groupBy("id", "toxic")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .filter(octet_length("text") <= max_bytes)
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("bytes") <= max_bytes)
        .toArrow()
    )
    model = ToxicityModel.fit(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy(), seed
    )
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    documents_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` flag, 1 if ``score >= threshold``.

    The score is the maximum over all windows of the text, regardless of its length, and depends
    only on the text. Null texts and texts without words score 0. Duplicate rows are preserved,
    empty input returns an empty result, and existing columns with these two names are replaced.
    """
    scored_df = documents_df.withColumn("score", _score(model, text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return documents_df.filter(_score(model, text_col) < threshold)


def _score(model: ToxicityModel, text_col: str) -> Column:
    score_udf = block_udf(lambda texts: pa.array(model.score(texts)), "double")
    return score_udf(sanitize_text(text_col))
