"""Build unpadded training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length sequences, plus one sequence per set bit of the remaining
length. No sequence crosses a document boundary, and sequences of equal length form a bucket from
which batches are sampled. Token ids are written once. They are not shuffled as long as the offsets
for all tasks and buckets can be broadcast, which holds up to about 180,000 tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id
from tokenizers import Tokenizer, models, pre_tokenizers

from yardmart.llm.arrays import (
    iter_block_slices,
    from_bytes,
    lengths_to_offsets,
    ranges,
)
from yardmart.llm.bounded import materialize_lookup_table
from yardmart.llm.columns import sanitize_text
from yardmart.llm.word_memo import CachedWordEncoder
from yardmart.runtime import materialize_scratch_table

_BLOCK_BYTES = 3 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike[str],
    max_length: int = 1024,
    eos_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents, append ``eos_id`` to each, and return one row per sequence.

    The columns are ``key_col``; ``start``, the sequence's token offset within the document;
    ``length``, a power of two up to ``max_length`` that identifies the bucket; ``ids``, encoded as
    little-endian uint32; ``doc_tokens``; ``slot``, a contiguous 0-based index within the bucket;
    and ``sequence_id``, a contiguous 0-based index across all buckets, longest first. Within a
    bucket, indices follow input order.

    A null or empty text yields one sequence containing only ``eos_id``, and special token strings
    are encoded as ordinary text. Every row is packed, including rows with null or duplicate keys.
    Other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}."
        )
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _load_encoder(tokenizer_json)
        bucket_counts = np.zeros(len(bucket_lengths), np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
                ids = encode(batch["text"][block])
                sequences, bucket_counts = _split_into_sequences(
                    batch["id"][block], ids, eos_id, bucket_lengths, bucket_counts
                )
                yield sequences

    texts = documents.select(
        col(key_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    fields = "start long, length long, ids binary, doc_tokens long, place long"
    sequences = texts.mapInArrow(pack_partition, f"id {texts.dtypes[0][1]}, {fields}")
    indexed = _assign_global_indices(
        materialize_scratch_table(sequences.withColumn("part", spark_partition_id()))
    )
    return indexed.select(
        col("id").alias(key_col),
        "start",
        "length",
        "ids",
        "doc_tokens",
        "slot",
        "sequence_id",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet dataset, one ``length=<n>`` partition per bucket."""
    sequences.write.partitionBy("length").parquet(path)


def _assign_global_indices(sequences: DataFrame) -> DataFrame:
    """Convert partition-local bucket positions into global ``slot`` and ``sequence_id`` values."""
    partition_counts = materialize_scratch_table(
        sequences.groupBy("length", "part").count()
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets = materialize_lookup_table(
        partition_counts.select("length", "part", partition_offset.alias("first_slot"))
    )
    bucket_offset = F.sum("count").over(Window.orderBy(desc("length"))) - col("count")
    bucket_counts = partition_counts.groupBy("length").agg(
        F.sum("count").alias("count")
    )
    return (
        sequences.join(offsets, ["length", "part"])
        .join(
            broadcast(bucket_counts.select("length", bucket_offset.alias("first_id"))),
            "length",
        )
        .withColumn("slot", col("first_slot") + col("place"))
        .withColumn("sequence_id", col("first_id") + col("slot"))
    )


def _split_into_sequences(
    keys: pa.Array,
    ids: pa.ListArray,
    eos_id: int,
    bucket_lengths: np.ndarray,
    bucket_counts: np.ndarray,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split tokenized documents into sequences and return them with the updated bucket counts.

    Positions within each bucket continue from the running totals in ``bucket_counts``.
    """
    doc_offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy(), doc_offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    sequence_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    sequence_offsets = lengths_to_offsets(sequence_lengths)
    columns = {
        "id": keys.take(doc_indices),
        "start": sequence_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
        "length": sequence_lengths,
        "ids": from_bytes(
            tokens.view(np.uint8), sequence_offsets * tokens.itemsize, pa.binary()
        ),
        "doc_tokens": doc_lengths[doc_indices],
        "place": ranges(
            (bucket_counts + counts.cumsum(axis=0) - counts).ravel(), counts.ravel()
        ),
    }
    return pa.record_batch(columns), bucket_counts + counts.sum(axis=0)


def _load_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Load a tokenizer and return a function that encodes texts as token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_and_flatten(texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(encode_text, texts)), np.int32)

    if not _is_plain_byte_level(tokenizer):
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )
    # Byte-level tokens use one character per byte, so string length equals byte length.
    tokens, ids = zip(*tokenizer.get_vocab().items())
    return CachedWordEncoder(
        encode_and_flatten, np.bincount(ids, list(map(len, tokens))).astype(np.int32)
    ).encode


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether words are encoded independently, into tokens that preserve their bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
