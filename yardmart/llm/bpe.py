"""Byte-level BPE encoding and decoding from a rank file, producing the same ids as tiktoken.

Merges are vectorized across words. Each task collects the distinct words in a block of text,
indexes their positions by the token pair that starts there, and applies the merges in rank
order: each step applies one merge to all words at once and re-indexes only the affected
neighbours. No text or tokens are shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yardmart.llm.arrays import lengths_to_offsets, run_offsets, to_bytes, to_list_array
from yardmart.llm.columns import block_udf, sanitize_text, with_fields
from yardmart.llm.word_memo import CachedWordEncoder

# Pre-tokenization regex for the byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text processed in one pass over the merges.
MERGE_BLOCK_BYTES = 6 << 20

_NO_TOKEN = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, with a lookup table of all mergeable token pairs."""

    tokens: pa.Array
    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    undercut: np.ndarray  # Per token, whether it can merge into a lower-ranked token.
    pattern: str

    @classmethod
    def read(
        cls, path: str | os.PathLike[str], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping that includes all 256 single bytes.

        The matches of ``pattern`` must fully cover any text, and no match may contain a space
        directly after a visible character.
        """
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array([*sorted(merges), (_NO_TOKEN,) * 3], np.int64).T
        rank_to_token = {rank: token for token, rank in ranks.items()}
        all_ids = np.arange(max(rank_to_token) + 1)
        return cls(
            tokens=pa.array(map(rank_to_token.get, all_ids.tolist()), pa.binary()),
            byte_tokens=np.array(
                [ranks[bytes([value])] for value in range(256)], np.int32
            ),
            pair_keys=left << 32 | right,
            pair_ranks=merged.astype(np.int32),
            undercut=np.isin(
                all_ids, np.concatenate([left[merged < left], right[merged < right]])
            ),
            pattern=pattern,
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``_NO_TOKEN``, which exceeds all ranks."""
        keys = np.int64(left) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_TOKEN
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes non-null texts to token ids, caching results per word."""
        token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        return CachedWordEncoder(self._encode_end_to_end, token_lengths).encode

    def _encode_end_to_end(self, texts: list[str]) -> np.ndarray:
        matches = chain.from_iterable(map(regex.compile(self.pattern).findall, texts))
        words = pa.array(matches, pa.binary()).dictionary_encode()
        return (
            _BpeMerger(self, words.dictionary)
            .run()
            .take(words.indices)
            .values.to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A null list or an unknown id yields null."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(lengths)), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def encode_texts(
    documents_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, without truncation.

    Null or empty text yields an empty list, and special tokens are encoded as ordinary text.
    Merges of equal rank within a word apply left to right. Duplicate rows are preserved, empty
    input yields empty output, and an existing ``ids`` column is overwritten.
    """
    encode_udf = block_udf(vocabulary.encoder(), "array<int>", MERGE_BLOCK_BYTES)
    return documents_df.withColumn("ids", encode_udf(sanitize_text(text)))


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, overwriting it if it exists.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null.
    """
    decode_udf = block_udf(vocabulary.decode, "binary")
    return encoded_df.withColumn("decoded", decode_udf(col(ids).try_cast("array<int>")))


def round_trip(
    documents_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker per task."""
    encode = vocabulary.encoder()

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = block_udf(
        encode_decode, "ids array<int>, decoded binary", MERGE_BLOCK_BYTES
    )
    return with_fields(documents_df, round_trip_udf(sanitize_text(text)))


class _BpeMerger:
    """Distinct words stored as linked lists of tokens, with an index of pending merge positions.

    Each token is stored at the position of its first byte. Position -1 is a sentinel that marks
    both ends of every word. Pairs are indexed by the rank of their merged token.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self.offsets = to_bytes(words)
        self.vocabulary = vocabulary
        self.tokens = np.append(vocabulary.byte_tokens[data], np.int32(_NO_TOKEN))
        # A word already in the vocabulary uses that id, regardless of what merging would produce.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        self.tokens[:-1][np.repeat(word_ids >= 0, np.diff(self.offsets))] = _NO_TOKEN
        self.tokens[self.offsets[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]

        positions = np.arange(len(data), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = -1
        self.waiting = np.full(len(data), _NO_TOKEN, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._file(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return each word's token ids."""
        while self.queue:
            rank = heapq.heappop(self.queue)
            candidates = np.concatenate(self.index.pop(rank))
            positions = np.sort(candidates[self.waiting[candidates] == rank])
            if len(positions):
                self._merge(self._due_now(positions, rank), rank)
            if len(deferred := positions[self.waiting[positions] == rank]):
                self._file(deferred)
        remaining = np.flatnonzero(self.tokens != _NO_TOKEN)
        return to_list_array(
            self.tokens[remaining], np.searchsorted(remaining, self.offsets)
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions, making their earlier entries stale."""
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.waiting[positions] = ranks
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_TOKEN)]
        positions, ranks = positions[order], ranks[order]
        bounds = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:stop])

    def _due_now(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions where a batched merge is equivalent to merging left to right."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            chain_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - chain_starts) % 2 == 0]
        if not self.vocabulary.undercut[rank]:
            return positions
        # If a merge enables a lower-ranked one, defer the rest of the word until that is applied.
        preceding = self.before[positions]
        second = self.after[positions]
        left = np.where(preceding == np.roll(second, 1), rank, self.tokens[preceding])
        right = self.tokens[self.after[second]]
        next_ranks = np.minimum(
            self.vocabulary.merged(left, rank), self.vocabulary.merged(rank, right)
        )
        word_indices = self.offsets.searchsorted(positions, "right")
        deferred_word = np.maximum.accumulate(
            np.where(next_ranks < rank, word_indices, 0)
        )
        return positions[np.append(True, deferred_word[:-1] != word_indices[1:])]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self.after[positions]
        following = self.after[removed]
        self.tokens[positions] = rank
        self.tokens[removed] = self.waiting[removed] = _NO_TOKEN
        self.after[positions] = following
        self.before[following[following >= 0]] = positions[following >= 0]
        preceding = self.before[positions]
        not_merged = preceding != np.append(-1, positions[:-1])
        self._file(
            np.concatenate([positions, preceding[(preceding >= 0) & not_merged]])
        )
