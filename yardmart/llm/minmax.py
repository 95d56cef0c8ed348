"""Min-max hashing of word shingles (Ji et al., 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each
value matches between two sets with probability equal to their Jaccard similarity, so only half as
many permutations are needed as in standard MinHash. The two values are sampled without
replacement, which lowers the variance. All values in an LSH band come from different permutations.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yardmart.llm.arrays import split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"

# Odd Fibonacci hashing multipliers for bit mixing: 2 ** 64 and 2 ** 32 divided by the golden ratio.
_SPREAD_64 = np.uint64(0x9E3779B97F4A7C15)
_SPREAD_32 = np.uint32(0x9E3779B1)
_SHINGLE_BATCH_SIZE = 1024


class MinMaxScheme:
    """Shingling, signature and LSH banding scheme for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle set holds the 64-bit hashes
    of the distinct n-grams of ``shingle_words`` words. A shorter text has one shingle, and a text
    without words has none. Two sets are near duplicates if their Jaccard similarity is at least
    ``similarity``. The false negative rate is at most ``miss_probability`` for pairs exactly at
    the threshold, and far lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        band_rows: int = 6,
        miss_probability: float = 1e-5,
        seed: int = 0,
    ) -> None:
        if shingle_words < 1 or not 0 < similarity <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "Shingles need a word, and similarity and chance lie between 0 and 1."
            )
        self.shingle_words = shingle_words
        self.band_rows = band_rows
        self.similarity = Fraction(str(similarity))
        # Allocate 90% of the false negative budget to banding and 10% to the signature filter.
        band_miss_probability = 1 - similarity**band_rows
        self.bands = next(
            n for n in count(2, 2) if band_miss_probability**n <= 0.9 * miss_probability
        )
        self.length = self.bands * band_rows
        self.min_agreement = _binomial_quantile(
            self.length, self.similarity, 0.1 * miss_probability
        )
        random_ints = np.random.default_rng(seed).integers(
            0, 1 << 32, (self.length // 2, 1), np.uint32
        )
        self.multipliers = random_ints | 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()
        )
        word_hashes = np.fromiter(distinct_hashes, np.uint64)[words.indexes]
        # Zero-pad each text so that no shingle crosses into the next one.
        pad_length = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_length), 0)
        shingles = np.zeros(max(len(padded) - pad_length, 0), np.uint64)
        for position in range(self.shingle_words):
            shingles += padded[position : position + len(shingles)]
            shingles *= _SPREAD_64
            shingles ^= shingles >> 32
        sets = []
        for text_idx, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            offset = start + text_idx * pad_length
            hashes = np.sort(
                shingles[offset : offset + max(stop - start - pad_length, stop > start)]
            )
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's signature: all minima, then all maxima, each hashed to a byte."""
        minima = np.full(len(self.multipliers), np.iinfo(np.uint32).max, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            permuted = self.multipliers * batch
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return (np.concatenate([minima, maxima]) * _SPREAD_32 >> 24).astype(np.uint8)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(
                (self.signature(shingles).tobytes() for shingles in sets), pa.binary()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - intersection
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
            > 0
        )


def _binomial_quantile(trials: int, p: Fraction, tail_probability: float) -> int:
    """Return the largest k with ``P(X < k) <= tail_probability``, for X ~ Binomial(trials, p)."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > tail_probability)
