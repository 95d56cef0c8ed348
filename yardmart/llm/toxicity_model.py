"""Toxicity classifier: word and character n-gram embeddings, a bidirectional GRU and attention.

Each text is split into overlapping word windows and gets the maximum window score. Labels are per
text, so training alternates between selecting the top-scoring windows and fitting on them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardmart.llm import gru
from yardmart.llm.arrays import (
    TokenizedTexts,
    from_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    split_words,
    to_bytes,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 26
NGRAM_BYTES = (4, 6)
EMBEDDING, HIDDEN = 6, 12

_ROUNDS, _STEPS_PER_ROUND, _BATCH = 3, 100, 64
_LEARNING_RATE, _EMBEDDING_RATE = 0.01, 0.002
_WORD_DROPOUT = 0.05
_INPUT_NOISE = 0.2
_LABEL_NOISE = 0.05
# Minimum number of texts a word or n-gram must appear in to get an embedding.
_MIN_DOC_FREQUENCY = 2
# Priors for toxicity markers: their frequency lift in toxic text, and their expected number.
_MARKER_LIFT, _MARKERS = 200, 10
# Scales differ because a word has one word embedding but sums several n-gram embeddings.
_EVIDENCE_SCALE = {"word": 4, "gram": 1}
# Above this count n-grams are averaged, so long random strings don't score high by chance.
_SUMMED_FEATURES = 48
_WORDS_AT_ONCE, _WINDOWS_AT_ONCE = 8192, 512
# Lookup table that keeps word bytes and maps all other bytes to a space.
_WORD_BYTE_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class _Features(NamedTuple):
    """Maps each distinct word to the embedding table rows whose scaled sum is its vector."""

    rows: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray | None = None

    def of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' embedding rows and each row's parent index in ``word_ids``."""
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return self.rows[
            ranges(self.offsets[word_ids], counts)
        ], offsets_to_parent_indices(lengths_to_offsets(counts))


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies, and model weights including an embedding table for each."""

    known: dict[str, pa.Array]
    weights: gru.Weights

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
        """Train on non-null texts. If either class has no words, the model always scores 0."""
        tokens = _tokenize(texts)
        if len(np.unique(is_toxic[np.diff(tokens.offsets) > 0])) < 2:
            return cls({}, {})
        rng = np.random.default_rng(seed)
        novelty = _novelty_weights(tokens)
        vocabs = {}
        weights = gru.initial_weights(2 * EMBEDDING, HIDDEN, rng)
        for name, (keys, offsets) in _feature_keys(tokens.distinct).items():
            vocabs[name], evidence = _score_features(
                keys, offsets, tokens, novelty, is_toxic
            )
            # Initialize embeddings from counts only, so rare features start near zero.
            weights[name] = np.zeros((EMBEDDING, len(vocabs[name])), np.float32)
            weights[name][: len(evidence)] = _EVIDENCE_SCALE[name] * evidence
        pa.default_memory_pool().release_unused()
        model = cls(vocabs, weights)
        model._learn(tokens, is_toxic, rng)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score non-null texts from 0 to 1. A text with no words scores 0."""
        logits = np.full(len(texts), -np.inf)
        if self.weights:
            tokens = _tokenize(texts)
            windows, text_ids = _build_windows(tokens)
            np.maximum.at(
                logits, text_ids, self._logits(self._features(tokens.distinct), windows)
            )
        return gru.sigmoid(logits)

    def _features(self, distinct_words: pa.Array) -> dict[str, _Features]:
        """Look up each word's in-vocabulary features and append an empty entry for padding."""
        features = {}
        for name, (keys, offsets) in _feature_keys(distinct_words).items():
            rows = pc.index_in(keys, self.known[name]).fill_null(-1).to_numpy()
            in_vocab = np.flatnonzero(rows >= 0)
            offsets = np.append(offsets, offsets[-1])
            scales = _SUMMED_FEATURES / np.maximum(np.diff(offsets), _SUMMED_FEATURES)
            features[name] = _Features(
                rows[in_vocab], in_vocab.searchsorted(offsets), scales
            )
        return features

    def _embed(
        self, features: dict[str, _Features], word_ids: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], gru.Weights]]:
        """Return word vectors and a function that backpropagates to the embedding tables."""
        lookups = {name: feature.of(word_ids) for name, feature in features.items()}
        scales = {name: feature.scales[word_ids] for name, feature in features.items()}
        columns = [
            np.bincount(parents, column.take(rows), len(word_ids)) * scales[name]
            for name, (rows, parents) in lookups.items()
            for column in self.weights[name]
        ]

        def backward(vector_grads: np.ndarray) -> gru.Weights:
            gradients = {}
            for (name, (rows, parents)), grads in zip(
                lookups.items(), np.split(vector_grads.T, 2)
            ):
                size, grads = len(self.known[name]), grads * scales[name]
                gradients[name] = np.stack(
                    [np.bincount(rows, grad[parents], size) for grad in grads]
                )
            return gradients

        return np.stack(columns, axis=1).astype(np.float32), backward

    def _embed_all(self, features: dict[str, _Features]) -> np.ndarray:
        word_ids = np.arange(len(features["word"].offsets) - 1)
        batches = np.array_split(word_ids, len(word_ids) // _WORDS_AT_ONCE + 1)
        return np.concatenate([self._embed(features, batch)[0] for batch in batches])

    def _logits(
        self, features: dict[str, _Features], windows: np.ndarray
    ) -> np.ndarray:
        vectors = self._embed_all(features)
        pad_id = len(vectors) - 1
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            steps = windows[batch].T
            logits[batch], _ = gru.forward(
                self.weights, vectors.take(steps, 0), steps != pad_id
            )
        return logits

    def _learn(
        self, tokens: TokenizedTexts, is_toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on toxic texts' top-scoring windows against hard, typical and random negatives."""
        features, (windows, text_ids) = self._features(tokens.distinct), _build_windows(
            tokens
        )
        optimizer = _Adam(self.weights)
        all_negatives = np.flatnonzero(~is_toxic[text_ids])
        scores = self._embed_all(features).sum(axis=1)[windows].max(axis=1)
        for round_number in range(_ROUNDS):
            if round_number:
                scores = self._logits(features, windows)
            top = np.lexsort((scores, text_ids))[np.append(np.diff(text_ids) > 0, True)]
            top = top[np.argsort(-scores[top], kind="stable")]
            positives = top[is_toxic[text_ids[top]]]
            negatives = top[~is_toxic[text_ids[top]]]
            pools = (positives, negatives[: len(positives)], negatives, all_negatives)
            for _ in range(_STEPS_PER_ROUND):
                batch = np.concatenate(
                    [rng.choice(pool, _BATCH // len(pools)) for pool in pools]
                )
                labels = is_toxic[text_ids[batch]]
                optimizer.step(self._gradients(features, windows[batch], labels, rng))

    def _gradients(
        self,
        features: dict[str, _Features],
        windows: np.ndarray,
        is_toxic: np.ndarray,
        rng: np.random.Generator,
    ) -> gru.Weights:
        """Compute the gradients of the mean log loss over a batch of windows."""
        word_ids, inverse = np.unique(windows.T, return_inverse=True)
        vectors, embed_backward = self._embed(features, word_ids)
        # Word dropout teaches the model to detect toxicity from character n-grams alone.
        dropout_mask = np.ones_like(vectors)
        dropout_mask[rng.random(len(word_ids)) < _WORD_DROPOUT, :EMBEDDING] = 0
        token_mask = windows.T != len(features["word"].offsets) - 2
        inputs = (vectors * dropout_mask)[inverse]
        inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        logits, backward = gru.forward(self.weights, inputs, token_mask, learning=True)
        probs = gru.sigmoid(logits)
        # Treat a toxic label with no support in the window as label noise instead of fitting it.
        soft_targets = is_toxic * probs / (probs + _LABEL_NOISE * (1 - probs))
        gradients, input_grads = backward((probs - soft_targets) / len(is_toxic))
        column_grads = input_grads.reshape(inverse.size, -1).T
        vector_grads = np.stack(
            [np.bincount(inverse.ravel(), grad) for grad in column_grads], axis=1
        )
        return gradients | embed_backward(vector_grads * dropout_mask)


class _Adam:
    """Adam optimizer with one shared step size per embedding table.

    Per-entry step sizes would update a feature seen once as much as one seen in every toxic
    text, causing the network to overfit.
    """

    def __init__(self, weights: gru.Weights) -> None:
        self.weights, self.steps = weights, 0
        self.means = dict.fromkeys(weights, 0.0)
        self.squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: gru.Weights) -> None:
        self.steps += 1
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            gradient = gradient.astype(np.float32)
            is_embedding = name in _EVIDENCE_SCALE
            square = (
                np.square(gradient).max(initial=0)
                if is_embedding
                else np.square(gradient)
            )
            self.means[name] = 0.9 * self.means[name] + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares[name] + 0.01 * square
            rate = bias_correction * (
                _EMBEDDING_RATE if is_embedding else _LEARNING_RATE
            )
            self.weights[name] -= (
                rate / (np.sqrt(self.squares[name]) + 1e-8) * self.means[name]
            )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_bytes(pc.utf8_lower(texts))
    normalized = _WORD_BYTE_TABLE.take(data)
    return split_words(from_bytes(normalized, offsets, pa.string()))


def _build_windows(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows over all words and their text indices. Only short texts are padded."""
    lengths = np.diff(tokens.offsets)
    last_start = np.maximum(lengths - WINDOW_WORDS, 0)
    counts = np.where(lengths > 0, -(-last_start // STRIDE_WORDS) + 1, 0)
    text_ids = offsets_to_parent_indices(lengths_to_offsets(counts))
    starts = np.minimum(
        ranges(np.zeros_like(counts), counts) * STRIDE_WORDS, last_start[text_ids]
    )
    positions = (tokens.offsets[text_ids] + starts)[:, None] + np.arange(WINDOW_WORDS)
    in_bounds = positions < tokens.offsets[text_ids + 1, None]
    pad_id = np.int32(len(tokens.distinct))
    return (
        np.where(in_bounds, tokens.indexes.take(positions, mode="clip"), pad_id),
        text_ids,
    )


def _feature_keys(distinct_words: pa.Array) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """Return the flattened feature keys and per-word offsets for each embedding table."""
    data, offsets = to_bytes(pc.binary_join_element_wise("<", distinct_words, ">", ""))
    remaining_bytes = offsets[1:].astype(np.int32).repeat(np.diff(offsets))
    remaining_bytes -= np.arange(len(data), dtype=np.int32)
    # View the eight bytes starting at each position as one uint64.
    padded = np.append(data, np.zeros(8, np.uint8))
    packed = np.ndarray(len(data), "<u8", padded, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in NGRAM_BYTES], np.uint64)
    in_bounds = remaining_bytes[:, None] >= NGRAM_BYTES
    counts = np.maximum(np.diff(offsets)[:, None] + 1 - NGRAM_BYTES, 0).sum(axis=1)
    return {
        "word": (distinct_words, np.arange(len(distinct_words) + 1)),
        "gram": (
            pa.array((packed[:, None] & masks)[in_bounds]),
            lengths_to_offsets(counts),
        ),
    }


def _novelty_weights(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Weight each text's words so that duplicate texts and passages count roughly once."""
    word_ids = tokens.indexes.astype(np.uint64)
    base = np.uint64(len(tokens.distinct))
    trigrams = (np.roll(word_ids, 1) * base + word_ids) * base + np.roll(word_ids, -1)
    distinct, counts = np.unique(trigrams, return_counts=True)
    counts_by_text = (
        counts[distinct.searchsorted(keys)]
        for keys in np.split(trigrams, tokens.offsets[1:-1])
    )
    return [
        1 / np.maximum(freqs, np.median(freqs) if len(freqs) else 1)
        for freqs in counts_by_text
    ]


def _score_features(
    keys: pa.Array,
    offsets: np.ndarray,
    tokens: TokenizedTexts,
    novelty: list[np.ndarray],
    is_toxic: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Return features meeting the minimum document frequency and their marker probabilities.

    The posterior compares two hypotheses for a feature's counts: it follows the base rate across
    toxic and clean text, or it is a marker that occurs almost only in toxic text. The second row
    of scores discounts that posterior by the feature's weighted count in clean texts.
    """
    encoded = keys.dictionary_encode()
    features = _Features(encoded.indices.to_numpy(), offsets)
    doc_freq = np.zeros(len(encoded.dictionary))
    counts = np.zeros((2, len(encoded.dictionary)))
    for label, word_ids, weights in zip(
        is_toxic, np.split(tokens.indexes, tokens.offsets[1:-1]), novelty
    ):
        rows, parents = features.of(word_ids)
        feature_ids, inverse = np.unique(rows, return_inverse=True)
        term_freq = np.bincount(inverse, weights[parents], len(feature_ids))
        # Scale sublinearly, since repeats within one text are not independent evidence.
        counts[int(label), feature_ids] += np.minimum(term_freq, np.sqrt(term_freq))
        doc_freq[feature_ids] += 1
    base_rates = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    marker_rates = base_rates * (1 / _MARKER_LIFT, 1)
    log_odds = np.log(marker_rates / marker_rates.sum() / base_rates) @ counts
    log_odds += np.log(_MARKERS / (len(doc_freq) + _MARKERS))
    frequent_ids = np.flatnonzero(doc_freq >= _MIN_DOC_FREQUENCY)
    probs = gru.sigmoid(log_odds[frequent_ids])
    return encoded.dictionary.take(frequent_ids), np.stack(
        [probs, probs / (1 + counts[0, frequent_ids])]
    )
