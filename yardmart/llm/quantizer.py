"""IVF-PQ: inverted lists with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from yardmart.llm.arrays import lengths_to_offsets

SUBSPACE_WIDTH, CODEWORDS = 4, 256

_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096
_POINT_BATCH_SIZE = 1024
# Allows for rounding error when taking square roots of double-precision squared distances.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ model for unit vectors: a centroid per list, a codebook per subspace, a probe count.

    Two points match if they are at most ``radius`` apart. A point within ``assured`` of its
    assigned centroid is guaranteed to be compared with every point it matches.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int
    radius: float
    assured: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> ProductQuantizer:
        """Train on half of the sample and calibrate the probe count on the held-out half."""
        rng = np.random.default_rng(seed)
        train = sample[::2].astype(np.float32)
        held_out = sample[1::2]
        centroids = _kmeans(train, n_lists, rng)
        residuals = train - centroids[_nearest_centroids(train, centroids)[:, 0]]
        codebooks = np.stack(
            [
                _kmeans(subvectors, CODEWORDS, rng)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        probes = _calibrate_probe_count(centroids, held_out, min_cosine, recall, rng)
        radius = math.sqrt(2 - 2 * min_cosine)
        return cls(
            centroids, codebooks, probes, radius, radius if recall < 1 else math.inf
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's probe lists (nearest first), PQ codes and L2 quantization error."""
        points = points.astype(np.float32)
        probe_lists = _nearest_centroids(points, self.centroids, self.probes)
        subvectors = _split_subspaces(points - self.centroids[probe_lists[:, 0]])
        codes = np.stack(
            [
                _nearest_centroids(vectors, codebook)
                for vectors, codebook in zip(subvectors, self.codebooks)
            ]
        )
        errors = subvectors - np.take_along_axis(self.codebooks, codes, axis=1)
        return (
            probe_lists,
            codes[:, :, 0].T.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def visits(
        self, points: np.ndarray, probe_lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``probe_lists`` and all other lists in range, as flat ids and offsets.

        A cluster of near duplicates can span any number of lists, so no fixed probe count is
        enough. For a matching pair, take the point closer to its assigned centroid, at distance d.
        By the triangle inequality, the other point is within ``radius + d`` of that centroid, and
        d is at most the other point's distance to its own centroid.
        """
        centroids = self.centroids.astype(np.float64)
        list_ids = []
        counts = []
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = slice(start, start + _POINT_BATCH_SIZE)
            distances = np.sqrt(
                (1 + _partial_squared_distances(points[batch], centroids)).clip(0)
            )
            assigned_distances = np.take_along_axis(
                distances, probe_lists[batch, :1], axis=1
            )
            probe_mask = (
                distances
                <= self.radius
                + np.minimum(assigned_distances, self.assured)
                + _ROUNDING_TOLERANCE
            )
            np.put_along_axis(probe_mask, probe_lists[batch], True, axis=1)
            list_ids.append(np.nonzero(probe_mask)[1].astype(np.int32))
            counts.append(probe_mask.sum(axis=1))
        return np.concatenate(list_ids), lengths_to_offsets(np.concatenate(counts))

    def squared_distances(
        self, list_id: int, codes: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded members to unquantized points.

        Uses asymmetric distance computation (ADC), summing per-subspace lookup table entries.
        """
        residuals = (points - self.centroids[list_id]).astype(np.float32)
        total = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = -2 * codebook @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            total += lookup_table[subspace_codes]
        return total


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) + points @ (-2 * centroids.T)


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, with the closest in column 0."""
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        distances = _partial_squared_distances(points[batch], centroids)
        if k == 1:
            nearest[batch, 0] = distances.argmin(axis=1)
        else:
            nearest[batch] = distances.argpartition([0, k - 1])[:, :k]
    return nearest


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids


def _calibrate_probe_count(
    centroids: np.ndarray,
    points: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Return the minimum probe count that achieves ``recall`` for pairs at exactly ``min_cosine``.

    Synthetic pairs are generated by rotating points along directions in which the data varies. A
    pair counts as found if either point probes the other's list.
    """
    if len(points) < 2:
        return len(centroids)
    anchors, sample_a, sample_b = points[
        rng.integers(len(points), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = sample_a - sample_b + 1e-6 * rng.standard_normal(anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    rotated = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * tangents
    distances = [
        _partial_squared_distances(side.astype(np.float32), centroids)
        for side in (anchors, rotated)
    ]
    required_probes = [
        (
            query_dists
            <= np.take_along_axis(
                query_dists, target_dists.argmin(axis=1)[:, None], axis=1
            )
        ).sum(axis=1)
        for query_dists, target_dists in (distances, distances[::-1])
    ]
    return int(np.quantile(np.minimum(*required_probes), recall, method="higher"))
