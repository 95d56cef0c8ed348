"""A binary random forest classifier (Breiman, 2001), light enough to run during a text scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """A forest stored as flat node arrays. Both child pointers of a leaf point to the leaf."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 64,
        max_depth: int = 14,
        seed: int = 0,
    ) -> RandomForest:
        """Fit each tree on a bootstrap sample, using a random feature subset at each node.

        If the training set is empty, the model always predicts 1.
        """
        rng, nodes = np.random.default_rng(seed), []
        num_features = examples.shape[1]

        def grow(rows: np.ndarray, depth_left: int) -> int:
            node = len(nodes)
            positive_rate = labels[rows].mean() if len(rows) else 1.0
            nodes.append((0, 0.0, (node, node), positive_rate))
            if depth_left and 0 < positive_rate < 1:
                candidates = rng.choice(
                    num_features, math.ceil(math.sqrt(num_features)), replace=False
                )
                if split := _best_split(
                    examples[np.ix_(rows, candidates)], labels[rows]
                ):
                    feature = candidates[split[0]]
                    threshold = split[1]
                    above = examples[rows, feature] > threshold
                    children = grow(rows[~above], depth_left - 1), grow(
                        rows[above], depth_left - 1
                    )
                    nodes[node] = (feature, threshold, children, positive_rate)
            return node

        roots = [
            grow(rng.choice(len(labels), len(labels)), max_depth)
            for _ in range(num_trees)
        ]
        return cls(np.array(roots), *map(np.array, zip(*nodes)), max_depth)

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return each example's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(examples), 1))
        for _ in range(self.depth):
            above = (
                np.take_along_axis(examples, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[nodes, above.astype(int)]
        return self.shares[nodes].mean(axis=1)


def _best_split(values: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
    """Return the column and threshold that minimize Gini impurity, or None if no column varies."""
    order = values.argsort(axis=0)
    sorted_values = np.take_along_axis(values, order, axis=0)
    count = len(labels)
    left_sum = labels[order].cumsum(axis=0)[:-1]
    left_count = np.arange(1, count)[:, None]
    purity = left_sum**2 / left_count + (labels.sum() - left_sum) ** 2 / (
        count - left_count
    )
    purity[sorted_values[:-1] == sorted_values[1:]] = -1
    row, col = np.unravel_index(purity.argmax(), purity.shape)
    return (
        (col, sorted_values[row : row + 2, col].mean())
        if purity[row, col] >= 0
        else None
    )
