"""Gradient-boosted trees for binary classification, stored as arrays to score pages within a task.

Scoring must run in the task that holds the page's DOM tree, between parsing and decoding. Sending
every node to the JVM for an MLlib model and regrouping by page would shuffle all nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_BINS = 32
LEARNING_RATE = 0.25
LEAF_L2_PENALTY = 2.0

# Fractions of the rows and features sampled for each tree.
ROW_SAMPLE_FRACTION = 0.4
FEATURE_SAMPLE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. Node ``n`` branches to ``2n + 1`` above its threshold, else to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        seed: int,
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss. ``columns`` has shape ``(n_features, n_rows)``."""
        rng = np.random.default_rng(seed)
        bin_edges = np.quantile(
            columns, np.arange(1, N_BINS) / N_BINS, axis=1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(bin_edges, columns)
            ]
        )
        shape = (n_trees, 1 << depth)
        model = cls(
            np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
        )

        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            rows = np.flatnonzero(rng.random(len(labels)) < ROW_SAMPLE_FRACTION)
            sampled_features = rng.permutation(len(columns))[
                : max(int(FEATURE_SAMPLE_FRACTION * len(columns)), 2)
            ]
            probability = (1 + np.tanh(margins[rows] / 2)) / 2
            derivatives = labels[rows] - probability, probability * (1 - probability)
            feature, split_bin, model.leaves[tree] = _grow_tree(
                bins[sampled_features][:, rows], derivatives, depth
            )
            model.features[tree] = sampled_features[feature]
            model.thresholds[tree] = bin_edges[sampled_features[feature], split_bin]
            margins += model._tree_margins(tree, columns)
        return model

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return sum(
            self._tree_margins(tree, columns) for tree in range(len(self.leaves))
        )

    def _tree_margins(self, tree: int, columns: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        rows = np.arange(columns.shape[1])
        offsets = self.features[tree] * len(rows)
        thresholds = self.thresholds[tree]
        node = np.ones(len(rows), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (columns.take(offsets[node] + rows) > thresholds[node])
        return self.leaves[tree][node - n_leaves]


def _grow_tree(
    bins: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return each split's feature and last left bin, and the leaf values."""
    feature, split_bin = np.zeros((2, 1 << depth), np.int64)
    rows = np.arange(bins.shape[1])
    node = np.zeros(len(rows), np.int64)
    for width in 1 << np.arange(depth):
        hist_indices = [node * N_BINS + column for column in bins]
        histograms = [
            [np.bincount(idx, values, width * N_BINS) for idx in hist_indices]
            for values in derivatives
        ]
        cumulative = np.reshape(histograms, (2, len(bins), width, N_BINS)).cumsum(
            axis=3
        )
        child_sums = cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]
        gain = sum(
            neg_gradient**2 / (hessian + LEAF_L2_PENALTY)
            for neg_gradient, hessian in child_sums
        )
        best_split = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        feature[width : 2 * width], split_bin[width : 2 * width] = np.divmod(
            best_split, N_BINS - 1
        )
        node = 2 * node + (bins[feature[width + node], rows] > split_bin[width + node])
    neg_gradient, hessian = (
        np.bincount(node, values, 1 << depth) for values in derivatives
    )
    return (
        feature,
        split_bin,
        LEARNING_RATE * neg_gradient / (hessian + LEAF_L2_PENALTY),
    )
