"""Histogram-based gradient-boosted trees, stored as flat arrays.

Every tree is a complete binary tree, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``. An unsplit node has
an infinite threshold and sends all rows left. Traversal is therefore vectorised over all rows and trees, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A tree ensemble holding each tree's split features, thresholds and leaf values. ``x > threshold`` goes right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``feature_matrix``."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(feature_matrix), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.base + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Newton boosting with logistic loss. Split candidates come from ``bins`` quantile bins per feature."""

    trees: int = 50
    depth: int = 4
    bins: int = 128
    rate: float = 0.2
    l2: float = 1.0
    least_leaf_rows: int = 3

    def fit(self, feature_matrix: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit to 0/1 ``labels``. Single-class data gives predictions near that class, and empty data gives 0.5."""
        quantiles = np.arange(1, self.bins) / self.bins
        bin_edges = (
            np.quantile(feature_matrix, quantiles, axis=0).T
            if len(feature_matrix)
            else np.zeros((feature_matrix.shape[1], self.bins - 1))
        )
        binned = np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(bin_edges, feature_matrix.T, strict=True)
            ],
            np.int32,
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(feature_matrix), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probs = _sigmoid(margins)
            features, split_bins, leaf_values, leaf_ids = self._grow(
                binned, probs - labels, probs * (1 - probs)
            )
            margins += leaf_values[leaf_ids]
            fitted_trees.append((features, split_bins, leaf_values))
        features, split_bins, leaf_values = map(
            np.array, zip(*fitted_trees, strict=True)
        )
        return Forest(
            base_margin,
            features,
            np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)[
                features, split_bins
            ],
            leaf_values,
        )

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return its split features, split bins (last bin sent left), leaf values and each row's leaf."""
        features, split_bins, node_ids = [], [], np.zeros(len(gradients), np.intp)
        for level in range(self.depth):
            feature, split_bin = self._best_splits(
                self._histograms(binned, node_ids, 1 << level, gradients, hessians)
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], np.arange(len(node_ids))]
                > split_bin[node_ids]
            )
            features.append(feature)
            split_bins.append(split_bin)
        gradient_sums, hessian_sums = (
            np.bincount(node_ids, stat, 1 << self.depth)
            for stat in (gradients, hessians)
        )
        return (
            np.concatenate(features),
            np.concatenate(split_bins),
            -self.rate * gradient_sums / (hessian_sums + self.l2),
            node_ids,
        )

    def _histograms(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
        *stats: np.ndarray,
    ) -> np.ndarray:
        """Compute the sum of each of ``stats``, plus the row count, by node, feature and bin."""
        flat_indices = (node_ids * self.bins + column for column in binned)
        sums = [
            [
                np.bincount(indices, stat, num_nodes * self.bins)
                for stat in (*stats, None)
            ]
            for indices in flat_indices
        ]
        return (
            np.array(sums, float)
            .reshape(len(binned), -1, num_nodes, self.bins)
            .transpose(1, 2, 0, 3)
        )

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        gains = sum(
            sign * stats[0] ** 2 / (stats[1] + self.l2)
            for sign, stats in ((1, left), (1, right), (-1, parent))
        )
        gains = np.where(
            np.minimum(left[2], right[2]) >= self.least_leaf_rows, gains, 0
        ).reshape(len(gains), -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
