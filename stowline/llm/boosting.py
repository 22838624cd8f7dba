"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stowline.llm.fitting import sigmoid

BINS = 32


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_internal = self.cuts.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit an ensemble in which each tree takes a Newton step on the current logistic loss."""
    edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)], axis=1)
    num_internal = 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, num_internal), np.int64),
        np.zeros((trees, num_internal)),
        np.zeros((trees, num_internal + 1)),
    )
    margins = np.zeros(len(samples))
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, width, residuals, hessians, l2_reg
            )
            level = slice(width - 1, 2 * width - 1)
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, num_internal + 1)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2_reg)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, midway between its values. The last bin is unbounded."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= BINS:
        quantiles = np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
        midpoints = np.unique(midpoints[np.searchsorted(midpoints[:-1], quantiles)])
    return np.append(midpoints, np.full(BINS - len(midpoints), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = bins.shape[1]
    hist_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            hist_indices, np.repeat(weights, num_features), width * num_features * BINS
        )
        .reshape(width, num_features, BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_score = cum_residual**2 / (cum_hessian + l2_reg)
    right_score = (cum_residual[:, :, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, :, -1:] - cum_hessian + l2_reg
    )
    return np.divmod((left_score + right_score).reshape(width, -1).argmax(axis=1), BINS)
