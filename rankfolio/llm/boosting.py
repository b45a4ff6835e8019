"""Histogram-based gradient-boosted trees for binary classification.

Features are quantile-binned once. Each tree is then grown level by level from gradient histograms of the logistic
loss. All trees are complete and have the same depth, so the ensemble is stored as three arrays and prediction is
vectorized across trees.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_child_weight`` is the minimum hessian sum on each side of a split."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_child_weight: float = 0.3
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble with one array row per tree, in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.base_margin + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of a feature's quantile bins, midway between observed values. The last is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[np.arange(n_bins - 1) * len(values) // (n_bins - 1)]
    next_values = sorted_values[
        np.searchsorted(sorted_values[:-1], quantiles, side="right")
    ]
    return np.append((quantiles + next_values) / 2, np.inf)


def _find_best_splits(
    hist_idx: np.ndarray,
    shape: tuple[int, int, int],
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split as the feature and the last bin assigned to the left child.

    ``hist_idx`` holds each sample's flat indices into the (node, feature, bin) histogram.
    """

    def compute_left_and_total_sums(
        values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        left = (
            np.bincount(hist_idx.ravel(), np.repeat(values, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        return left, left[:, :, -1:]

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2) / 2

    (left_g, total_g), (left_h, total_h) = compute_left_and_total_sums(
        gradients
    ), compute_left_and_total_sums(hessians)
    gains = (
        score_leaf(left_g, left_h)
        + score_leaf(total_g - left_g, total_h - left_h)
        - score_leaf(total_g, total_h)
    )
    gains[np.minimum(left_h, total_h - left_h) < params.min_child_weight] = 0
    gains = gains.reshape(shape[0], -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit an ensemble to a feature matrix and labels in [0, 1]. With no training samples, the model predicts 0.5."""
    n_samples, n_features = samples.shape
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    node_hist_idx = binned + np.arange(n_features) * params.bins

    n_leaves = 2**params.depth
    model = GradientBoostedTrees(
        base_margin=float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
        features=np.zeros((params.trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((params.trees, n_leaves - 1)),
        leaves=np.zeros((params.trees, n_leaves)),
    )
    margins = np.full(n_samples, model.base_margin)
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(n_samples, np.intp)
        for width in 2 ** np.arange(params.depth):
            hist_idx = node_hist_idx + nodes[:, None] * n_features * params.bins
            features, split_bins = _find_best_splits(
                hist_idx, (width, n_features, params.bins), gradients, hessians, params
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[np.arange(n_samples), features[nodes]] > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + params.l2
        )
        model.leaves[tree] = -params.learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model
