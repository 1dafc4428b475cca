"""Histogram gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is a complete binary tree in heap layout: node n has children 2n + 1 and 2n + 2. A node
without a split routes all rows to its left child. Scoring therefore takes one vectorized step per
level, across all rows and trees.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. Each tree samples a `feature_share` fraction of features using `seed`."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class FlatTrees:
    """A fitted tree ensemble.

    `features` and `thresholds` have shape (trees, internal nodes); `leaves` is (trees, leaves).
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> FlatTrees:
    """Fit trees to labels in [0, 1], minimising log loss with Newton steps.

    With no training samples, the model always predicts 0.5.
    """
    n_internal = 2**settings.depth - 1
    n_features = samples.shape[1]
    model = FlatTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, n_internal), np.intp),
        thresholds=np.full((settings.trees, n_internal), np.inf),
        leaves=np.zeros((settings.trees, n_internal + 1)),
    )
    bin_edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)],
        np.uint8,
    )
    rng = np.random.default_rng(settings.seed)
    n_sampled_features = max(1, round(settings.feature_share * n_features))
    margins = np.full(len(samples), model.prior)
    row_indices = np.arange(len(samples))
    for tree in range(settings.trees):
        predictions = _sigmoid(margins)
        residuals, hessians = labels - predictions, predictions * (1 - predictions)
        sampled_features = rng.permutation(n_features)[:n_sampled_features]
        sampled_bins, node = bins[sampled_features], np.zeros(len(samples), np.intp)
        for n_nodes in (2**level for level in range(settings.depth)):
            split_feature, split_bin = _find_best_splits(
                sampled_bins, node, n_nodes, residuals, hessians, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level] = sampled_features[split_feature]
            model.thresholds[tree, level] = bin_edges[
                sampled_features[split_feature], split_bin
            ]
            node = 2 * node + (
                sampled_bins[split_feature[node], row_indices] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, terms, n_internal + 1) for terms in (residuals, hessians)
        )
        model.leaves[tree] = (
            settings.learning_rate * residual_sum / (hessian_sum + settings.l2)
        )
        margins += model.leaves[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of approximate quantile bins, midway between values; the last is inf."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        quantiles = np.arange(1, _BINS) * len(values) / _BINS
        indices = np.searchsorted(np.cumsum(counts), quantiles)
        midpoints = np.unique(midpoints.take(indices, mode="clip"))
    return np.concatenate([midpoints, np.full(_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a level."""
    histograms = np.empty((2, n_nodes, len(bins), _BINS))
    node_offsets = node * _BINS
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for histogram, terms in zip(histograms, (residuals, hessians)):
            histogram[:, feature] = np.bincount(
                flat_indices, terms, n_nodes * _BINS
            ).reshape(n_nodes, _BINS)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid = np.minimum(left[1], right[1]) >= settings.min_leaf_weight
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
