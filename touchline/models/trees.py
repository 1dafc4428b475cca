"""NumPy routines that `boosting` runs on the rows of a single model.

Trees are symmetric (oblivious): all nodes of a level share one split, `x[feature] > threshold`,
so a tree consists of `depth` splits whose outcomes form the bits of the leaf index. Arrays have
one column per sample.
"""

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert class scores to class probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def compute_leaf_indices(
    x: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each sample's leaf index in a single tree."""
    leaf = np.zeros(x.shape[1], dtype=np.min_scalar_type(2 ** len(features)))
    for feature, threshold in zip(features, thresholds):
        leaf += leaf + (x[feature] > threshold)
    return leaf.astype(np.intp)


def compute_leaf_values(
    leaf: np.ndarray, y_true: np.ndarray, probs: np.ndarray, num_leaves: int, l2: float
) -> np.ndarray:
    """Compute the value per class and leaf as a Newton step on the L2-regularized log loss."""
    gradient = [np.bincount(leaf, row, num_leaves) for row in y_true - probs]
    hessian = [np.bincount(leaf, row, num_leaves) for row in probs * (1 - probs)]
    return (np.array(gradient) / (np.array(hessian) + l2)).astype(probs.dtype)


def compute_quantile_bins(
    x: np.ndarray, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's candidate thresholds and each value's bin (how many it exceeds)."""
    thresholds = np.sort(x)[:, np.arange(num_bins - 1) * x.shape[1] // (num_bins - 1)]
    return thresholds, np.array(
        [np.searchsorted(t, row) for t, row in zip(thresholds, x)]
    )


def find_best_split(
    binned: np.ndarray,
    num_bins: int,
    leaf: np.ndarray,
    residuals: np.ndarray,
    l2: float,
) -> tuple[int, int]:
    """Return the feature and threshold index with the highest gain summed over all leaves."""
    histograms = build_histograms(
        binned, num_bins, leaf, int(leaf.max()) + 1, [None, *residuals[:-1]]
    )
    return find_split_from_histograms(histograms, l2)


def build_histograms(
    binned: np.ndarray,
    num_bins: int,
    leaf: np.ndarray,
    num_leaves: int,
    weights: list[np.ndarray | None],
) -> np.ndarray:
    """Sum each array in `weights` by feature, bin and leaf. A `None` entry counts samples."""
    sums = np.empty((len(weights), len(binned), num_bins * num_leaves))
    for feature, feature_bins in enumerate(binned):
        flat_indices = np.multiply(feature_bins, num_leaves, dtype=np.intp) + leaf
        for i, weight in enumerate(weights):
            sums[i, feature] = np.bincount(flat_indices, weight, num_bins * num_leaves)
    return sums.reshape(len(weights), -1, num_bins, num_leaves)


def find_split_from_histograms(histograms: np.ndarray, l2: float) -> tuple[int, int]:
    """Find the best split from the sample counts and residual sums of `build_histograms`.

    The last class's histogram is omitted, because a sample's residuals sum to 0. Ties within
    floating-point tolerance resolve to the first split.
    """

    def score_child(child_stats: np.ndarray) -> np.ndarray:
        counts, sums = child_stats[0], child_stats[1:]
        return ((sums**2).sum(axis=0) + sums.sum(axis=0) ** 2) / (counts + l2)

    num_bins = histograms.shape[2]
    left_stats = np.tri(num_bins) @ histograms
    gain = (
        score_child(left_stats) + score_child(left_stats[:, :, -1:] - left_stats)
    ).sum(axis=-1)[:, :-1]
    return divmod(int(np.argmax(gain >= gain.max() * (1 - 1e-9))), num_bins - 1)
