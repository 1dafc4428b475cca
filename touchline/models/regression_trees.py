"""NumPy routines that `table_forest` runs on the rows of a single subtree.

`binned` has shape (features, samples). A sample goes to a node's right child if its bin for the
node's `feature` exceeds the node's split bin, `border`.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

BINS = 32

# `left` is the index of the left child, or 0 for a leaf. The right child is at `left + 1`.
NODE_DTYPE = np.dtype(
    [("feature", "<u2"), ("border", "u1"), ("left", "<i4"), ("value", "<f8")]
)

_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    np.arange(2**16) / 2**16,
).astype(np.uint8)


def bootstrap_weights(row_hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's Poisson bootstrap weight for a tree, derived from the row's hash."""
    hashes = row_hashes.view(np.uint64) + np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return _POISSON_LOOKUP[(hashes >> np.uint64(48)).astype(np.intp)]


def histograms(
    binned: np.ndarray,
    weight: np.ndarray,
    label: np.ndarray,
    node: np.ndarray | int = 0,
) -> Iterator[np.ndarray]:
    """Yield each feature's sums of weights and weighted labels, with shape (2, bins, nodes)."""
    num_nodes = int(np.max(node)) + 1
    terms = (weight.astype(float), weight * label)
    for feature_bins in binned:
        flat_indices = feature_bins.astype(np.intp) * num_nodes + node
        sums = [np.bincount(flat_indices, term, BINS * num_nodes) for term in terms]
        yield np.reshape(sums, (2, BINS, num_nodes))


def find_best_splits(
    feature_histograms: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature and split bin, and whether they reduce the squared error."""
    split_bins, gains = [], []
    for histogram in feature_histograms:
        counts, sums = histogram.cumsum(axis=1)
        gain = (sums * counts[-1] - counts * sums[-1]) ** 2 / np.maximum(
            counts * (counts[-1] - counts), 1
        )
        split_bins.append(gain.argmax(axis=0))
        gains.append(gain.max(axis=0))
    feature = np.argmax(gains, axis=0)
    return (
        feature,
        np.array(split_bins)[feature, np.arange(len(feature))],
        np.max(gains, axis=0) > 0,
    )


def grow_tree(
    binned: np.ndarray, weight: np.ndarray, label: np.ndarray, max_depth: int
) -> np.ndarray:
    """Grow a tree until `max_depth` or until no split has gain; return its nodes in level order."""
    node = np.zeros(len(label), np.intp)
    num_nodes = 1
    levels = []
    while num_nodes:
        level = np.zeros(num_nodes, NODE_DTYPE)
        level["value"] = mean = np.bincount(node, weight * label) / np.bincount(
            node, weight
        )
        levels.append(level)
        is_impure = np.bincount(node, label != mean[node]) > 0
        if len(levels) > max_depth or not is_impure.any():
            break
        binned, weight, label, node = _filter_arrays(
            is_impure[node], binned, weight, label, node
        )
        node = (np.cumsum(is_impure) - 1)[node]
        feature, split_bin, has_gain = find_best_splits(
            histograms(binned, weight, label, node)
        )
        left = 2 * (np.cumsum(has_gain) - 1)
        num_nodes = 2 * int(has_gain.sum())
        level["feature"][is_impure], level["border"][is_impure] = feature, split_bin
        level["left"][is_impure] = np.where(has_gain, sum(map(len, levels)) + left, 0)
        child = left[node] + (
            binned[feature[node], np.arange(len(node))] > split_bin[node]
        )
        binned, weight, label, node = _filter_arrays(
            has_gain[node], binned, weight, label, child
        )
    return np.concatenate(levels)


def leaf_values(nodes: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each sample reaches."""
    feature, split_bin, left, value = (
        np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names
    )
    node = np.zeros(binned.shape[1], np.intp)
    active = np.arange(binned.shape[1])
    while len(active := active[left[node[active]] > 0]):
        parent = node[active]
        node[active] = left[parent] + (
            binned[feature[parent], active] > split_bin[parent]
        )
    return value[node]


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [array.compress(mask, axis=-1) for array in arrays]
