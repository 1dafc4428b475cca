"""Gradient boosting on blocks of aggregated bin patterns, equivalent to boosting on the raw rows.

Growing a tree only requires sums over the blocks. Models with few patterns compute them in a
single task; larger models keep their blocks distributed and aggregate with Spark.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import methodcaller
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from touchline.models.trees import (
    find_split_from_histograms,
    build_histograms,
    compute_leaf_indices,
    softmax,
)

_TREES_PER_CHECKPOINT = 25


class Tree(NamedTuple):
    """An oblivious tree: one split feature and threshold index per level, plus the leaf values."""

    features: Sequence[int]
    borders: Sequence[int]
    leaves: np.ndarray


class Block:
    """A batch of bin patterns with their per-class row counts and current ensemble scores."""

    def __init__(
        self, binned: np.ndarray, counts: np.ndarray, scores: np.ndarray | None = None
    ):
        self.binned, self.counts = binned, counts
        self.scores = np.zeros(counts.shape) if scores is None else scores
        self.chances = softmax(self.scores)

    def after(self, tree: Tree) -> "Block":
        """Return a new block with the leaf values of `tree` added to the scores."""
        leaf_idx = compute_leaf_indices(self.binned, tree.features, tree.borders)
        return Block(
            self.binned, self.counts, self.scores + tree.leaves.take(leaf_idx, axis=1)
        )

    def root_sums(self, num_bins: int) -> np.ndarray:
        """Build the root node's histograms over all rows."""
        return _compute_residual_histograms(
            self.binned, self.counts, self.chances, num_bins, (), ()
        )

    def side_sums(
        self,
        num_bins: int,
        features: Sequence[int],
        split_bins: Sequence[int],
        use_right: bool,
    ) -> np.ndarray:
        """Build histograms for one side of the last split, per leaf of the preceding splits."""
        side_idx = np.flatnonzero(
            (self.binned[features[-1]] > split_bins[-1]) == use_right
        )
        side_arrays = (
            array.take(side_idx, axis=1)
            for array in (self.binned, self.counts, self.chances)
        )
        return _compute_residual_histograms(
            *side_arrays, num_bins, features[:-1], split_bins[:-1]
        )

    def leaf_sums(
        self, features: Sequence[int], split_bins: Sequence[int]
    ) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss per class and leaf."""
        leaf_idx = compute_leaf_indices(self.binned, features, split_bins)
        num_leaves = 2 ** len(features)
        expected_counts = self.counts.sum(axis=0, dtype=float) * self.chances
        terms = (self.counts - expected_counts, expected_counts * (1 - self.chances))
        return np.array(
            [[np.bincount(leaf_idx, row, num_leaves) for row in term] for term in terms]
        )


@dataclass(frozen=True)
class BlockBooster:
    """Fits `iterations` trees, each to the residuals of the ensemble so far."""

    iterations: int
    depth: int
    learning_rate: float
    l2: float
    bins: int

    def in_task(self, blocks: list[Block]) -> list[Tree]:
        """Fit on in-memory blocks, replacing them in place to avoid holding two copies."""
        trees = []
        for _ in range(self.iterations):
            trees.append(self._grow(lambda stats_fn: sum(map(stats_fn, blocks))))
            for i, block in enumerate(blocks):
                blocks[i] = block.after(trees[-1])
        return trees

    def across_tasks(self, blocks: RDD) -> list[Tree]:
        """Fit on an RDD of blocks, with one Spark job per tree level. Only sums are collected."""
        trees, blocks = [], blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for _ in range(self.iterations):
                trees.append(self._grow(lambda stats_fn: blocks.map(stats_fn).sum()))
                previous_blocks, blocks = blocks, blocks.map(
                    methodcaller("after", trees[-1])
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                blocks.count()
                previous_blocks.unpersist()
        finally:
            blocks.unpersist()
        return trees

    def _grow(
        self, total: Callable[[Callable[[Block], np.ndarray]], np.ndarray]
    ) -> Tree:
        features, split_bins = (), ()
        hist = total(methodcaller("root_sums", self.bins))
        for level in range(self.depth):
            if level:
                # Aggregate only the smaller side; derive the other by histogram subtraction.
                bin_counts = hist[0, features[-1]]
                use_right = bool(
                    2 * bin_counts[split_bins[-1] + 1 :].sum() < bin_counts.sum()
                )
                side_hist = total(
                    methodcaller(
                        "side_sums", self.bins, features, split_bins, use_right
                    )
                )
                child_hists = (
                    (hist - side_hist, side_hist)
                    if use_right
                    else (side_hist, hist - side_hist)
                )
                hist = np.stack(child_hists, axis=-1).reshape(*hist.shape[:-1], -1)
            feature, split_bin = find_split_from_histograms(hist, self.l2)
            features = (*features, feature)
            split_bins = (*split_bins, split_bin)
        neg_gradient, hessian = total(methodcaller("leaf_sums", features, split_bins))
        return Tree(
            features,
            split_bins,
            self.learning_rate * neg_gradient / (hessian + self.l2),
        )


def _compute_residual_histograms(
    binned: np.ndarray,
    counts: np.ndarray,
    probs: np.ndarray,
    num_bins: int,
    features: Sequence[int],
    split_bins: Sequence[int],
) -> np.ndarray:
    row_counts = counts.sum(axis=0, dtype=float)
    leaf_idx = compute_leaf_indices(binned, features, split_bins)
    residuals = counts[:-1] - row_counts * probs[:-1]
    return build_histograms(
        binned, num_bins, leaf_idx, 2 ** len(features), [row_counts, *residuals]
    )
