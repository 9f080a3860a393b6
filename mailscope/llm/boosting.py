"""Histogram-based gradient-boosted trees for binary classification on a few dense features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from mailscope.llm.learning import sigmoid

_TREE_DEPTH = 3
_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 50,
        learning_rate: float = 0.15,
    ) -> BoostedTrees:
        """Fit ``num_rounds`` trees, each taking one Newton step on the log loss."""
        bin_edges = np.stack([_compute_bin_edges(column) for column in inputs.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, inputs.T)]
        )
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        margins = np.full(len(labels), intercept)
        trees = []
        for _ in range(num_rounds):
            probs = sigmoid(margins)
            grad_stats = labels - probs, probs * (1 - probs)
            features, split_bins, leaf_ids = _grow_tree(bins, *grad_stats)
            residual_sum, hessian_sum = (
                np.bincount(leaf_ids, stat, 1 << _TREE_DEPTH) for stat in grad_stats
            )
            leaves = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaves[leaf_ids]
            trees.append((features, bin_edges[features, split_bins], leaves))
        return cls(*map(np.stack, zip(*trees)), intercept)

    @classmethod
    def mean_of(cls, models: Sequence[BoostedTrees]) -> BoostedTrees:
        """Merge ``models`` into one ensemble that predicts the mean of their margins."""
        return cls(
            np.concatenate([model.features for model in models]),
            np.concatenate([model.thresholds for model in models]),
            np.concatenate([model.leaves for model in models]) / len(models),
            float(np.mean([model.intercept for model in models])),
        )

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated positive-class logit for each row."""
        tree_ids = np.arange(len(self.leaves))
        nodes = np.ones((len(inputs), len(tree_ids)), np.int64)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(inputs, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return self.intercept + self.leaves[tree_ids, nodes - (1 << _TREE_DEPTH)].sum(
            axis=1
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, sampled evenly from the midpoints between distinct values.

    The last edge is infinite.
    """
    distinct = np.append(np.unique(values), np.inf)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last bin sent to the left child), and each
    row's leaf index.
    """
    num_rows, num_features = bins.shape
    features, split_bins = np.zeros((2, 1 << _TREE_DEPTH), np.int64)
    nodes = np.ones(num_rows, np.int64)
    flat_bins = bins + _NUM_BINS * np.arange(num_features)
    for level_start in 1 << np.arange(_TREE_DEPTH):
        hist_indices = (
            flat_bins + ((nodes - level_start) * num_features * _NUM_BINS)[:, None]
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(
                hist_indices,
                np.repeat(stat, num_features),
                level_start * num_features * _NUM_BINS,
            )
            .reshape(level_start, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for stat in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (left_hessian + _L2_PENALTY)
        gains += right_residual**2 / (right_hessian + _L2_PENALTY)
        best_splits = gains.reshape(level_start, -1).argmax(axis=1)
        (
            features[level_start : 2 * level_start],
            split_bins[level_start : 2 * level_start],
        ) = np.divmod(best_splits, _NUM_BINS)
        nodes = 2 * nodes + (
            bins[np.arange(num_rows), features[nodes]] > split_bins[nodes]
        )
    return features, split_bins, nodes - (1 << _TREE_DEPTH)
