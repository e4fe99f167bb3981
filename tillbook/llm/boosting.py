"""Gradient-boosted trees with monotonic constraints, stored as flat NumPy node arrays.

Trees are grown on binned features using Newton steps on the logistic loss. A split on a constrained
feature must produce child values that satisfy the constraint, and their midpoint then bounds all
descendant leaves. This makes each tree, and therefore the ensemble, monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 128
LEAF_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2.

    Attributes:
        features: Split feature index of each internal node.
        thresholds: Split thresholds; greater values go right. Infinite if a node does not split.
        leaves: Contribution of each leaf to the log-odds.
        prior: Initial log-odds, before any tree is applied.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, traversing all trees level by level."""
        (num_trees, num_internal), row_ids = (
            self.features.shape,
            np.arange(len(samples))[:, None],
        )
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            goes_right = (
                samples[row_ids, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _logistic(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit a classifier on 0/1 labels. If either class is missing, the model always predicts 1.

    Args:
        monotonic_constraints: For each feature, 1 if the probability must be non-decreasing in
            it, -1 if non-increasing, and 0 if unconstrained.
    """
    num_trees = num_trees if 0 < labels.sum() < len(labels) else 0
    prior = (
        float(np.log(labels.sum() / (len(labels) - labels.sum())))
        if num_trees
        else np.inf
    )
    shape = (num_trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((num_trees, 2**depth)),
        prior,
    )
    bin_thresholds = [_compute_bin_thresholds(column) for column in samples.T]
    binned = np.array(list(map(np.searchsorted, bin_thresholds, samples.T)))
    log_odds = np.full(len(labels), prior)
    for tree in range(num_trees):
        probabilities = _logistic(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = [_Node(np.arange(len(labels)), -np.inf, np.inf)]
        for node_id in range(shape[1]):
            node = nodes[node_id]
            split = node.best_split(
                binned, residuals, hessians, np.asarray(monotonic_constraints)
            )
            if split:
                model.features[tree, node_id] = split.feature
                model.thresholds[tree, node_id] = bin_thresholds[split.feature][
                    split.last_left_bin
                ]
            nodes.extend(node.children(binned, split))
        for leaf_id, leaf in enumerate(nodes[shape[1] :]):
            step = leaf.step(
                residuals[leaf.members].sum(), hessians[leaf.members].sum()
            )
            model.leaves[tree, leaf_id] = learning_rate * step
            log_odds[leaf.members] += learning_rate * step
    return model


@dataclass(frozen=True)
class _Split:
    feature: int
    last_left_bin: int
    direction: int
    midpoint: float


@dataclass(frozen=True)
class _Node:
    """A tree node's sample indices and the bounds on its leaf values."""

    members: np.ndarray
    lowest: float
    highest: float

    def step(self, residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return np.clip(
            residual_sum / (hessian_sum + LEAF_PENALTY), self.lowest, self.highest
        )

    def gain(self, residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        step = self.step(residual_sum, hessian_sum)
        return step * residual_sum - step**2 * (hessian_sum + LEAF_PENALTY) / 2

    def best_split(
        self,
        binned: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        constraints: np.ndarray,
    ) -> _Split | None:
        def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(bins, values, BINS) for bins in binned[:, self.members]
            ]
            return np.cumsum(histograms, axis=1)

        left = cumsum_by_bin(residuals[self.members]), cumsum_by_bin(
            hessians[self.members]
        )
        totals = [sums[:, -1:] for sums in left]
        right = totals[0] - left[0], totals[1] - left[1]
        step_diff = self.step(*right) - self.step(*left)
        gains = self.gain(*left) + self.gain(*right) - self.gain(*totals)
        gains[
            (step_diff * constraints[:, None] < 0) | (left[1] <= 0) | (right[1] <= 0)
        ] = 0
        if gains.max() < MIN_SPLIT_GAIN:
            return None
        feature = int(gains.max(axis=1).argmax())
        # Empty bins between the two children tie on gain, so split at the middle one.
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        midpoint = (
            self.step(*left)[feature, split_bin] + step_diff[feature, split_bin] / 2
        )
        return _Split(feature, split_bin, int(constraints[feature]), float(midpoint))

    def children(self, binned: np.ndarray, split: _Split | None) -> list["_Node"]:
        bounds = self.lowest, self.highest
        if split is None:
            return [self, _Node(self.members[:0], *bounds)]
        lower = (self.lowest, split.midpoint)
        upper = (split.midpoint, self.highest)
        left, right = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
            split.direction
        ]
        goes_left = binned[split.feature, self.members] <= split.last_left_bin
        return [
            _Node(self.members[goes_left], *left),
            _Node(self.members[~goes_left], *right),
        ]


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than `BINS` thresholds between adjacent values, at quantiles and wide gaps."""
    values, counts = np.unique(column, return_counts=True)
    quantiles = np.searchsorted(
        counts.cumsum(), np.arange(1, BINS // 2) * 2 * len(column) / BINS
    )
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: BINS // 2]
    split_indices = np.union1d(quantiles[quantiles < len(values) - 1], widest_gaps)
    return (values[split_indices] + values[split_indices + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
