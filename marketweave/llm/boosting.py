"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays indexed by node. A leaf's children point to itself.

    A sample goes to the ``right`` child if its ``feature`` exceeds the ``threshold``.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, vectorized over samples and trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(samples, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = np.where(goes_right, self.right[nodes], self.left[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.2,
    min_samples_leaf: int = 2,
) -> Forest:
    """Fit a tree ensemble by histogram-based Newton boosting on the logistic loss.

    The probability is non-decreasing in a feature with constraint 1 and non-increasing in one with
    -1: a split's child weights must follow that order, and their midpoint bounds all leaves below.
    With no training samples, every probability is 0.5.
    """
    thresholds = np.stack(
        [_compute_bin_thresholds(column, labels) for column in samples.T]
    )
    bin_ids = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, samples.T)
        ],
        axis=1,
    )
    bin_ids += np.arange(len(thresholds)) * _NUM_BINS
    signs = np.array(monotone_constraints)[:, None]
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, nodes = np.full(len(labels), bias), []

    def grow_tree(
        indices: np.ndarray,
        stats: np.ndarray,
        remaining_depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Add a subtree for samples ``indices``, with gradients, Hessians and counts ``stats``."""

        def compute_weight_and_gain(
            gradient: np.ndarray, hessian: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            weight = np.clip(-gradient / (hessian + 1), lower, upper)
            return weight, -weight * (2 * gradient + (hessian + 1) * weight)

        node_id, totals = len(nodes), stats.sum(axis=1)
        weight, parent_gain = compute_weight_and_gain(*totals[:2])
        nodes.append((0, np.inf, node_id, node_id, learning_rate * weight))
        if remaining_depth:
            node_bins = bin_ids[indices].ravel()
            histograms = [
                np.bincount(node_bins, stat.repeat(len(thresholds)), thresholds.size)
                for stat in stats
            ]
            left_stats = np.reshape(histograms, (3, *thresholds.shape)).cumsum(axis=2)
            right_stats = totals[:, None, None] - left_stats
            (left_weight, left_gain), (right_weight, right_gain) = (
                compute_weight_and_gain(*left_stats[:2]),
                compute_weight_and_gain(*right_stats[:2]),
            )
            is_valid_split = (
                np.minimum(left_stats[2], right_stats[2]) >= min_samples_leaf
            )
            is_valid_split &= signs * (right_weight - left_weight) >= 0
            gains = np.where(is_valid_split, left_gain + right_gain - parent_gain, 0)
        if not remaining_depth or gains.max() < 1e-6:
            margins[indices] += learning_rate * weight
            return node_id
        feature = gains.max(axis=1).argmax()
        # Break ties with the middle threshold, which leaves the most room on both sides.
        tied_bins = np.flatnonzero(gains[feature] == gains[feature].max())
        best_split = (feature, tied_bins[len(tied_bins) // 2])
        midpoint = (left_weight[best_split] + right_weight[best_split]) / 2
        increasing_bounds = [(lower, midpoint), (midpoint, upper)]
        child_bounds = {
            1: increasing_bounds,
            -1: increasing_bounds[::-1],
            0: [(lower, upper)] * 2,
        }[monotone_constraints[feature]]
        goes_right = samples[indices, feature] > thresholds[best_split]
        branches = zip([~goes_right, goes_right], child_bounds)
        children = [
            grow_tree(indices[mask], stats[:, mask], remaining_depth - 1, *bounds)
            for mask, bounds in branches
        ]
        nodes[node_id] = (feature, thresholds[best_split], *children, 0.0)
        return node_id

    roots = []
    for _ in range(num_trees):
        probs = _sigmoid(margins)
        stats = np.stack([probs - labels, probs * (1 - probs), np.ones(len(labels))])
        roots.append(
            grow_tree(np.arange(len(labels)), stats, max_depth, -np.inf, np.inf)
        )
    return Forest(bias, max_depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_bin_thresholds(column: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return ``_NUM_BINS`` ascending thresholds: midpoints between values, padded with infinity.

    The last is always infinite. The best split lies next to a label change, so others are skipped.
    """
    values, inverse = np.unique(column, return_inverse=True)
    positive_rate = np.bincount(inverse, labels) / np.bincount(inverse)
    is_label_boundary = (np.diff(positive_rate) != 0) | (positive_rate[1:] % 1 != 0)
    midpoints = ((values[1:] + values[:-1]) / 2)[is_label_boundary]
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).round().astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)
