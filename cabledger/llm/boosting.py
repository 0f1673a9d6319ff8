"""Gradient-boosted trees and isotonic calibration, fitted on a bounded matrix of dense features."""

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node n has children 2n + 1 and 2n + 2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    l2_reg: float = 1.0,
    min_gain: float = 4.0,
) -> BoostedTrees:
    """Minimize logistic loss with Newton steps and histogram splits (Chen and Guestrin, 2016)."""
    bin_edges = np.array([_compute_bin_thresholds(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(samples), base_margin)
    row_indices = np.arange(len(samples))
    fitted_trees = []
    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes, features, thresholds = np.zeros(len(samples), np.int64), [], []
        for level in range(depth):
            left_sums = [
                _compute_left_sums(bins, nodes, 2**level, values)
                for values in (residuals, hessians)
            ]
            split_features, split_bins = _find_best_splits(*left_sums, l2_reg, min_gain)
            features.extend(split_features)
            thresholds.extend(bin_edges[split_features, split_bins])
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        leaves = learning_rate * residual_sums / (hessian_sums + l2_reg)
        margins += leaves[nodes]
        fitted_trees.append((features, thresholds, leaves))
    return BoostedTrees(base_margin, *map(np.array, zip(*fitted_trees)))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds between a feature's distinct values. The last is infinite (no split)."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, BINS - 1).astype(int)]
    return np.append(midpoints, np.full(BINS - len(midpoints), np.inf))


def _compute_left_sums(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Sum the values that would go to the left child, for each node, feature and threshold."""
    offsets = nodes * BINS
    histograms = [
        np.bincount(offsets + feature_bins, values, num_nodes * BINS)
        for feature_bins in bins
    ]
    return (
        np.reshape(histograms, (len(bins), num_nodes, BINS))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )


def _find_best_splits(
    left_residuals: np.ndarray,
    left_hessians: np.ndarray,
    l2_reg: float,
    min_gain: float,
):
    total_residuals = left_residuals[:, :, -1:]
    total_hessians = left_hessians[:, :, -1:]
    gains = (
        left_residuals**2 / (left_hessians + l2_reg)
        + (total_residuals - left_residuals) ** 2
        / (total_hessians - left_hessians + l2_reg)
        - total_residuals**2 / (total_hessians + l2_reg)
    ).reshape(len(left_residuals), -1)
    return np.divmod(
        np.where(gains.max(axis=1) >= min_gain, gains.argmax(axis=1), BINS - 1), BINS
    )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit by least squares using pool adjacent violators. With no samples, always predict 0."""
    unique_scores, indices, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, total, count in zip(unique_scores, np.bincount(indices, labels), counts):
        low = high
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((low, high, total, count))
    knots = {
        edge: total / count for low, high, total, count in pools for edge in (low, high)
    }
    return IsotonicCalibrator(
        np.array([*knots] or [0.0]), np.array([*knots.values()] or [0.0])
    )
