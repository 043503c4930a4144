"""Gradient-boosted classification trees with monotonic constraints, stored as flat NumPy node arrays.

Spark ML's trees do not support these constraints, so the model is fitted locally on a bounded sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 64
_L2_REGULARISATION = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one array row per tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Each level is vectorised across all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    *,
    trees: int,
    depth: int,
    learning_rate: float
) -> Forest:
    """Fit boosted trees on log loss. Predictions are non-decreasing for constraint 1 and non-increasing for -1."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(col_edges, col)
            for col_edges, col in zip(edges, samples.T, strict=True)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    fitted_trees = []
    for _ in range(trees):
        probs = _sigmoid(margins)
        features, splits, values, leaf_ids = _grow_tree(
            bins, labels - probs, probs * (1 - probs), constraints, depth
        )
        margins += learning_rate * values[leaf_ids]
        fitted_trees.append((features, edges[features, splits], learning_rate * values))
    return Forest(
        base_margin, *(np.array(part) for part in zip(*fitted_trees, strict=True))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints of adjacent values, at evenly spaced ranks and in the widest gaps.

    The last edge is infinite.
    """
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = np.full(_MAX_BINS, np.inf)
    if len(midpoints) >= _MAX_BINS:
        widest = np.argsort(np.diff(values))[1 - _MAX_BINS // 4 :]
        midpoints = midpoints[
            np.union1d(
                np.linspace(0, len(midpoints) - 1, _MAX_BINS * 3 // 4).astype(int),
                widest,
            )
        ]
    edges[: len(midpoints)] = midpoints
    return edges


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: Sequence[int],
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise, returning its split features, split bins, leaf values and each sample's leaf index.

    A split bin is the last bin that goes left. A split on a constrained feature must order its child values according
    to the constraint. Their midpoint then becomes an upper bound for one subtree and a lower bound for the other, so
    later splits cannot violate monotonicity.
    """
    constraints = np.array(constraints)
    bins_per_node = bins.shape[1] * _MAX_BINS
    flat_bins = bins + np.arange(0, bins_per_node, _MAX_BINS)
    node = np.zeros(len(bins), np.intp)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    features, split_bins = [], []
    for level in range(depth):
        nodes = np.arange(2**level)
        hist_indices = (node[:, None] * bins_per_node + flat_bins).ravel()
        residual_sums = _compute_split_sums(
            hist_indices, residuals, len(nodes), len(constraints)
        )
        hessian_sums = (
            _compute_split_sums(hist_indices, hessians, len(nodes), len(constraints))
            + _L2_REGULARISATION
        )
        values = np.clip(
            residual_sums / hessian_sums, lower[:, None, None], upper[:, None, None]
        )
        gains = (2 * residual_sums * values - hessian_sums * values**2).sum(axis=0)
        gains[(values[1] - values[0]) * constraints[:, None] < 0] = -np.inf
        # Splitting after the last bin sends every sample left and is always allowed.
        gains[:, :, -1] = (
            2 * residual_sums[0] * values[0] - hessian_sums[0] * values[0] ** 2
        )[:, :, -1] + _MIN_SPLIT_GAIN
        feature, split_bin = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), _MAX_BINS
        )
        child_values = values[:, nodes, feature, split_bin].T
        side = np.outer(
            np.where(split_bin < _MAX_BINS - 1, constraints[feature], 0), [-1, 1]
        ).ravel()
        midpoint = child_values.mean(axis=1).repeat(2)
        lower = np.where(side > 0, midpoint, lower.repeat(2))
        upper = np.where(side < 0, midpoint, upper.repeat(2))
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        child_values.ravel(),
        node,
    )


def _compute_split_sums(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int, num_features: int
) -> np.ndarray:
    """Sum the values to the left and right of each candidate split, indexed by side, node, feature and bin."""
    histogram = np.bincount(
        hist_indices, values.repeat(num_features), num_nodes * num_features * _MAX_BINS
    )
    left_sums = histogram.reshape(num_nodes, num_features, _MAX_BINS).cumsum(axis=2)
    return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])
