"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for logistic-loss boosting; `ridge` and `learning_rate` shrink leaf values."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


@dataclass(frozen=True)
class TreeEnsemble:
    """Flat node arrays for all trees. A row goes to `left` if its `feature` is at most `threshold`.

    Otherwise it goes to `left + 1`. A leaf has an infinite threshold and its `left` points to
    itself, so traversal can be vectorized as `depth` steps over all rows and trees.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a model for the probability of label 1. With no training rows, it always predicts 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotonic_constraints), params)
    margins, roots = np.full(len(labels), prior), []
    for _ in range(params.trees):
        probabilities = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            labels - probabilities, probabilities * (1 - probabilities)
        )
    return TreeEnsemble(
        np.array(roots), *map(np.array, zip(*builder.nodes)), params.depth, prior
    )


class _TreeBuilder:
    """Grows trees from feature histograms, appending (feature, threshold, left, value) to `nodes`."""

    def __init__(
        self,
        features: np.ndarray,
        monotonic_constraints: np.ndarray,
        params: BoostingParams,
    ):
        self.nodes: list[tuple] = []
        self._features = features
        self._trends = monotonic_constraints
        self._boosting = params
        ranks = np.column_stack(
            [np.searchsorted(np.sort(values), values) for values in features.T]
        )
        quantile_bins = ranks * params.bins // max(len(features), 1)
        self._cells = quantile_bins + params.bins * np.arange(
            len(monotonic_constraints)
        )

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its contribution to each row's margin."""
        margin_updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(())
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = None
            if depth < self._boosting.depth:
                split = self._best_split(rows, residuals[rows], hessians[rows], bounds)
            if split is None:
                value = self._leaf_value(
                    residuals[rows].sum(), hessians[rows].sum(), bounds
                )
                margin_updates[rows] = value = value * self._boosting.learning_rate
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, threshold, midpoint = split
            goes_left = self._features[rows, feature] <= threshold
            left = len(self.nodes)
            self.nodes[node] = (feature, threshold, left, 0.0)
            self.nodes += [(), ()]
            # For a constrained split, no leaf value on the lower side may exceed any on the upper side.
            lower_range = (bounds[0], midpoint)
            upper_range = (midpoint, bounds[1])
            child_bounds = {
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
                0: (bounds, bounds),
            }
            left_bounds, right_bounds = child_bounds[self._trends[feature]]
            stack.append((left, rows[goes_left], depth + 1, left_bounds))
            stack.append((left + 1, rows[~goes_left], depth + 1, right_bounds))
        return margin_updates

    def _best_split(
        self, rows, residuals, hessians, bounds
    ) -> tuple[int, float, float] | None:
        """Return the best split's feature, threshold and midpoint of its two leaf values, or None."""
        bin_indices = self._cells[rows]
        shape = (len(self._trends), self._boosting.bins)
        histograms = [
            np.bincount(
                bin_indices.ravel(), np.repeat(weights, shape[0]), shape[0] * shape[1]
            )
            for weights in (residuals, hessians, np.ones(len(rows)))
        ]
        left_sums = np.reshape(histograms, (3, *shape)).cumsum(axis=2)
        residual_sums, hessian_sums, counts = np.stack(
            [left_sums, left_sums[:, :, -1:] - left_sums], axis=1
        )
        leaf_values = self._leaf_value(residual_sums, hessian_sums, bounds)
        scores = (
            2 * residual_sums * leaf_values
            - (hessian_sums + self._boosting.ridge) * leaf_values**2
        ).sum(axis=0)
        is_valid_split = counts.min(axis=0) >= self._boosting.min_leaf_rows
        is_valid_split &= self._trends[:, None] * (leaf_values[1] - leaf_values[0]) >= 0
        gains = np.where(is_valid_split, scores - scores[:, -1:], 0)
        if gains.max() <= 1e-9:
            return None
        feature, split_bin = np.unravel_index(gains.argmax(), shape)
        feature_values = self._features[rows, feature]
        goes_left = bin_indices[:, feature] <= gains.argmax()
        threshold = (
            feature_values[goes_left].max() + feature_values[~goes_left].min()
        ) / 2
        return feature, threshold, leaf_values[:, feature, split_bin].mean()

    def _leaf_value(self, residual_sum, hessian_sum, bounds):
        return np.clip(residual_sum / (hessian_sum + self._boosting.ridge), *bounds)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
