"""Decision trees and gradient boosting, stored as flat node arrays for vectorised scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose prediction is the sum of its trees' leaf values.

    A row moves to child ``left`` if its feature value is at most the threshold, and to
    ``left + 1`` otherwise. Leaf nodes point to themselves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Score all rows by traversing all trees at once, one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return self.value[nodes].sum(axis=1)

    @classmethod
    def combined(cls, trees: Sequence["Forest"]) -> "Forest":
        offsets = np.cumsum([0, *[len(tree.left) for tree in trees]])
        return cls(
            np.concatenate([tree.feature for tree in trees]),
            np.concatenate([tree.threshold for tree in trees]),
            np.concatenate(
                [tree.left + offset for tree, offset in zip(trees, offsets)]
            ),
            np.concatenate([tree.value for tree in trees]),
            np.concatenate(
                [tree.roots + offset for tree, offset in zip(trees, offsets)]
            ),
            max(tree.depth for tree in trees),
        )


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Forest:
    """Fit one tree that predicts the probability of label 1, splitting by Gini impurity."""
    builder = _TreeBuilder(
        features, np.zeros(features.shape[1]), max_depth, min_leaf=1, penalty=1e-9
    )
    return builder.grow(labels.astype(float), np.ones(len(labels)), rate=1)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 3,
    rate: float = 0.2,
) -> Forest:
    """Fit gradient-boosted trees that predict the log-odds of label 1, using Newton steps.

    Predictions are non-decreasing in features with a constraint of 1 and non-increasing in those
    with -1. With no training rows, the model predicts 0.
    """
    builder = _TreeBuilder(
        features, np.asarray(monotone_constraints), max_depth, min_leaf=2, penalty=1.0
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        trees.append(
            builder.grow(
                labels - probabilities, probabilities * (1 - probabilities), rate
            )
        )
        margins += trees[-1].predict(features)
    return Forest.combined(trees)


class _TreeBuilder:
    """Build trees on one feature matrix. Leaf values are residual sums divided by weight sums."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        max_depth: int,
        min_leaf: int,
        penalty: float,
    ) -> None:
        self.columns = np.ascontiguousarray(features.T)
        self.orders = np.argsort(self.columns, axis=1, kind="stable")
        self.directions = monotone_constraints
        self.depth = max_depth
        self.min_leaf, self.penalty = min_leaf, penalty

    def grow(self, residuals: np.ndarray, weights: np.ndarray, rate: float) -> Forest:
        nodes = []
        # Each entry holds a node's row indices sorted per feature, its depth and its value bounds.
        queue = [(self.orders, 0, (-np.inf, np.inf))]
        for node_id, (sorted_rows, level, (low, high)) in enumerate(queue):
            split = level < self.depth and self._best_split(
                sorted_rows, residuals, weights, low, high
            )
            if not split:
                value = self._value(
                    residuals[sorted_rows[0]].sum(),
                    weights[sorted_rows[0]].sum(),
                    low,
                    high,
                )
                nodes.append((0, np.inf, node_id, rate * value))
                continue
            feature, threshold, midpoint = split
            nodes.append((feature, threshold, len(queue), 0.0))
            # Enforce monotonic constraints by bounding both subtrees at the child values' midpoint.
            sign = int(self.directions[feature])
            bounds = (
                [(low, midpoint), (midpoint, high)][::sign]
                if sign
                else [(low, high)] * 2
            )
            left_mask = self.columns[feature][sorted_rows] <= threshold
            for mask, child_bounds in zip((left_mask, ~left_mask), bounds):
                queue.append(
                    (
                        sorted_rows[mask].reshape(len(sorted_rows), -1),
                        level + 1,
                        child_bounds,
                    )
                )
        return Forest(*map(np.array, zip(*nodes)), np.zeros(1, int), self.depth)

    def _value(
        self, residual_sum: np.ndarray, weight_sum: np.ndarray, low: float, high: float
    ):
        return np.clip(residual_sum / (weight_sum + self.penalty), low, high)

    def _best_split(
        self,
        sorted_rows: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        *bounds: float
    ) -> tuple[int, float, float] | None:
        """Return the feature, threshold and mean child value of the highest-gain split, if any."""
        n_rows = sorted_rows.shape[1]
        if n_rows < 2 * self.min_leaf:
            return None

        def compute_value_and_gain(residual_sum: np.ndarray, weight_sum: np.ndarray):
            value = self._value(residual_sum, weight_sum, *bounds)
            return value, value * (
                2 * residual_sum - value * (weight_sum + self.penalty)
            )

        residual_sum = residuals[sorted_rows].cumsum(axis=1)
        weight_sum = weights[sorted_rows].cumsum(axis=1)
        left_value, gain = compute_value_and_gain(residual_sum, weight_sum)
        right_value, right_gain = compute_value_and_gain(
            residual_sum[:, -1:] - residual_sum, weight_sum[:, -1:] - weight_sum
        )
        gain += right_gain - gain[:, -1:]

        values = np.take_along_axis(self.columns, sorted_rows, axis=1)
        is_valid = (values < np.roll(values, -1, axis=1)) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        is_valid[:, : self.min_leaf - 1] = is_valid[:, n_rows - self.min_leaf :] = False
        gain = np.where(is_valid, gain, 0)
        feature, split_index = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_index] < 1e-6:
            return None
        midpoint = (
            left_value[feature, split_index] + right_value[feature, split_index]
        ) / 2
        return feature, values[feature, split_index : split_index + 2].mean(), midpoint
