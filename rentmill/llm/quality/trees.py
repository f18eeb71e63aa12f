"""Gradient-boosted trees with monotonic constraints, stored in flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rentmill.llm.quality.examples import (
    Examples,
    bin_features,
    histogram,
    leaf_value,
    newton_terms,
    sigmoid,
)

BINS = 128
SHRINKAGE = 2.0
MIN_GAIN = 1.0
MIN_LEAF_CURVATURE = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with the nodes of all trees stored in parallel arrays.

    A row moves to node ``left`` if its ``feature`` value is at most ``threshold``, and to
    ``left + 1`` otherwise. Leaves point to themselves, so traversal takes the same number of steps
    for every row.
    """

    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, vectorised over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], 1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.intercept + self.value[nodes].sum(1))


def fit_forest(
    examples: Examples,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit gradient-boosted trees with log loss. With no examples, every prediction is 0.5.

    ``constraints`` has one monotonic constraint per feature: 1 for non-decreasing, -1 for
    non-increasing, and 0 for unconstrained.
    """
    bin_edges = examples.cut_points(BINS)
    bins = bin_features(examples.features, bin_edges)
    log_odds = np.full(len(examples.labels), examples.prior)
    max_nodes = num_trees << (max_depth + 1)
    feature = np.zeros(max_nodes, np.int64)
    threshold = np.full(max_nodes, np.inf)
    left = np.arange(max_nodes)
    value = np.zeros(max_nodes)
    roots, next_node = [], 0

    for _ in range(num_trees):
        terms = newton_terms(log_odds, examples.labels)
        roots.append(next_node)
        stack = [(next_node, np.arange(len(log_odds)), 0, (-np.inf, np.inf))]
        next_node += 1
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < max_depth and _find_best_split(
                bins[:, rows], terms[:, rows], constraints, bounds
            )
            if not split:
                step = np.clip(leaf_value(terms[:, rows].sum(1), SHRINKAGE), *bounds)
                value[node] = learning_rate * step
                log_odds[rows] += value[node]
                continue
            column, split_bin, (left_bounds, right_bounds) = split
            feature[node], threshold[node], left[node] = (
                column,
                bin_edges[column][split_bin],
                next_node,
            )
            goes_left = bins[column, rows] <= split_bin
            stack.append((next_node, rows[goes_left], depth + 1, left_bounds))
            stack.append((next_node + 1, rows[~goes_left], depth + 1, right_bounds))
            next_node += 2

    node_arrays = (array[:next_node] for array in (feature, threshold, left, value))
    return Forest(examples.prior, max_depth, np.array(roots, np.int64), *node_arrays)


def _find_best_split(
    bins: np.ndarray,
    terms: np.ndarray,
    constraints: Sequence[int],
    bounds: tuple[float, float],
) -> tuple[int, int, list[tuple[float, float]]] | None:
    """Return the best split's feature, last left bin and leaf value bounds per child, or None.

    A split on a constrained feature must satisfy its monotonic constraint. The midpoint of the two
    child values then bounds both subtrees, so that deeper splits cannot violate the constraint.
    """

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = np.clip(leaf_value(sums, SHRINKAGE), *bounds)
        return step, 2 * step * sums[0] - step**2 * (sums[1] + SHRINKAGE)

    left_sums = np.stack([histogram(row, terms, BINS) for row in bins], axis=1).cumsum(
        2
    )
    total = left_sums[:, :, -1:]
    right_sums = total - left_sums
    (left_value, left_gain), (right_value, right_gain) = evaluate_leaf(
        left_sums
    ), evaluate_leaf(right_sums)
    is_valid = np.minimum(left_sums[1], right_sums[1]) >= MIN_LEAF_CURVATURE
    is_valid &= np.asarray(constraints)[:, None] * (right_value - left_value) >= 0
    gains = np.where(is_valid, left_gain + right_gain - evaluate_leaf(total)[1], 0)
    best = column, split_bin = divmod(int(gains.argmax()), BINS)
    if gains[best] < MIN_GAIN:
        return None
    if not constraints[column]:
        return column, split_bin, [bounds, bounds]
    midpoint = (left_value[best] + right_value[best]) / 2
    return (
        column,
        split_bin,
        [(bounds[0], midpoint), (midpoint, bounds[1])][:: constraints[column]],
    )
