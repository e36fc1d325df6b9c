"""Gradient-boosted trees, trained on a small dataset and evaluated in Spark as a plain SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The L2 penalty on leaf values, and the minimum gain required to split a node.
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 2.0


class Split(NamedTuple):
    feature: int
    limit: float
    below: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the current logistic loss, scaled by the learning ``rate``."""
        trees, logits = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = sigmoid(logits)
            grad_stats = weights[:, None] * np.c_[labels - probs, probs * (1 - probs)]
            trees.append(_grow_tree(features, grad_stats, depth, rate))
            logits += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(sum(_predict_tree(tree, features) for tree in self.trees))

    def sql(self, features: str) -> str:
        """Return a SQL expression for the positive-class probability, given the SQL array ``features``."""
        return f"1 / (1 + exp(-({' + '.join(_tree_to_sql(tree, features) for tree in self.trees)})))"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _grow_tree(
    features: np.ndarray, grad_stats: np.ndarray, depth: int, rate: float
) -> Split | float:
    """Grow a tree greedily. ``grad_stats`` holds each example's negative gradient and Hessian."""

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + LEAF_L2_PENALTY)

    total = grad_stats.sum(axis=0)
    best_gain = MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_sums = np.column_stack(
            [np.bincount(bins, stat) for stat in grad_stats.T]
        ).cumsum(axis=0)
        gains = (
            score_leaf(left_sums) + score_leaf(total - left_sums) - score_leaf(total)
        )
        split_idx = np.argmax(gains)
        if gains[split_idx] > best_gain:
            best_gain = gains[split_idx]
            best_split = (feature, float(values[split_idx : split_idx + 2].mean()))
    if best_split is None:
        return float(rate * total[0] / (total[1] + LEAF_L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], grad_stats[mask], depth - 1, rate)
            for mask in (is_left, ~is_left)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if isinstance(tree, float):
        return f"({tree}D)"
    left_sql = _tree_to_sql(tree.below, features)
    right_sql = _tree_to_sql(tree.above, features)
    return f"IF({features}[{tree.feature}] <= {tree.limit}D, {left_sql}, {right_sql})"
