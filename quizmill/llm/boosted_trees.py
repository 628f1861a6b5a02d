"""Gradient-boosted decision trees that are fitted on a small sample and scored as Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quizmill.llm.additive_model import sigmoid

_LEARNING_RATE = 0.4
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal node: rows go to ``low`` if feature ``column`` <= ``border``, else ``high``."""

    column: int
    border: float
    low: "Tree"
    high: "Tree"


Tree = Split | float


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.column] <= tree.border
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _as_sql(tree: Tree, feature_names: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _as_sql(tree.low, feature_names)
    high_sql = _as_sql(tree.high, feature_names)
    return (
        f"IF({feature_names[tree.column]} <= {tree.border!r}D, {low_sql}, {high_sql})"
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the predicted log-odds."""

    trees: tuple[Tree, ...]

    def chance(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        leaf_values = (_predict(tree, features) for tree in self.trees)
        return sigmoid(sum(leaf_values, np.zeros(len(features))))

    def as_sql(self, feature_names: Sequence[str]) -> str:
        """Build a Spark SQL expression over ``feature_names`` for the probability of label 1."""
        log_odds = " + ".join(_as_sql(tree, feature_names) for tree in self.trees)
        return f"1 / (1 + exp(-({log_odds})))"


def _grow_tree(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    newton_step = gradient.sum() / (hessian.sum() + _LEAF_PENALTY)
    best_gain = gradient.sum() * newton_step + _MIN_GAIN
    best_split = None
    for column in range(features.shape[1] if depth and len(features) else 0):
        values, bins = np.unique(features[:, column], return_inverse=True)
        g = np.bincount(bins, gradient).cumsum()
        h = np.bincount(bins, hessian).cumsum()
        gains = g**2 / (h + _LEAF_PENALTY) + (g[-1] - g) ** 2 / (
            h[-1] - h + _LEAF_PENALTY
        )
        if gains.max() > best_gain:
            index = gains.argmax()
            best_gain = gains.max()
            best_split = (column, float(values[index : index + 2].mean()))
    if best_split is None:
        return float(_LEARNING_RATE * newton_step)
    is_low = features[:, best_split[0]] <= best_split[1]
    nodes = (
        _grow_tree(features[m], gradient[m], hessian[m], depth - 1)
        for m in (is_low, ~is_low)
    )
    return Split(*best_split, *nodes)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int = 24, max_depth: int = 4
) -> BoostedTrees:
    """Fit ``num_trees`` trees by Newton boosting on the logistic loss."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        trees.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
        )
        log_odds += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))
