"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables
are fitted by cyclic boosting of shallow trees, so that each term is interpretable on its own.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
_LEAF_PENALTY = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Term:
    """A main effect or pairwise interaction, stored as a lookup table of log-odds.

    Attributes:
        columns: Indices of the one or two features that the term depends on.
        borders: Bin edges for each feature.
        table: Log-odds contribution for each combination of bins.
    """

    columns: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(b, features[:, c])
            for c, b in zip(self.columns, self.borders)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are ``intercept`` plus the contributions of ``terms``."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of a feature matrix."""
        total = np.full(len(features), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(features))
        return total


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width edges so that sparse tails and gaps get their own bins."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    uniform_edges = values.min() + fractions * np.ptp(values)
    return np.unique(np.concatenate([np.quantile(values, fractions), uniform_edges]))


def _empty_term(columns: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[column] for column in columns)
    return Term(columns, term_edges, np.zeros([len(edges) + 1 for edges in term_edges]))


def _middle_argmax(gains: np.ndarray) -> int:
    """Return the middle index among those tied for the maximum gain.

    Splits across empty bins have equal gain, and the middle one leaves a margin to both classes.
    """
    tied_indices = np.flatnonzero(gains == gains.max())
    return tied_indices[len(tied_indices) // 2]


def _fit_feature_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree to one feature's histograms and return the Newton step for each bin."""
    g, h = gradient.cumsum(), hessian.cumsum()
    gains = g**2 / (h + _LEAF_PENALTY) + (g[-1] - g) ** 2 / (h[-1] - h + _LEAF_PENALTY)
    if not depth or gains.max() <= gains[-1]:
        return np.full(len(gradient), g[-1] / (h[-1] + _LEAF_PENALTY))
    split_indices = [_middle_argmax(gains) + 1]
    children = zip(np.split(gradient, split_indices), np.split(hessian, split_indices))
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the 2x2 quadrant sums for a split after each row and column."""
    low_low = histogram.cumsum(axis=0).cumsum(axis=1)
    low_high = low_low[:, -1:] - low_low
    high_low = low_low[-1:] - low_low
    return np.array([[low_low, low_high], [high_low, high_low[:, -1:] - high_low]])


def _fit_interaction_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return the Newton step for each cell.

    The splits are chosen jointly, because in a pure interaction neither has any gain on its own.
    """
    sums = _quadrant_sums(gradient)
    steps = sums / (_quadrant_sums(hessian) + _LEAF_PENALTY)
    row, column = np.unravel_index(
        _middle_argmax((sums * steps).sum(axis=(0, 1))), gradient.shape
    )
    rows, columns = np.indices(gradient.shape)
    return steps[1 * (rows > row), 1 * (columns > column), row, column]


def _fit_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    gradient, hessian = (
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    )
    if len(term.columns) == 2:
        return _fit_interaction_tree(gradient, hessian)
    return _fit_feature_tree(gradient, hessian, _TREE_DEPTH)


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int,
) -> AdditiveModel:
    """Fit the new ``terms`` in place to the residuals of ``model``; return the extended model."""
    log_odds = model.log_odds(features)
    term_cells = [(term, term.cells(features)) for term in terms]
    for _ in range(cycles):
        for term, cells in term_cells:
            step = _LEARNING_RATE * _fit_tree(term, cells, labels, sigmoid(log_odds))
            term.table[...] += step
            log_odds += step.take(cells)
    return AdditiveModel(model.intercept, (*model.terms, *terms))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, pairs: int = 8, cycles: int = 40
) -> AdditiveModel:
    """Fit a term per feature, then the ``pairs`` interactions that best explain the residuals.

    If the training set is empty, the model predicts a probability of 0.5.
    """
    positives = labels.sum()
    model = AdditiveModel(
        float(np.log((positives + 1) / (len(labels) - positives + 1))), ()
    )
    if not len(labels):
        return model
    columns = range(features.shape[1])
    bin_edges = [_compute_bin_edges(values, _FEATURE_BINS) for values in features.T]
    model = _boost(
        model, [_empty_term((c,), bin_edges) for c in columns], features, labels, cycles
    )

    probs = sigmoid(model.log_odds(features))

    def score_interaction(term: Term) -> float:
        cells = term.cells(features)
        return _fit_tree(term, cells, labels, probs).take(cells) @ (labels - probs)

    pair_bin_edges = [_compute_bin_edges(values, _PAIR_BINS) for values in features.T]
    candidates = [
        _empty_term(pair, pair_bin_edges) for pair in combinations(columns, 2)
    ]
    top_interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    return _boost(model, top_interactions, features, labels, cycles)
