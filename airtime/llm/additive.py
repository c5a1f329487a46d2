"""A generalised additive classifier with pairwise interactions.

A row's logit is a sum of table lookups, with one table per feature and one per selected feature
pair. The tables are fitted by cyclic gradient boosting of shallow trees, one term at a time, so
each can be inspected and plotted independently (Lou, Caruana, Gehrke and Hooker, KDD 2013). Trees
are grown on histograms.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LEARNING_RATE = 0.1

# Added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup `table` with one axis for each of its `features`, with bin edges given by `cuts`."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(c, X[:, f]) for f, c in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix `X`."""
        logits = np.full(len(X), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(X))
        return _sigmoid(logits)


def fit_additive_model(
    X: np.ndarray,
    labels: np.ndarray,
    *,
    pairs: int = 8,
    num_rounds: int = 60,
    bins: int = 128,
    pair_bins: int = 24,
) -> AdditiveModel:
    """Fit a main effect per feature, then the `pairs` interactions that best explain the residuals.

    If `X` has no rows, the model always predicts a probability of 0.5.
    """
    if not len(X):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = range(X.shape[1])
    main_effects = [_init_term((f,), [_cuts(X[:, f], bins)]) for f in features]
    logits = _boost(main_effects, X, labels, np.full(len(X), intercept), num_rounds)

    pair_cuts = [_cuts(X[:, f], pair_bins) for f in features]
    interactions = [
        _init_term((a, b), [pair_cuts[a], pair_cuts[b]])
        for a, b in combinations(features, 2)
    ]
    grad_hess = _compute_gradients_and_hessians(logits, labels)
    interactions.sort(
        key=lambda term: -_interaction_gain(
            _build_histogram(term, term.cells(X), grad_hess)
        )
    )
    _boost(interactions[:pairs], X, labels, logits, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions[:pairs]))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(bins) / bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = np.union1d(lower_idx, lower_idx[-1:] - 1)
    lower_idx = lower_idx[(lower_idx >= 0) & (lower_idx < len(distinct) - 1)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], cuts: list[np.ndarray]) -> Term:
    return Term(features, tuple(cuts), np.zeros([len(edges) + 1 for edges in cuts]))


def _boost(
    terms: list[Term],
    X: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
) -> np.ndarray:
    """Add one tree per round to each term's table in place, and return the updated logits."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            sums = _build_histogram(
                term, cells, _compute_gradients_and_hessians(logits, labels)
            )
            step = _LEARNING_RATE * (
                _fit_tree(sums, 2)
                if term.table.ndim == 1
                else _fit_interaction_tree(sums)
            )
            term.table[...] += step
            logits = logits + step.take(cells)
    return logits


def _compute_gradients_and_hessians(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probabilities = _sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return the stacked gradient and Hessian sums for each cell of the term's table."""
    sums = [np.bincount(cells, values, term.table.size) for values in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree of the given depth on one feature and return each bin's Newton step."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(_leaf_value(total), sums.shape[1])
    left = sums.cumsum(axis=1)[:, :-1]
    split = np.argmax(_leaf_gain(left) + _leaf_gain(total - left)) + 1
    return np.concatenate(
        [_fit_tree(sums[:, :split], depth - 1), _fit_tree(sums[:, split:], depth - 1)]
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features; return each cell's Newton step."""
    quadrants = _quadrant_sums(sums)
    i, j = np.unravel_index(np.argmax(sum(map(_leaf_gain, quadrants))), sums.shape[1:])
    leaf_values = np.reshape(
        [_leaf_value(quadrant[:, i, j]) for quadrant in quadrants], (2, 2)
    )
    row_idx, col_idx = np.indices(sums.shape[1:])
    return leaf_values[(row_idx > i).astype(int), (col_idx > j).astype(int)]


def _interaction_gain(sums: np.ndarray) -> float:
    return sum(map(_leaf_gain, _quadrant_sums(sums))).max()


def _quadrant_sums(sums: np.ndarray) -> list[np.ndarray]:
    """Return the sums of the four quadrants produced by splitting after each cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return [top_left, top - top_left, left - top_left, total - top - left + top_left]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
