"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
The tables are learned by cyclic boosting (Lou, Caruana, Gehrke and Hooker, KDD 2013): terms are
updated round-robin, each by a small step of a shallow tree fitted to the full model's residuals.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

BINS = 64

# Number of adjacent feature bins merged into one bin of a pairwise table.
PAIR_COARSENING = 4

_MAX_LEAVES = 3
_LEARNING_RATE = 0.2
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model; ``tables`` maps one or two feature indices to their per-bin log-odds."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_term_bin_indices(bins, term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, num_rounds: int = 50, pairs: int = 8
) -> AdditiveModel:
    """Boost the main effects, then the top ``pairs`` interactions by gain on the residuals.

    With no training rows the model predicts 0.5; with one class it predicts close to that label.
    """
    if not len(labels):
        return AdditiveModel([], 0.0, {})
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term(term: tuple[int, ...]) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        bin_indices = _term_bin_indices(bins, term)
        shape = (BINS,) if len(term) == 1 else (BINS // PAIR_COARSENING,) * 2
        resid, hess = (
            np.bincount(bin_indices, values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        tree = (
            _fit_tree(resid, hess, _MAX_LEAVES)
            if len(term) == 1
            else _fit_pair_tree(resid, hess)
        )
        return tree, float((tree * resid).sum())

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * num_rounds:
            step = _LEARNING_RATE * fit_term(term)[0]
            tables[term] = tables.get(term, 0.0) + step
            log_odds[:] += step.ravel()[_term_bin_indices(bins, term)]

    boost([(feature,) for feature in range(len(edges))])
    boost(
        sorted(combinations(range(len(edges)), 2), key=lambda pair: -fit_term(pair)[1])[
            :pairs
        ]
    )
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile edges, plus uniform edges for sparse regions where classes often separate."""
    quantiles = np.quantile(values, np.linspace(0, 1, BINS * 3 // 4 + 1)[1:-1])
    return np.unique([*quantiles, *np.linspace(quantiles[0], quantiles[-1], BINS // 4)])


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _term_bin_indices(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] // PAIR_COARSENING for feature in term)
    return row * (BINS // PAIR_COARSENING) + column


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _leaf_score(resid: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return resid**2 / (hess + _L2_REGULARIZATION)


def _split_scores(resid: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Score a split after each bin along the last axis; the final entry is the unsplit score."""
    resid, hess = resid.cumsum(-1), hess.cumsum(-1)
    return _leaf_score(resid, hess) + _leaf_score(
        resid[..., -1:] - resid, hess[..., -1:] - hess
    )


def _fit_tree(resid: np.ndarray, hess: np.ndarray, max_leaves: int) -> np.ndarray:
    """Greedily fit a tree with at most ``max_leaves`` leaves and return each bin's Newton step."""
    bounds = [0, len(resid)]
    for _ in range(max_leaves - 1):
        scores_by_leaf = [
            _split_scores(resid[a:b], hess[a:b]) for a, b in pairwise(bounds)
        ]
        gains = np.concatenate([scores - scores[-1] for scores in scores_by_leaf])
        bounds = sorted({*bounds, int(gains.argmax()) + 1})
    resid_sum, hess_sum = (
        np.add.reduceat(values, bounds[:-1]) for values in (resid, hess)
    )
    return np.repeat(resid_sum / (hess_sum + _L2_REGULARIZATION), np.diff(bounds))


def _fit_pair_tree(resid: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one feature, then splits each child on the other."""

    def split_rows_first(resid: np.ndarray, hess: np.ndarray) -> np.ndarray:
        left = resid.cumsum(0), hess.cumsum(0)
        right = [sums[-1] - sums for sums in left]
        split = int(
            (_split_scores(*left).max(1) + _split_scores(*right).max(1)).argmax()
        )
        children = [
            _fit_tree(r_sum[split], h_sum[split], 2) for r_sum, h_sum in (left, right)
        ]
        return np.repeat(children, [split + 1, len(resid) - split - 1], axis=0)

    trees = split_rows_first(resid, hess), split_rows_first(resid.T, hess.T).T
    return max(trees, key=lambda tree: (tree * resid).sum())
