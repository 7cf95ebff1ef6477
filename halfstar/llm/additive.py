"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature, indexed by the feature's bin, and
one per selected feature pair. Training cycles through the tables and updates each with a shallow
tree scaled by the learning rate, so each table is interpretable and scoring needs no trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian, which keeps leaves with few rows near zero.
_SHRINKAGE = 1.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with a zero-initialised table."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, values[:, f])
            for f, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(
        self, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Sum the log-likelihood's gradient and negated Hessian per cell, stacked along axis 0."""
        derivatives = labels - probs, probs * (1 - probs)
        sums = [
            np.bincount(cells, derivative, self.table.size)
            for derivative in derivatives
        ]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return logistic(log_odds)


@dataclass(frozen=True)
class CyclicBoosting:
    """A cyclic gradient boosting trainer and its hyperparameters."""

    n_bins: int = 64
    n_pair_bins: int = 16
    n_pairs: int = 8
    n_cycles: int = 60
    learning_rate: float = 0.05

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Boost the main effects, rank feature pairs on the residuals, and boost the top pairs."""
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not len(labels):
            return AdditiveModel(intercept, ())
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])

        edges = [_edges(column, self.n_bins) for column in values.T]
        main_effects = [Term.blank((feature,), edges) for feature in features]
        self._boost(main_effects, values, labels, log_odds)

        probs = logistic(log_odds)
        edges = [_edges(column, self.n_pair_bins) for column in values.T]
        interactions = sorted(
            (Term.blank(pair, edges) for pair in combinations(features, 2)),
            key=lambda term: -_fit_four_leaf_tree(
                term.totals(term.cells(values), labels, probs)
            )[0],
        )[: self.n_pairs]
        self._boost(interactions, values, labels, log_odds)
        return AdditiveModel(intercept, (*main_effects, *interactions))

    def _boost(
        self,
        terms: list[Term],
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        term_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in term_cells * self.n_cycles:
            histogram = term.totals(cells, labels, logistic(log_odds))
            tree = (
                _fit_three_leaf_tree(histogram)
                if len(term.features) == 1
                else _fit_four_leaf_tree(histogram)[1]
            )
            term.table[...] += self.learning_rate * tree
            log_odds += self.learning_rate * tree.ravel()[cells]


def _edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values: half at quantiles, half in the widest gaps.

    Quantiles alone would put the tail of one cluster in the same bin as the next cluster.
    """
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.linspace(0, 1, n_bins // 2), method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2]
    lower_idx = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _step(totals: np.ndarray) -> np.ndarray:
    return totals[0] / (totals[1] + _SHRINKAGE)


def _gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] * _step(totals)


def _fit_three_leaf_tree(histogram: np.ndarray) -> np.ndarray:
    """Return the per-bin Newton step of the best tree with two splits."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    first_split, second_split = np.triu_indices(prefix_sums.shape[1])
    low = prefix_sums[:, first_split]
    high = prefix_sums[:, second_split]
    leaves = np.stack([low, high - low, prefix_sums[:, -1:] - high], axis=1)
    best = _gain(leaves).sum(axis=0).argmax()
    widths = np.diff([0, first_split[best], second_split[best], histogram.shape[1]])
    return np.repeat(_step(leaves[..., best]), widths)


def _fit_four_leaf_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell Newton step of the best tree with one split per feature."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    leaves = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    gains = _gain(leaves).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        gains.max(),
        _step(leaves[..., split_row, split_col])[
            2 * (rows > split_row) + (columns > split_col)
        ],
    )
