"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a sample are a sum of lookup table entries: one table per binned feature and one per selected feature
pair. Cyclic gradient boosting fits a shallow tree for each table in turn and adds its output, scaled by the learning
rate. Only the tables are stored, so the fitted model can be inspected and plotted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 32
MIN_LEAF_ROWS = 2
# L2 penalty added to a leaf's Hessian sum to keep the update finite for small or pure leaves.
RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: Sequence[int], edges_by_feature: Sequence[np.ndarray]
    ) -> Term:
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            tuple(features),
            edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 40,
        learning_rate: float = 0.05,
        pairs: int = 8,
    ) -> AdditiveModel:
        """Fit main effects to 0/1 labels, then add the ``pairs`` interactions that best explain the residuals.

        With no training samples, the model always predicts a probability of 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        booster = _Booster(samples, labels, np.full(len(labels), intercept))
        fine_edges, coarse_edges = (
            [_compute_bin_edges(column, num_bins) for column in samples.T]
            for num_bins in (FEATURE_BINS, PAIR_BINS)
        )
        main_effects = [
            Term.blank([feature], fine_edges) for feature in range(samples.shape[1])
        ]
        booster.boost(main_effects, _fit_interval_tree, num_rounds, learning_rate)
        candidates = [
            Term.blank(pair, coarse_edges)
            for pair in combinations(range(samples.shape[1]), 2)
        ]
        interactions = booster.strongest(candidates, coarse_edges, pairs)
        booster.boost(
            interactions,
            lambda sums: _fit_quadrant_tree(sums)[0],
            num_rounds,
            learning_rate,
        )
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


@dataclass
class _Booster:
    """Gradient boosting state: the training samples, their labels and their current log-odds."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def boost(
        self,
        terms: list[Term],
        fit_tree: Callable[[np.ndarray], np.ndarray],
        num_rounds: int,
        learning_rate: float,
    ) -> None:
        cells_by_term = [term.cells(self.rows) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term):
                update = learning_rate * fit_tree(
                    _build_histograms(term, cells, self._derivatives())
                )
                term.table[...] += update
                self.log_odds += update.take(cells)

    def strongest(
        self, pairs: list[Term], edges_by_feature: Sequence[np.ndarray], top_k: int
    ) -> list[Term]:
        derivatives = self._derivatives()
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(edges_by_feature, self.rows.T)
        ]

        def compute_gain(pair: Term) -> float:
            cells = np.ravel_multi_index(
                [bins[feature] for feature in pair.features], pair.table.shape
            )
            return _fit_quadrant_tree(_build_histograms(pair, cells, derivatives))[1]

        return sorted(pairs, key=compute_gain, reverse=True)[:top_k]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's residual (negative gradient) and Hessian under the logistic loss."""
        predicted = _sigmoid(self.log_odds)
        return self.labels - predicted, predicted * (1 - predicted)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Build three histograms shaped like the term's table: residual sums, Hessian sums and sample counts."""
    sums = [
        np.bincount(cells, weights, term.table.size) for weights in (*derivatives, None)
    ]
    return np.reshape(sums, (3, *term.table.shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + RIDGE)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return np.where(sums[2] >= MIN_LEAF_ROWS, sums[0] * _leaf_value(sums), -np.inf)


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    left_sums = np.cumsum(sums, axis=1)
    gains = _leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums)
    if depth == 0 or gains.max() <= _leaf_gain(left_sums[:, -1]):
        return np.full(sums.shape[1], _leaf_value(left_sums[:, -1]))
    return np.concatenate(
        [
            _fit_interval_tree(child_sums, depth - 1)
            for child_sums in np.split(sums, [gains.argmax() + 1], axis=1)
        ]
    )


def _fit_quadrant_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree that splits once on each of two features. Return its leaf value per cell and its gain."""
    low_low = sums.cumsum(axis=1).cumsum(axis=2)
    low_any = low_low[:, :, -1:]
    any_low = low_low[:, -1:, :]
    total = low_low[:, -1:, -1:]
    quadrants = np.stack(
        [
            low_low,
            low_any - low_low,
            any_low - low_low,
            total - low_any - any_low + low_low,
        ],
        axis=1,
    )
    gains = _leaf_gain(quadrants).sum(axis=0)
    if gains.max() <= 0:
        return np.zeros(gains.shape), 0.0
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    first_bins, second_bins = np.indices(gains.shape)
    leaf_values = _leaf_value(quadrants[:, :, first_split, second_split])
    return leaf_values[
        2 * (first_bins > first_split) + (second_bins > second_split)
    ], float(gains.max())
