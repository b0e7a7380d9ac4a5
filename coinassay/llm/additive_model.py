"""A generalised additive classifier with pairwise interactions (GA2M).

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Shallow trees are
boosted cyclically, one feature at a time, and summed into one lookup table per feature. The feature
pairs that best explain the residuals are then fitted the same way, with one table per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or feature pair, as a lookup table with one binned axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, inputs: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, inputs[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(inputs), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(inputs))
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each at the midpoint of two adjacent observed values."""
    distinct = np.unique(values)
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    )
    lower_idx = np.unique(np.minimum(lower_idx, len(distinct) - 2))
    return (
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
        if len(distinct) > 1
        else distinct[:0]
    )


def _compute_split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Compute the histogram sum of each child region for every combination of one split point per axis."""
    sums = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [region.cumsum(axis) for region in sums]
        sums = [
            np.delete(side, -1, axis)
            for left in left_sums
            for side in (left, left.take([-1], axis) - left)
        ]
    return sums


@dataclass(frozen=True)
class BoostingTrainer:
    rounds: int = 40
    learning_rate: float = 0.1
    ridge: float = 2.0
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 16

    def _tree(
        self, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Fit a tree that splits every axis once per level, and return the Newton step for each histogram bin."""
        if not depth or 1 in residuals.shape:
            return np.full(
                residuals.shape, residuals.sum() / (hessians.sum() + self.ridge)
            )
        child_sums = zip(_compute_split_sums(residuals), _compute_split_sums(hessians))
        gains = sum(
            residual**2 / (hessian + self.ridge) for residual, hessian in child_sums
        )
        splits = np.unravel_index(gains.argmax(), gains.shape)
        steps = np.empty(residuals.shape)
        for region in product(
            *[(slice(split + 1), slice(split + 1, None)) for split in splits]
        ):
            steps[region] = self._tree(residuals[region], hessians[region], depth - 1)
        return steps

    def _step(
        self, term: Term, cells: np.ndarray, probs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit a tree of up to four leaves on a term's bins, and return its Newton steps and gain (loss reduction)."""
        residuals, hessians = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        steps = self._tree(residuals, hessians, 2 // len(term.features))
        return steps, (steps * residuals).sum()

    def _boost(
        self,
        terms: list[Term],
        inputs: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Boost the terms cyclically, updating their tables and ``log_odds`` in place."""
        cells_per_term = [term.cells(inputs) for term in terms]
        for _ in range(self.rounds):
            for term, cells in zip(terms, cells_per_term):
                steps = (
                    self.learning_rate
                    * self._step(term, cells, _sigmoid(log_odds), labels)[0]
                )
                term.table[...] += steps
                log_odds += steps.take(cells)

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model on finite features and 0/1 labels. With no training rows, the model always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return AdditiveModel(intercept, ())

        def init_terms(order: int, num_bins: int) -> list[Term]:
            edges = [_compute_bin_edges(values, num_bins) for values in inputs.T]
            groups = combinations(range(len(edges)), order)
            return [
                Term(
                    ids,
                    tuple(edges[i] for i in ids),
                    np.zeros([len(edges[i]) + 1 for i in ids]),
                )
                for ids in groups
            ]

        log_odds = np.full(len(labels), intercept)
        main_effects = init_terms(1, self.bins)
        self._boost(main_effects, inputs, labels, log_odds)
        probs = _sigmoid(log_odds)
        pairs = init_terms(2, self.pair_bins)
        pairs = sorted(
            pairs,
            key=lambda pair: -self._step(pair, pair.cells(inputs), probs, labels)[1],
        )[: self.pairs]
        self._boost(pairs, inputs, labels, log_odds)
        return AdditiveModel(intercept, (*main_effects, *pairs))
