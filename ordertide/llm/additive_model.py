"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

A row's log-odds are a sum of lookup table entries: one table per feature, and one per selected
feature pair. The tables are fitted by gradient boosting with shallow trees. Each tree uses only one
term's features, and terms are updated round-robin with a low learning rate, so that the effect is
shared among correlated features.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]

BINS, PAIR_BINS = 256, 16


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    cycles: int = 40
    pairs: int = 8
    pair_cycles: int = 20
    depth: int = 2
    learning_rate: float = 0.05
    shrinkage: float = 1.0


@dataclass
class AdditiveModel:
    """``edges`` holds each feature's bin edges; ``tables`` holds log-odds per bin or bin pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(self.bins(features)))

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(bins[0]), self.intercept)
        for term, table in self.tables.items():
            total += table.ravel()[self.cells(bins, term)]
        return total

    def shape(self, term: Term) -> tuple[int, ...]:
        return (
            (len(self.edges[term[0]]) + 1,)
            if len(term) == 1
            else (PAIR_BINS, PAIR_BINS)
        )

    def cells(self, bins: list[np.ndarray], term: Term) -> np.ndarray:
        """Return each row's index into the flattened table. Interactions use coarser bins."""
        if len(term) == 1:
            return bins[term[0]]
        row_bin, col_bin = (
            bins[f] * PAIR_BINS // (len(self.edges[f]) + 1) for f in term
        )
        return row_bin * PAIR_BINS + col_bin


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 ``labels`` by minimising log loss. With no rows, it always predicts 0.5."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = AdditiveModel(intercept, [_bin_edges(values) for values in features.T])
    booster = _Booster(model, model.bins(features), labels, params)
    feature_indices = range(features.shape[1])
    booster.cycle(combinations(feature_indices, 1), params.cycles)
    pairs = sorted(combinations(feature_indices, 2), key=booster.gain, reverse=True)
    booster.cycle(pairs[: params.pairs], params.pair_cycles)
    return model


class _Booster:
    """Adds trees to a model's tables, and keeps the training rows' log-odds up to date."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: list[np.ndarray],
        labels: np.ndarray,
        params: BoostingParams,
    ) -> None:
        self.model = model
        self.bins = bins
        self.labels = labels
        self.boosting = params
        self.log_odds = model.log_odds(bins)

    def cycle(self, terms: Iterable[Term], num_cycles: int) -> None:
        cells = {term: self.model.cells(self.bins, term) for term in terms}
        for _ in range(num_cycles):
            for term in cells:
                step = (
                    self.boosting.learning_rate * self._next_tree(term, cells[term])[0]
                )
                self.model.tables[term] = self.model.tables.get(term, 0) + step
                self.log_odds += step.ravel()[cells[term]]

    def gain(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one more tree on this term's features."""
        leaf_values, residuals = self._next_tree(
            term, self.model.cells(self.bins, term)
        )
        return float((leaf_values * residuals).sum())

    def _next_tree(
        self, term: Term, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shape = self.model.shape(term)
        probs = _sigmoid(self.log_odds)
        residuals, hessians = (
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in (self.labels - probs, probs * (1 - probs))
        )
        return (
            _fit_tree(
                residuals, hessians, self.boosting.depth, self.boosting.shrinkage
            ),
            residuals,
        )


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, l2_reg: float
) -> np.ndarray:
    """Greedily fit a tree to residual and Hessian histograms; return each cell's Newton step."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + l2_reg)
    best_split = None
    for axis, num_bins in enumerate(residuals.shape):
        if depth == 0 or num_bins < 2:
            continue
        left_residual, left_hessian = (
            np.cumsum(histogram.swapaxes(0, axis).reshape(num_bins, -1).sum(axis=1))[
                :-1
            ]
            for histogram in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + l2_reg)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + l2_reg
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residual_sum / (hessian_sum + l2_reg))
    children = zip(np.split(residuals, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1, l2_reg) for child in children], best_split[1]
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent quantiles, to keep training values off the edges."""
    if not len(values):
        return values
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
