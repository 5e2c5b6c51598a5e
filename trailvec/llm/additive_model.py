"""A generalised additive model (GAM) with pairwise interactions for binary classification.

See Lou et al. (2013), "Accurate Intelligible Models with Pairwise Interactions". Features are
binned, and the log-odds are a sum of table lookups: one table per feature and per selected pair.
Cyclic gradient boosting updates each table in turn with a shallow tree fitted over its bins.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

# Number of feature bins merged into one bin along each axis of a pairwise table.
PAIR_BIN_FACTOR = 4
TREE_DEPTH = 2
LEAF_L2_PENALTY = 2.0


class BoostingSettings(NamedTuple):
    """Hyperparameters for fitting an additive model."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 30
    rate: float = 0.05


class AdditiveModel(NamedTuple):
    """A fitted model: bin `edges` per feature, and log-odds `tables` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term, table.shape)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts a probability of 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel([], intercept, {})
    edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    bins = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables: dict[tuple[int, ...], np.ndarray] = {}

    def build_histograms(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        probs = sigmoid(log_odds)
        derivatives = labels - probs, probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, d, np.prod(shape)).reshape(shape) for d in derivatives]
        )

    def boost(
        terms: list[tuple[int, ...]], shape: tuple[int, ...], cycles: int, fit_tree
    ) -> None:
        cells = {term: _cell_indices(bins, term, shape) for term in terms}
        for term in terms * cycles:
            update = settings.rate * fit_tree(build_histograms(cells[term], shape))
            tables[term] = tables.get(term, 0) + update
            log_odds[:] += update.ravel()[cells[term]]

    feature_indices = range(len(edges))
    boost(
        [(i,) for i in feature_indices],
        (settings.bins,),
        settings.cycles,
        _fit_univariate_tree,
    )
    pair_shape = (-(-settings.bins // PAIR_BIN_FACTOR),) * 2
    pair_gains = {
        pair: _gain(
            _quadrant_sums(
                build_histograms(_cell_indices(bins, pair, pair_shape), pair_shape)
            )
        )
        .sum(axis=0)
        .max()
        for pair in combinations(feature_indices, 2)
    }
    top_pairs = sorted(pair_gains, key=pair_gains.get, reverse=True)[: settings.pairs]
    boost(top_pairs, pair_shape, settings.pair_cycles, _fit_pairwise_tree)
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between observed values, at uniform quantiles and the widest gaps."""
    distinct = np.unique(values)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins - len(widest_gaps))[1:-1], method="lower"
    )
    lower_indices = np.union1d(widest_gaps, np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _cell_indices(
    bins: list[np.ndarray], term: tuple[int, ...], shape: tuple[int, ...]
) -> np.ndarray:
    bin_factor = PAIR_BIN_FACTOR if len(term) > 1 else 1
    return np.ravel_multi_index(
        [bins[feature_idx] // bin_factor for feature_idx in term], shape
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute the Newton step from the sums of gradients (`sums[0]`) and Hessians (`sums[1]`)."""
    return sums[0] / (sums[1] + LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_univariate_tree(histograms: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if not depth or histograms.shape[1] < 2:
        return np.full(histograms.shape[1], _leaf_value(histograms.sum(axis=1)))
    left_sums = np.cumsum(histograms, axis=1)
    split_idx = 1 + np.argmax(
        (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]
    )
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1)
            for child in np.split(histograms, [split_idx], axis=1)
        ]
    )


def _quadrant_sums(histograms: np.ndarray) -> np.ndarray:
    """Compute the four quadrant sums for a split after each row and column of a pairwise grid."""
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_pairwise_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature of a pair and return each cell's leaf value."""
    quadrants = _quadrant_sums(histograms)
    gains = _gain(quadrants).sum(axis=0)
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    rows, cols = np.indices(gains.shape)
    return _leaf_value(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (cols > split_col)
    ]
