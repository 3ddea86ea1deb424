"""Small gradient-boosted trees on binned figures, for samples that fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

N_BINS = 32
#: Rows from which a model is fitted; more are drawn down to this many.
SAMPLE_ROWS = 20_000
_SMOOTH = 1.0

#: A leaf's value, or (column, last bin of the left branch, left, right).
Tree = float | tuple


def bin_edges(values: np.ndarray, n_bins: int = N_BINS) -> list[np.ndarray]:
    """Edges of bins that hold about as many rows each, for every column."""
    return [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in values.T]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, values.T)])


def grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, columns: Sequence[int], depth: int) -> Tree:
    """Fit one regression tree to the log-loss slopes and weights of the rows, on the given columns."""
    total, heavy = slope.sum(), weight.sum()
    leaf = float(total / (heavy + _SMOOTH))
    if not depth or len(slope) < 20:
        return leaf
    best, found = total**2 / (heavy + _SMOOTH) + 1e-6, None
    for column in columns:
        left = np.cumsum(np.bincount(bins[:, column], slope, N_BINS))[:-1]
        mass = np.cumsum(np.bincount(bins[:, column], weight, N_BINS))[:-1]
        gain = left**2 / (mass + _SMOOTH) + (total - left) ** 2 / (heavy - mass + _SMOOTH)
        if gain.max() > best:
            best, found = gain.max(), (column, int(gain.argmax()))
    if not found:
        return leaf
    low = bins[:, found[0]] <= found[1]
    return *found, *(grow(bins[side], slope[side], weight[side], columns, depth - 1) for side in (low, ~low))


def values(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The tree's value for every row."""
    if not isinstance(tree, tuple):
        return np.full(len(bins), tree)
    column, last, left, right = tree
    return np.where(bins[:, column] <= last, values(left, bins), values(right, bins))


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
