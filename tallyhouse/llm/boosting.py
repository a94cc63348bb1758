"""Histogram-based gradient-boosted trees for binary classification, fitted with Newton steps."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.calibration import sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: split features and thresholds for each level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(rows))
        nodes = np.zeros(len(rows), np.intp)
        for features, thresholds in self.levels:
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the log odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit each tree to the negative gradient of the current ensemble's logistic loss."""
        if not len(rows):
            return cls([])
        edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        bins = np.stack(list(map(np.searchsorted, edges, rows.T)), axis=1)
        margins, ensemble = np.zeros(len(rows)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _fit_tree(
                    bins,
                    edges,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += ensemble[-1](rows)
        return cls(ensemble)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return sum((tree(rows) for tree in self.trees), np.zeros(len(rows)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges. The last is infinite, so splitting on it is a no-op."""
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _NUM_BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _fit_tree(
    bins, edges, gradients, hessians, depth: int, learning_rate: float
) -> Tree:
    num_rows, num_features = bins.shape
    flat_bins = np.arange(num_features) * _NUM_BINS + bins
    weights = np.repeat(gradients, num_features), np.repeat(hessians, num_features)
    nodes, levels = np.zeros(num_rows, np.intp), []
    for level in range(depth):
        hist_indices = (nodes[:, None] * edges.size + flat_bins).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, weight, edges.size << level)
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for weight in weights
        )
        right_grad = grad_sum[:, :, -1:] - grad_sum
        right_hess = hess_sum[:, :, -1:] - hess_sum
        gains = grad_sum**2 / (hess_sum + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        features, split_bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), _NUM_BINS
        )
        levels.append((features, edges[features, split_bins]))
        nodes = 2 * nodes + (
            bins[np.arange(num_rows), features[nodes]] > split_bins[nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes, weight, 1 << depth) for weight in (gradients, hessians)
    )
    return Tree(levels, learning_rate * grad_sum / (hess_sum + _L2_PENALTY))
