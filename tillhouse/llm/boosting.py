"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.labelled import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for unsplit nodes.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is level by level, vectorised over samples and trees."""
        num_trees, num_splits = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(samples, self.feature[tree, node], 1)
                    > self.threshold[tree, node]
                )
            )
        return sigmoid(self.base + self.leaf_value[tree, node - num_splits].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss (Chen and Guestrin, 2016), using ``bins`` quantile bins per feature."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 2.0
    min_child_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest. With an empty training set, it always predicts 0.5."""
        edges = np.stack([self._edges(values) for values in samples.T])
        binned = np.column_stack(
            [
                np.searchsorted(col_edges, values)
                for col_edges, values in zip(edges, samples.T)
            ]
        )
        base_log_odds = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        log_odds = np.full(len(samples), base_log_odds)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(log_odds)
            feature, split_bin, leaf_value, leaf_ids = self._grow(
                binned, probs - labels, probs * (1 - probs)
            )
            log_odds += leaf_value[leaf_ids]
            fitted_trees.append((feature, edges[feature, split_bin], leaf_value))
        return Forest(base_log_odds, *map(np.stack, zip(*fitted_trees)))

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges: the midpoint of the widest gap near each quantile, where classes tend to separate."""
        sorted_values = np.sort(values)
        gaps = np.diff(sorted_values)
        chunks = [
            chunk
            for chunk in np.array_split(np.arange(len(gaps)), self.bins - 1)
            if len(chunk)
        ]
        max_gap_idx = np.array(
            [chunk[gaps[chunk].argmax()] for chunk in chunks], np.intp
        )
        edges = np.unique(sorted_values[max_gap_idx] + gaps[max_gap_idx] / 2)
        return np.pad(edges, (0, self.bins - len(edges)), constant_values=np.inf)

    def _grow(
        self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level.

        Return each split's feature and last left bin, the leaf values, and each sample's leaf index.
        """
        num_rows, num_cols = binned.shape
        cell = binned + np.arange(num_cols) * self.bins
        num_cells = num_cols * self.bins
        node, split_features, split_bins = np.zeros(num_rows, np.intp), [], []
        for level in range(self.depth):
            hist_idx = (cell + node[:, None] * num_cells).ravel()
            left_g, left_h = (
                np.bincount(hist_idx, np.repeat(values, num_cols), num_cells << level)
                .reshape(-1, num_cols, self.bins)
                .cumsum(2)
                for values in (gradient, hessian)
            )
            sum_g, sum_h = left_g[..., -1:], left_h[..., -1:]
            gain = (
                self._worth(left_g, left_h)
                + self._worth(sum_g - left_g, sum_h - left_h)
                - self._worth(sum_g, sum_h)
            )
            gain = np.where(
                np.minimum(left_h, sum_h - left_h) < self.min_child_weight, 0, gain
            ).reshape(-1, num_cells)
            feature, split_bin = np.divmod(
                np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), self.bins - 1),
                self.bins,
            )
            node = 2 * node + (
                binned[np.arange(num_rows), feature[node]] > split_bin[node]
            )
            split_features.append(feature)
            split_bins.append(split_bin)
        leaf_g, leaf_h = (
            np.bincount(node, values, 1 << self.depth) for values in (gradient, hessian)
        )
        leaf_value = -self.learning_rate * leaf_g / (leaf_h + self.ridge)
        return (
            np.concatenate(split_features),
            np.concatenate(split_bins),
            leaf_value,
            node,
        )

    def _worth(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.ridge)
