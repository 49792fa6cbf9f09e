"""Histogram-based gradient-boosted trees for binary classification, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_PREDICT_BATCH_SIZE = 2048


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A node's children are ``left`` and ``left + 1``.

    A leaf is its own left child and has an infinite threshold, so traversal can always run for ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row. Traversal is vectorized over rows and trees."""
        margins = np.full(len(rows), self.bias)
        for start in range(0, len(rows), _PREDICT_BATCH_SIZE):
            batch = rows[start : start + _PREDICT_BATCH_SIZE]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                nodes = self.left[nodes] + (
                    np.take_along_axis(batch, self.feature[nodes], 1)
                    > self.threshold[nodes]
                )
            margins[start : start + len(batch)] += self.value[nodes].sum(axis=1)
        return sigmoid(margins)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return ``num_bins - 1`` sorted edges: half quantiles, the rest evenly spaced to allow splits inside wide gaps."""
    quantiles = np.quantile(values, np.linspace(0, 1, num_bins // 2, endpoint=False))
    return np.sort(
        np.concatenate(
            [
                quantiles,
                np.linspace(values.min(), values.max(), num_bins - 1 - len(quantiles)),
            ]
        )
    )


class _TreeBuilder:
    """Builds trees sequentially, appending to a shared list of (feature, threshold, left, value) nodes."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        bias: float,
        settings: BoostingParams,
        trends: np.ndarray,
    ):
        self.labels = labels
        self.settings = settings
        self.trends = trends
        self.edges = np.array(
            [_compute_bin_edges(column, settings.bins) for column in rows.T]
        )
        self.binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, rows.T)]
        )
        self.margins = np.full(len(rows), bias)
        self.nodes: list[tuple | None] = []

    def add_tree(self) -> int:
        predictions = sigmoid(self.margins)
        row_stats = np.array(
            [
                predictions - self.labels,
                predictions * (1 - predictions),
                np.ones(len(predictions)),
            ]
        )
        root = len(self.nodes)
        all_rows = np.arange(len(predictions))
        self.nodes.append(None)
        stack = [
            (
                root,
                all_rows,
                self._histogram(row_stats, all_rows),
                self.settings.depth,
                -np.inf,
                np.inf,
            )
        ]
        while stack:
            node, rows, histogram, remaining_depth, lower, upper = stack.pop()
            split = (
                self._best_split(histogram, lower, upper) if remaining_depth else None
            )
            if split is None:
                leaf_value = (
                    self.settings.learning_rate
                    * self._step(histogram[:, 0].sum(axis=1), lower, upper)[0]
                )
                self.nodes[node] = (0, np.inf, node, leaf_value)
                self.margins[rows] += leaf_value
                continue
            feature, split_bin, midpoint = split
            left_child = len(self.nodes)
            self.nodes[node] = (
                feature,
                self.edges[feature, split_bin],
                left_child,
                0.0,
            )
            self.nodes += [None, None]
            left_mask = self.binned[rows, feature] <= split_bin
            left_histogram = self._histogram(row_stats, rows[left_mask])
            # Bounding the children's leaf values on opposite sides of ``midpoint`` keeps the whole subtree monotonic.
            constraint = self.trends[feature]
            bounds = (
                [(lower, midpoint), (midpoint, upper)][::constraint]
                if constraint
                else [(lower, upper)] * 2
            )
            stack.append(
                (
                    left_child,
                    rows[left_mask],
                    left_histogram,
                    remaining_depth - 1,
                    *bounds[0],
                )
            )
            stack.append(
                (
                    left_child + 1,
                    rows[~left_mask],
                    histogram - left_histogram,
                    remaining_depth - 1,
                    *bounds[1],
                )
            )
        return root

    def _histogram(self, row_stats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return gradient sums, Hessian sums and row counts by feature and bin."""
        num_features = len(self.edges)
        num_bins = self.settings.bins
        flat_bins = (self.binned[rows] + np.arange(num_features) * num_bins).ravel()
        sums = [
            np.bincount(
                flat_bins, np.repeat(stat[rows], num_features), num_features * num_bins
            )
            for stat in row_stats
        ]
        return np.reshape(sums, (3, num_features, num_bins))

    def _step(
        self, sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step clipped to the bounds, and the resulting loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.l2
        step = np.clip(-gradient / hessian, lower, upper)
        return step, -step * (gradient + hessian * step / 2)

    def _best_split(
        self, histogram: np.ndarray, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        cumulative = histogram.cumsum(axis=2)
        left = cumulative[:, :, :-1]
        total = cumulative[:, :, -1:]
        right = total - left
        (left_step, left_gain), (right_step, right_gain) = self._step(
            left, lower, upper
        ), self._step(right, lower, upper)
        is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid &= self.trends[:, None] * (right_step - left_step) >= 0
        gain = np.where(
            is_valid,
            left_gain + right_gain - self._step(total, lower, upper)[1],
            -np.inf,
        )
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_bin] < self.settings.min_gain:
            return None
        tied_bins = np.flatnonzero(left[2, feature] == left[2, feature, split_bin])
        return (
            feature,
            tied_bins[len(tied_bins) // 2],
            (left_step[feature, split_bin] + right_step[feature, split_bin]) / 2,
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingParams = BoostingParams(),
    trends: Sequence[int] | None = None,
) -> Forest:
    """Fit gradient-boosted trees to 0/1 labels using logistic loss. With no training rows, the model predicts 0.5.

    ``trends`` sets a monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    nodes, roots = [(0, np.inf, 0, 0.0)], [0]
    if len(rows):
        builder = _TreeBuilder(
            rows, labels, bias, settings, np.array(trends or [0] * rows.shape[1])
        )
        nodes = builder.nodes
        roots = [builder.add_tree() for _ in range(settings.trees)]
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), settings.depth, bias)
