"""Gradient-boosted trees for binary classification, small enough to serialize with a task (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
# Gradient-based one-side sampling (Ke et al., 2017): the split search uses this many rows with the largest gradients,
# plus a reweighted sample of up to as many of the remaining rows.
_SPLIT_SAMPLE_SIZE = 6_000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored as arrays. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        values = rows.astype(np.float32).ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        log_odds = np.full(len(rows), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            log_odds += leaves[node - len(features)]
        return log_odds


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees to binned features by Newton boosting with logistic loss. With no training rows, every margin is 0."""
    num_trees = trees if len(labels) else 0
    num_splits = 2**depth - 1
    num_positives = float(np.sum(labels))
    model = BoostedTrees(
        prior=float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))),
        features=np.zeros((num_trees, num_splits), np.int64),
        thresholds=np.full((num_trees, num_splits), np.inf, np.float32),
        leaves=np.zeros((num_trees, num_splits + 1)),
    )
    if not num_trees:
        return model
    columns = np.ascontiguousarray(rows.T, np.float32)
    edges = np.array([_bin_edges(column) for column in columns])
    binned = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
    margins = np.full(len(labels), model.prior)
    row_indices = np.arange(len(labels))
    for tree in range(num_trees):
        probability = 1 / (1 + np.exp(-margins))
        gradient = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        sample, weight = _sample_by_gradient(gradient, tree)
        sample_bins = binned.take(sample, axis=1)
        sample_grad = gradient[sample] * weight
        sample_hess = hessian[sample] * weight
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                sample_bins, node[sample], 2**level, sample_grad, sample_hess
            )
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, nodes], model.thresholds[tree, nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        step = np.bincount(node, gradient, num_splits + 1) / (
            np.bincount(node, hessian, num_splits + 1) + _L2_PENALTY
        )
        model.leaves[tree] = rate * step
        margins += model.leaves[tree][node]
    return model


def _sample_by_gradient(
    gradient: np.ndarray, iteration: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and weights of the rows sampled for one tree's split search."""
    order = np.argsort(-np.abs(gradient), kind="stable")
    top_rows = order[:_SPLIT_SAMPLE_SIZE]
    other_rows = order[_SPLIT_SAMPLE_SIZE:]
    stride = len(other_rows) // _SPLIT_SAMPLE_SIZE + 1
    sampled_rows = other_rows[iteration % stride :: stride]
    return np.append(top_rows, sampled_rows), np.repeat(
        [1, stride], [len(top_rows), len(sampled_rows)]
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of approximate quantile bins, placed midway between adjacent values."""
    values = np.unique(column)
    if len(values) > _BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
        )
    edges = np.full(_BINS, np.inf, np.float32)
    edges[: len(values) - 1] = (values[:-1] + values[1:]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin of its left child. The highest bin means no split."""
    offsets = node * _BINS
    histograms = np.array(
        [
            [
                np.bincount(offsets + bins, stat, num_nodes * _BINS)
                for stat in (gradient, hessian)
            ]
            for bins in binned
        ]
    )
    left = histograms.reshape(len(binned), 2, num_nodes, _BINS).cumsum(axis=3)
    right = left[..., -1:] - left
    gain = left[:, 0] ** 2 / (left[:, 1] + _L2_PENALTY) + right[:, 0] ** 2 / (
        right[:, 1] + _L2_PENALTY
    )
    gain[..., -1] += 1e-6
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )
