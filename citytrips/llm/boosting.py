"""Gradient-boosted trees trained on a bounded sample, small enough to ship in a task closure.

Spark ML trees can only score DataFrame rows. These score a page's nodes within the task that
parsed it, which avoids exploding the nodes into rows and regrouping them for decoding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
RESIDUAL_TRIM_THRESHOLD = 0.002


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row in 1-based heap order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each sample."""
        num_leaves = self.leaves.shape[1]
        values = np.ascontiguousarray(samples).ravel()
        offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        trees = zip(self.feature, self.threshold, self.leaves, strict=True)
        for feature, threshold, leaves in trees:
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node += node + (
                    values.take(offsets + feature.take(node)) > threshold.take(node)
                )
            scores += leaves.take(node - num_leaves)
        return scores


def _find_best_splits(
    bins, node, num_nodes, residual, hessian
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin, maximizing the second-order gain."""
    hist_indices = [node * BINS + column for column in bins]
    split_sums = []
    for values in (residual, hessian):
        left = np.array(
            [np.bincount(idx, values, num_nodes * BINS) for idx in hist_indices]
        )
        left = left.reshape(len(bins), num_nodes, BINS).cumsum(axis=2)
        split_sums.append((left, left[..., -1:] - left))
    gain = sum(
        res_sum**2 / (hess_sum + 1)
        for res_sum, hess_sum in zip(*split_sums, strict=True)
    )
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), BINS
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees on quantile-binned features using Newton boosting with log loss.

    Samples with small residuals barely affect splits, so they only contribute to leaf values.
    """
    edges = np.full((samples.shape[1], BINS), np.inf, np.float32)
    for feature_edges, column in zip(edges, samples.T, strict=True):
        values = np.unique(column)
        if len(values) >= BINS:
            values = np.unique(
                np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
            )
        feature_edges[: len(values)] = values
    bins = np.array(list(map(np.searchsorted, edges, samples.T)), np.uint8)
    shape = (trees, 1 << depth)
    logits = np.zeros(len(samples))
    sample_idx = np.arange(len(samples))
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    tree_arrays = zip(model.feature, model.threshold, model.leaves, strict=True)
    for feature, threshold, leaves in tree_arrays:
        probability = 0.5 + 0.5 * np.tanh(logits / 2)
        residual, hessian = labels - probability, probability * (1 - probability)
        active_idx = np.flatnonzero(np.abs(residual) > RESIDUAL_TRIM_THRESHOLD)
        active_bins, node = bins.take(active_idx, axis=1), np.ones(
            len(samples), np.int64
        )
        for num_nodes in (1 << level for level in range(depth)):
            grad_stats = residual[active_idx], hessian[active_idx]
            best_feature, best_bin = _find_best_splits(
                active_bins, node[active_idx] - num_nodes, num_nodes, *grad_stats
            )
            feature[num_nodes : 2 * num_nodes], threshold[num_nodes : 2 * num_nodes] = (
                best_feature,
                edges[best_feature, best_bin],
            )
            node += node + (samples[sample_idx, feature[node]] > threshold[node])
        node -= len(leaves)
        res_sum, hess_sum = (
            np.bincount(node, stat, len(leaves)) for stat in (residual, hessian)
        )
        leaves[:] = rate * res_sum / (hess_sum + 1)
        logits += leaves[node]
    return model
