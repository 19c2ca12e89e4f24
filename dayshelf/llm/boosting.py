"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dayshelf.llm.training import sigmoid

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    A sample goes to the right child when its feature value exceeds the node's threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 3,
        learning_rate: float = 0.15,
    ) -> Self:
        """Fit the ensemble by minimising logistic loss with Newton steps and histogram-based split finding."""
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ],
            axis=1,
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(samples), base_margin)
        features, thresholds, leaves = [], [], []
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    bins, nodes, 1 << level, gradients, hessians
                )
                features.append(split_features)
                thresholds.append(bin_edges[split_features, split_bins])
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), split_features[nodes]]
                    > split_bins[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            leaves.append(learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION))
            margins += leaves[-1][nodes]
        return cls(
            base_margin,
            *(
                np.concatenate(arrays).reshape(num_trees, -1)
                for arrays in (features, thresholds, leaves)
            )
        )

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.base + self.leaves[tree_indices, nodes - num_internal_nodes].sum(
            axis=1
        )


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit using the pool adjacent violators algorithm (PAVA). Tied margins start in the same pool."""
        unique_margins, inverse_indices, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for positives, count in zip(np.bincount(inverse_indices, labels), counts):
            width = 1
            while pools and pools[-1][0] * count >= positives * pools[-1][1]:
                positives, count, width = np.add((positives, count, width), pools.pop())
            pools.append((positives, count, width))
        positives, counts, widths = np.array(pools).T
        return cls(
            unique_margins, np.repeat(positives / counts, widths.astype(np.int64))
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Choose bin edges from the midpoints between distinct values, evenly spaced by rank.

    The last edge is infinite, so splitting on it sends every sample to the left child.
    """
    unique_values = np.unique(column)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).astype(np.int64)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the highest-gain split for each node in a level, returning its feature and the left child's last bin."""
    shape = num_nodes, bins.shape[1], _NUM_BINS
    flat_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), bins), shape
    ).ravel()
    grad_left, hess_left = (
        np.bincount(flat_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    gain = grad_left**2 / (hess_left + _L2_REGULARIZATION) + (
        grad_left[..., -1:] - grad_left
    ) ** 2 / (hess_left[..., -1:] - hess_left + _L2_REGULARIZATION)
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
