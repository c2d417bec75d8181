"""Gradient-boosted symmetric trees, fitted on a bounded sample and small enough to serialize with every task."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of symmetric (oblivious) decision trees.

    All nodes on a level share the same split, so the split outcomes form the bits of the leaf index.
    """

    features: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> Self:
        """Minimize the logistic loss with Newton steps, choosing splits from gradient histograms."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )
        features = np.zeros((num_trees, depth), int)
        thresholds = np.zeros((num_trees, depth))
        leaf_values = np.zeros((num_trees, 2**depth))
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = sigmoid(margins)
            residuals, hessians, leaf_ids = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(samples), int),
            )
            for level in range(depth):
                gains = np.array(
                    [
                        _compute_split_gains(
                            leaf_ids * _NUM_BINS + column, 2**level, residuals, hessians
                        )
                        for column in bins
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                features[tree, level], thresholds[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                leaf_ids += (bins[feature] > split_bin) << level
            newton_step = np.bincount(leaf_ids, residuals, 2**depth) / (
                np.bincount(leaf_ids, hessians, 2**depth) + _L2_PENALTY
            )
            leaf_values[tree] = learning_rate * newton_step
            margins += leaf_values[tree, leaf_ids]
        return cls(features, thresholds, leaf_values)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample."""
        margins = np.zeros(len(samples))
        for features, thresholds, leaf_values in zip(
            self.features, self.splits, self.leaves, strict=True
        ):
            margins += leaf_values[
                (samples[:, features] > thresholds) @ (1 << np.arange(len(thresholds)))
            ]
        return margins


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the gain of splitting after each bin of one feature, summed over all leaves."""
    cum_residuals, cum_hessians = (
        np.bincount(histogram_indices, weights, num_leaves * _NUM_BINS)
        .reshape(num_leaves, _NUM_BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _L2_PENALTY
    )
    return (cum_residuals**2 / (cum_hessians + _L2_PENALTY) + right_gain).sum(axis=0)
