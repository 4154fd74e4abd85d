"""Gradient-boosted trees for binary classification on small integer features, with probability calibration.

The trees are stored as plain arrays, so a task can score a text's candidates locally while processing its row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature values must be in range(LEVELS).
LEVELS = 64

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with node 1 as root. Values above a node's threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        eta: float = 0.3,
    ) -> BoostedTrees:
        """Fit trees sequentially with learning rate ``eta``, each taking one Newton step on the logistic loss."""
        model = cls(
            *(
                np.zeros((trees, 2**depth), dtype)
                for dtype in (np.intp, np.uint8, np.float64)
            )
        )
        rows, margin = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, leaves in zip(
            model.feature, model.threshold, model.leaves
        ):
            probability = sigmoid(margin)
            gradient, hessian = y - probability, probability * (1 - probability)
            node = np.ones(len(x), np.intp)
            for width in 2 ** np.arange(depth):
                level = slice(width, 2 * width)
                feature[level], threshold[level] = _find_best_splits(
                    x, node - width, width, gradient, hessian
                )
                node = 2 * node + (x[rows, feature[node]] > threshold[node])
            grad_sum, hess_sum = (
                np.bincount(node - 2**depth, values, 2**depth)
                for values in (gradient, hessian)
            )
            leaves[:] = eta * grad_sum / (hess_sum + _LEAF_PENALTY)
            margin += leaves[node - 2**depth]
        return model

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        node = np.ones((len(x), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(x, self.feature[tree, node], 1)
                > self.threshold[tree, node]
            )
        return self.leaves[tree, node - n_leaves].sum(axis=1)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def fit_platt_scaling(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    design = np.column_stack([margin, np.ones(len(margin))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probability = sigmoid(design @ coefficients)
        hessian = design.T * (probability * (1 - probability)) @ design + 1e-6 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, design.T @ (target - probability))
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probability: np.ndarray, y: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision`` on held-out rows, or infinity if none does."""
    for threshold in np.r_[0.5, np.unique(probability[probability > 0.5])]:
        selected_labels = y[probability >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _find_best_splits(
    x: np.ndarray,
    node: np.ndarray,
    nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and threshold for each node of a tree level, using a single histogram."""
    features = x.shape[1]
    bins = ((node[:, None] * features + np.arange(features)) * LEVELS + x).ravel()
    left_grad, left_hess = (
        np.bincount(bins, np.repeat(values, features), nodes * features * LEVELS)
        .reshape(nodes, features, -1)
        .cumsum(2)
        for values in (gradient, hessian)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_grad**2 / (left_hess + _LEAF_PENALTY) + right_grad**2 / (
        right_hess + _LEAF_PENALTY
    )
    return np.divmod(gain.reshape(nodes, -1).argmax(axis=1), LEVELS)
