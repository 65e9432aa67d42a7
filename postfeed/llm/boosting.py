"""Gradient-boosted trees on small integer features, with calibrated probabilities.

The trees are fitted on a bounded sample and stored as plain arrays, so a task can extract and score
candidates in a single pass. MLlib trees only score DataFrame rows, which would require shuffling
every text to join it back to its predictions.
"""

from typing import NamedTuple

import numpy as np

# Feature values are integers in [0, LEVELS).
LEVELS = 64

_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees.

    Node i routes a row to node 2i + 1, or to 2i + 2 if its feature exceeds the split threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], 1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - num_internal_nodes].sum(1)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
    margins, trees = np.zeros(len(samples)), []
    for _ in range(num_trees):
        probs = logistic(margins)
        gradients, hessians = labels - probs, probs * (1 - probs)
        nodes, splits = np.zeros(len(samples), np.intp), []
        for level in range(depth):
            features, thresholds = _find_best_splits(
                samples, nodes, 2**level, gradients, hessians
            )
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
            )
            splits.append((features, thresholds))
        grad_sum, hess_sum = (
            np.bincount(nodes, stat, 2**depth) for stat in (gradients, hessians)
        )
        leaves = learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += leaves[nodes]
        trees.append((*map(np.concatenate, zip(*splits)), leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_features = samples.shape[1]
    bins = (
        (nodes[:, None] * num_features + np.arange(num_features)) * LEVELS + samples
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(bins, stat.repeat(num_features), num_nodes * num_features * LEVELS)
        .reshape(num_nodes, num_features, LEVELS)
        .cumsum(2)
        for stat in (gradients, hessians)
    )
    children = (cum_grad, cum_hess), (
        cum_grad[..., -1:] - cum_grad,
        cum_hess[..., -1:] - cum_hess,
    )
    gains = sum(
        grad_sum**2 / (hess_sum + _L2_REGULARIZATION) for grad_sum, hess_sum in children
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(1), LEVELS)


def calibrate_trees(
    trees: BoostedTrees, samples: np.ndarray, labels: np.ndarray
) -> BoostedTrees:
    """Calibrate the log odds on held-out samples using Platt scaling (Platt, 1999)."""
    inputs = np.c_[trees.margins(samples), np.ones(len(samples))]
    prior = np.array([1.0, 0.0])
    # An upper bound on the Hessian prevents overshooting. The prior keeps the coefficients finite
    # on perfectly separable data.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coef = prior
    for _ in range(1000):
        coef = coef + inv_hessian @ (
            inputs.T @ (labels - logistic(inputs @ coef)) + prior - coef
        )
    return trees._replace(leaves=trees.leaves * coef[0] + coef[1] / len(trees.leaves))


def find_threshold_for_precision(
    precision: float, probs: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest probability threshold, at least 0.5, that meets the target precision."""
    for threshold in np.unique(np.r_[0.5, probs[probs > 0.5]]):
        selected_labels = labels[probs > threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)
