"""Sparse multinomial logistic regression and probability calibration.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013) for
follow-the-regularized-leader (FTRL), and Guo et al., "On Calibration of Modern Neural Networks"
(ICML 2017) for temperature scaling.
"""

from __future__ import annotations

import numpy as np

# The per-coordinate learning rate is
# LEARNING_RATE / (LEARNING_RATE_SMOOTHING + sqrt(sum of squared gradients)).
LEARNING_RATE = 0.5
LEARNING_RATE_SMOOTHING = 0.05

TEMPERATURES = np.geomspace(0.05, 20, 241)


class FtrlLearner:
    """An online FTRL-Proximal learner. The L1 penalty keeps weakly supported weights at zero."""

    def __init__(self, num_features: int, num_classes: int, l1: float, l2: float):
        self.l1, self.l2 = l1, l2
        self.gradient_sums = np.zeros((num_features, num_classes), np.float32)
        self.gradient_squares = np.zeros((num_features, num_classes), np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        sums = self.gradient_sums[features]
        denominator = (
            LEARNING_RATE_SMOOTHING + np.sqrt(self.gradient_squares[features])
        ) / LEARNING_RATE + self.l2
        return (np.clip(sums, -self.l1, self.l1) - sums) / denominator

    def used_features(self) -> np.ndarray:
        """Return the indices of features with at least one nonzero weight."""
        return np.flatnonzero((np.abs(self.gradient_sums) > self.l1).any(axis=1))

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradients = np.outer(values, errors)
        old_squares = self.gradient_squares[features]
        self.gradient_squares[features] = new_squares = old_squares + gradients**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / LEARNING_RATE
        self.gradient_sums[features] += gradients - sigma * weights


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes held-out likelihood, or 1 if there are no examples.

    Label smoothing, equivalent to one uniform pseudo-example, prevents overconfidence when every
    held-out prediction is correct.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    num_classes = logits.shape[1]
    targets = (1 - smoothing) * np.eye(num_classes)[labels] + smoothing / num_classes
    return float(
        max(TEMPERATURES, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )
