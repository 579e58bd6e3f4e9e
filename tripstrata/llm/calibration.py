"""Convert raw scores to probabilities with Platt scaling (Platt, Advances in Large Margin Classifiers 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model over one or more scores."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return sigmoid(scores @ self.slopes + self.intercept)

    def reweighted(
        self, negative_weight: float, positive_weight: float
    ) -> "Calibration":
        """Return a prior-corrected model, given how many examples each negative and positive sample represents."""
        return Calibration(
            self.slopes,
            self.intercept + float(np.log(positive_weight / negative_weight)),
        )

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on one row of scores per example. Label smoothing keeps the weights finite on separable data."""
        if not len(labels):
            return cls(np.zeros(scores.shape[1]), 0.0)
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        mean = scores.mean(axis=0)
        std = np.maximum(scores.std(axis=0), 1e-6)
        features = np.column_stack(((scores - mean) / std, np.ones(len(labels))))

        def loss(weights: np.ndarray) -> float:
            logits = features @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + _RIDGE_PENALTY * weights @ weights / 2
            )

        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            hessian = features.T * (
                probs * (1 - probs)
            ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, features.T @ (probs - targets) + _RIDGE_PENALTY * weights
            )
            weights = min(
                (weights - step / 4**num_backtracks for num_backtracks in range(3)),
                key=loss,
            )
        slopes = weights[:-1] / std
        return cls(slopes, float(weights[-1] - mean @ slopes))
