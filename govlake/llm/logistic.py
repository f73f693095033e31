"""Ridge logistic regression on bounded-size samples, used for small classifiers and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_ITERATIONS = 25
_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, ridge: float
    ) -> LogisticModel:
        """Fit the model using Newton's method with step halving. Targets may be soft labels in [0, 1]."""
        means = features.mean(axis=0, dtype=np.float64)
        design = np.column_stack([features - means, np.ones(len(features))])
        penalty = np.append(np.full(len(means), ridge), 1e-6)

        def compute_loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalty @ coefs**2 / 2

        coefs = np.zeros(len(penalty))
        for _ in range(_MAX_NEWTON_ITERATIONS):
            probabilities = sigmoid(design @ coefs)
            weighted = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            gradient = design.T @ (probabilities - targets) + penalty * coefs
            step = np.linalg.solve(weighted.T @ weighted + np.diag(penalty), gradient)
            prev_loss = compute_loss(coefs)
            while (new_loss := compute_loss(coefs - step)) > prev_loss:
                step /= 2
            coefs -= step
            if prev_loss - new_loss <= _TOLERANCE * prev_loss:
                break
        return cls(coefs[:-1], float(coefs[-1] - means @ coefs[:-1]))

    @classmethod
    def calibrate(cls, scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Fit Platt scaling on held-out scores (one per column). Label smoothing limits small-sample overfitting."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        return cls.fit(
            scores,
            np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
            ridge=0.1,
        )
