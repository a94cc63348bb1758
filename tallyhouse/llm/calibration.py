"""Calibrate classifier margins into probabilities with Platt scaling (Platt 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(20)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to boolean ``labels`` that were held out from the classifier's training data.

        Targets are smoothed away from 0 and 1, so the parameters stay finite when the classes are
        separable or one is absent. With no labels, the result always predicts 0.5.
        """
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        predictor = margins if positives and negatives else np.zeros(len(margins))
        design = np.stack([predictor, np.ones(len(margins))], axis=1)

        def loss(params):
            logits = design @ params
            return (np.logaddexp(0, logits) - targets * logits).sum()

        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ params)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (targets - probs))
            candidates = (params + step_size * step for step_size in _STEP_SIZES)
            current_loss = loss(params)
            next_params = next(
                (trial for trial in candidates if loss(trial) < current_loss - 1e-9),
                None,
            )
            if next_params is None:
                break
            params = next_params
        return cls(*params.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
