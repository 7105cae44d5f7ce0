"""Shared utilities for the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer. Tracks each gradient's first and second moments and updates the parameters in place."""

    MEAN_DECAY = 0.9
    SQUARE_DECAY = 0.99

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to each parameter, with a step size of roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for parameter, mean, mean_square, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            mean += (1 - self.MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - self.SQUARE_DECAY) * (gradient**2 - mean_square)
            parameter -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
