"""Shared utilities for the small NumPy models."""

from collections.abc import Mapping

import numpy as np

ModelWeights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay and in-place updates."""

    _MEAN_MEMORY, _SQUARE_MEMORY, _FLOOR = 0.9, 0.99, 1e-8

    def __init__(self, weights: ModelWeights, decay: float = 0.0) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - self._MEAN_MEMORY) * (
                gradient - self._means[name]
            )
            self._squares[name] += (1 - self._SQUARE_MEMORY) * (
                gradient**2 - self._squares[name]
            )
            first_moment = self._means[name] / (1 - self._MEAN_MEMORY**self._steps)
            second_moment = self._squares[name] / (1 - self._SQUARE_MEMORY**self._steps)
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._FLOOR)
            )
