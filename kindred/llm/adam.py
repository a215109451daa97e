"""Gradient steps for the small models that are trained with NumPy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Updates a dictionary of arrays in place from gradients of the same names."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], progress: float) -> None:
        """``progress`` runs from 0 to 1 and lowers the rate to a tenth."""
        self.steps += 1
        size = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        for k, g in gradients.items():
            g = g * min(1.0, 1.0 / (size + 1e-9))
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
            self.weights[k] -= (self.rate * (1 - 0.9 * progress) * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
