"""Shared training utilities for the small models in this package."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer for a single parameter array (Kingma and Ba, ICLR 2015)."""

    def __init__(self, start: np.ndarray):
        self.value = start.astype(np.float32)
        self._mean, self._square = np.zeros_like(self.value), np.zeros_like(self.value)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr: float, lasso: float = 0.0) -> None:
        """Apply one Adam update, then soft-threshold for the L1 penalty ``lasso``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        step_sizes = lr / (
            np.sqrt(self._square / (1 - 0.999**self._steps)) + lasso + 1e-8
        )
        updated = self.value - step_sizes * self._mean / (1 - 0.9**self._steps)
        self.value = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * lasso, 0
        )
