"""Gradient descent utilities for small models trained in NumPy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters = parameters
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def sum_rows_by(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add the gradients of the rows looked up at ``indices`` into a ``size``-row embedding table gradient."""
    indices = indices.ravel()
    columns = np.ascontiguousarray(rows.reshape(len(indices), -1).T, np.float64)
    return np.array(
        [np.bincount(indices, column, size) for column in columns], rows.dtype
    ).T
