"""Activation functions and optimiser shared by the small NumPy networks."""

import numpy as np

Weights = dict[str, np.ndarray]

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99
_MAX_GRAD_NORM = 5.0


def isru(values: np.ndarray) -> np.ndarray:
    """Apply the inverse square root unit ``x / sqrt(1 + x**2)``, which resembles tanh at a fifth of the cost."""
    scale = np.square(values)
    scale += 1
    return np.divide(values, np.sqrt(scale, out=scale), out=scale)


def isru_derivative(activations: np.ndarray) -> np.ndarray:
    complement = np.maximum(1 - activations * activations, 0)
    return complement * np.sqrt(complement)


def gate_activation(values: np.ndarray) -> np.ndarray:
    """Apply ISRU rescaled to the range (0, 1)."""
    activations = isru(values)
    activations *= 0.5
    activations += 0.5
    return activations


def gate_derivative(activations: np.ndarray) -> np.ndarray:
    return 0.5 * isru_derivative(2 * activations - 1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) for weights stored in a dictionary of arrays."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Clip the gradients by their global norm and update the weights in place."""
        self._steps += 1
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - _ADAM_BETA2**self._steps) ** 0.5
            / (1 - _ADAM_BETA1**self._steps)
        )
        for name, gradient in gradients.items():
            gradient = gradient * (_MAX_GRAD_NORM / max(norm, _MAX_GRAD_NORM))
            self._means[name] += (1 - _ADAM_BETA1) * (gradient - self._means[name])
            self._squares[name] += (1 - _ADAM_BETA2) * (
                np.square(gradient) - self._squares[name]
            )
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-7)
            )
