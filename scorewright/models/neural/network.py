"""NumPy implementations of a dense network and the Adam optimiser, run inside a training task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

LEAKY_RELU_SLOPE = 0.2


class Network:
    """A fully connected network with leaky ReLU between layers. All weights are stored in one flat vector."""

    def __init__(self, widths: Sequence[int]) -> None:
        self.shapes = list(pairwise(widths))
        self.size = sum((fan_in + 1) * fan_out for fan_in, fan_out in self.shapes)

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return uniform random weights scaled by ``1 / sqrt(fan_in)``, with zero biases."""
        weights = np.zeros(self.size, np.float32)
        for matrix, _ in self._layers(weights):
            matrix[:] = rng.uniform(-1, 1, matrix.shape) / np.sqrt(len(matrix))
        return weights

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        """Return the inputs followed by each layer's activations. The last layer is linear."""
        activations = [inputs]
        for matrix, bias in self._layers(weights):
            linear = activations[-1] @ matrix + bias
            activations.append(
                linear
                if len(activations) == len(self.shapes)
                else np.maximum(linear, LEAKY_RELU_SLOPE * linear)
            )
        return activations

    def backward(
        self, weights: np.ndarray, activations: list[np.ndarray], delta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``delta``, the loss gradient at the outputs, and return the weight and input gradients."""
        gradient = np.empty_like(weights)
        layers = list(
            zip(
                self._layers(weights), self._layers(gradient), activations, strict=False
            )
        )
        for (matrix, _), (matrix_gradient, bias_gradient), inputs in reversed(layers):
            matrix_gradient[:], bias_gradient[:] = inputs.T @ delta, delta.sum(axis=0)
            delta = delta @ matrix.T
            if inputs is not activations[0]:
                delta = np.where(inputs > 0, delta, LEAKY_RELU_SLOPE * delta)
        return gradient, delta

    def _layers(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offset = 0
        for fan_in, fan_out in self.shapes:
            layer = weights[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            offset += layer.size
            yield layer[:-1], layer[-1]


def adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
    momentum: float,
) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the weights and the gradient's first two moments."""
    weights, first_moment, second_moment = state
    for moment, value, beta in (
        (first_moment, gradient, momentum),
        (second_moment, gradient * gradient, 0.999),
    ):
        moment += (value - moment) * ((1 - beta) / (1 - beta**step))
    weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
