"""Vectorised forward and backward passes of a perceptron (sigmoid hidden layers, softmax output), run inside a task.

The weights are stored in one flat vector, with the same layout as MLlib's perceptron.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scorewright.functions.probability import MIN_PROBABILITY

Batches = Iterator[pa.RecordBatch]

# As in MLlib, the loss is averaged over blocks of this many rows. A block's activations fit in the CPU cache.
BLOCK_ROWS = 128

_MAX_LOSS = -np.log(MIN_PROBABILITY)


def chances(
    widths: Sequence[int], weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the class probabilities for each row of ``inputs``.

    The last block is zero-padded, because a matrix product of another shape could round the same row differently.
    """
    layers = _layers(widths, weights)
    buffers = _allocate_buffers(widths)
    block_starts = range(BLOCK_ROWS, len(inputs), BLOCK_ROWS)
    padded = np.pad(inputs, [(0, -len(inputs) % BLOCK_ROWS), (0, 0)])
    return np.exp(
        np.vstack(
            [
                _forward(layers, block, buffers)[-1]
                for block in np.split(padded, block_starts)
            ]
        )
    )[: len(inputs)]


def stacks(batches: Batches) -> Batches:
    """Serialise a shard of ``[label, *inputs]`` arrays into blocks, so later passes avoid row-by-row conversion."""
    if arrays := [
        np.asarray(batch[0].flatten()).reshape(len(batch), -1)
        for batch in batches
        if len(batch)
    ]:
        rows = np.vstack(arrays)
        blocks = np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))
        yield pa.record_batch({"stack": [block.tobytes() for block in blocks]})


def summed_gradient(
    widths: Sequence[int], weights: np.ndarray, batches: Batches
) -> Batches:
    """Aggregate a task's blocks from :func:`stacks` into one vector: block count, summed mean losses and gradients.

    The vector ends with the row counts and then the summed losses, both by label and predicted class.
    """
    num_classes = widths[-1]
    result = np.zeros(2 + len(weights) + 2 * widths[-1] ** 2)
    (count_and_loss, gradient_sum, confusion), block_gradient = np.split(
        result, [2, 2 + len(weights)]
    ), np.empty_like(weights)
    layers = _layers(widths, weights)
    gradients = _layers(widths, block_gradient)
    activation_buffers = _allocate_buffers(widths)
    delta_buffers = _allocate_buffers(widths)
    counts, losses = confusion.reshape(2, -1)
    for block in (block for batch in batches for block in batch[0]):
        rows = np.frombuffer(block.as_py()).reshape(-1, 1 + widths[0])
        *activations, log_probs = _forward(layers, rows[:, 1:], activation_buffers)
        label_indices = (np.arange(len(rows)), rows[:, 0].astype(int))
        delta = np.exp(log_probs)
        count_and_loss += 1, -log_probs[label_indices].mean()
        confusion_indices = label_indices[1] * num_classes + delta.argmax(axis=1)
        np.add.at(counts, confusion_indices, 1.0)
        np.add.at(
            losses, confusion_indices, np.minimum(-log_probs[label_indices], _MAX_LOSS)
        )
        delta[label_indices] -= 1
        delta /= len(rows)
        for layer_index, inputs in reversed(list(enumerate(activations))):
            np.matmul(inputs.T, delta, out=gradients[layer_index][:-1])
            delta.sum(axis=0, out=gradients[layer_index][-1])
            if layer_index:
                delta = np.matmul(
                    delta,
                    layers[layer_index][:-1].T,
                    out=delta_buffers[layer_index - 1][: len(rows)],
                )
                delta *= inputs
                delta *= np.subtract(1, inputs, out=inputs)
        gradient_sum += block_gradient
    yield pa.record_batch({"vector": [result]})


def _allocate_buffers(widths: Sequence[int]) -> list[np.ndarray]:
    """Allocate one buffer per hidden layer, to be reused across blocks."""
    return [np.empty((BLOCK_ROWS, width)) for width in widths[1:-1]]


def _layers(widths: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split ``weights`` into one matrix view per layer, with the biases in the last row."""
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)]
    )
    return [
        part.reshape(-1, width)
        for part, width in zip(
            np.split(weights, end_offsets[:-1]), widths[1:], strict=True
        )
    ]


def _forward(
    layers: Sequence[np.ndarray], inputs: np.ndarray, buffers: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Run the forward pass and return the inputs, each hidden layer's activations, and the log probabilities."""
    activations = [inputs]
    for layer, buffer in zip(layers[:-1], buffers, strict=True):
        hidden = np.matmul(activations[-1], layer[:-1], out=buffer[: len(inputs)])
        with np.errstate(over="ignore"):
            np.exp(np.subtract(-layer[-1], hidden, out=hidden), out=hidden)
        hidden += 1
        activations.append(np.divide(1, hidden, out=hidden))
    logits = activations[-1] @ layers[-1][:-1] + layers[-1][-1]
    logits -= logits.max(axis=1, keepdims=True)
    return [*activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))]
