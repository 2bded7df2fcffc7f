"""Binary quantisation with one bit per rotated coordinate (Gao and Long, 2024) and guaranteed inner product bounds.

After a random rotation, a vector decomposes as ``alignment * code + residual``, where the code is its normalised sign
vector and the residual is orthogonal to the code. The inner product of a query with the code takes a few popcounts.
Its inner product with the residual is unknown, but Cauchy-Schwarz bounds it by the residual norm times the norm of the
query component orthogonal to the code.

A single code leaves a residual of about 0.6 times the vector norm, which prunes few candidates unless the vectors are
clustered. The residual can therefore be rotated and quantised again, and each such layer narrows the interval by the
same factor. The bounds are valid after any number of layers, so a vector pruned early needs no further popcounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_QUERY_BITS = 6
_MAX_QUERY_LEVEL = (1 << _QUERY_BITS) - 1
# Intervals are widened by this fraction of the query norm, which covers all floating-point rounding error.
_BOUND_TOLERANCE = 1e-6


class CodeLayer(NamedTuple):
    """One quantisation layer for a batch of vectors: sign bits (a row per 64-bit word), alignments and residual norms."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    def take(self, indices: np.ndarray) -> CodeLayer:
        """Select the codes of the vectors at ``indices``."""
        return CodeLayer(*(array.take(indices, axis=-1) for array in self))


class BitCodes(NamedTuple):
    """Per-vector codes: each layer's sign bits (in 64-bit words) and alignment, plus the final residual norm."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    def layers(self) -> list[CodeLayer]:
        """Return the layers in order. Each residual is the orthogonal sum of the next layer's scaled code and residual."""
        layers, residual_norms = [], self.residuals
        for layer_idx in reversed(range(self.alignments.shape[1])):
            layers.insert(
                0,
                CodeLayer(
                    self.words[:, layer_idx].T.copy(),
                    self.alignments[:, layer_idx].copy(),
                    residual_norms,
                ),
            )
            residual_norms = np.hypot(residual_norms, self.alignments[:, layer_idx])
        return layers


class ScoreIntervals(NamedTuple):
    """Bounds on query-vector inner products. ``rounding`` is the part of ``radii`` that more layers cannot reduce."""

    centres: np.ndarray
    radii: np.ndarray
    rounding: np.ndarray

    def take(self, indices: np.ndarray) -> ScoreIntervals:
        """Select the intervals of the vectors at ``indices``."""
        return ScoreIntervals(*(array.take(indices) for array in self))


class QuantisedQuery(NamedTuple):
    """A query quantised per layer to odd multiples of a step size, making it a weighted sum of a few sign vectors.

    ``planes`` holds these bit planes. ``errors`` bounds each layer's error in an inner product with a unit vector.
    """

    length: float
    planes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def intervals(self, codes: BitCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of an interval containing each encoded vector's inner product with the query."""
        return self.narrow(None, 0, codes.layers())[:2]

    def narrow(
        self,
        previous: ScoreIntervals | None,
        start_layer: int,
        layers: Sequence[CodeLayer],
    ) -> ScoreIntervals:
        """Refine the ``previous`` intervals, computed from the first ``start_layer`` layers, with the next ``layers``."""
        padded_dim = _WORD_BITS * self.planes.shape[-1]
        centres, _, rounding_error = previous or (0.0, None, 0.0)
        for layer_idx, layer in enumerate(layers, start=start_layer):
            hamming_distances = np.zeros(layer.words.shape, np.uint16)
            for plane in self.planes[layer_idx, ::-1]:
                hamming_distances += hamming_distances + np.bitwise_count(
                    layer.words ^ plane[:, None]
                )
            quantised_dot = _MAX_QUERY_LEVEL * padded_dim - 2 * hamming_distances.sum(
                axis=0, dtype=np.int32
            )
            projection = quantised_dot * (self.steps[layer_idx] / np.sqrt(padded_dim))
            error = self.errors[layer_idx]
            centres = centres + layer.alignments * projection
            rounding_error = rounding_error + layer.alignments * error
        orthogonal_norm = np.sqrt(
            self.length**2 - np.maximum(np.abs(projection) - error, 0) ** 2
        )
        return ScoreIntervals(
            centres, rounding_error + layer.residuals * orthogonal_norm, rounding_error
        )


@dataclass(frozen=True)
class Quantiser:
    """A data-independent quantiser with one rotation per layer, padding the dimension to a multiple of 64."""

    rotations: tuple[np.ndarray, ...]

    @classmethod
    def draw(cls, dim: int, num_layers: int, seed: int) -> Quantiser:
        """Create a quantiser with random rotations for ``dim``-dimensional vectors."""
        padded_dim = _WORD_BITS * -(-dim // _WORD_BITS)
        rng = np.random.default_rng(seed)
        shapes = [(padded_dim, dim), *[(padded_dim, padded_dim)] * (num_layers - 1)]
        return cls(
            tuple(np.linalg.qr(rng.standard_normal(shape))[0].T for shape in shapes)
        )

    @property
    def width(self) -> int:
        """The input vector dimension."""
        return len(self.rotations[0])

    def encode(self, vectors: np.ndarray) -> BitCodes:
        """Encode each row of ``vectors`` as bit codes."""
        residuals, words, alignments = vectors, [], []
        for rotation in self.rotations:
            rotated = residuals @ rotation
            scales = np.abs(rotated).mean(axis=1, keepdims=True)
            residuals = rotated - np.where(rotated >= 0, scales, -scales)
            words.append(_pack_bits(rotated >= 0))
            alignments.append(scales * np.sqrt(rotation.shape[1]))
        return BitCodes(
            np.stack(words, axis=1),
            np.hstack(alignments),
            np.linalg.norm(residuals, axis=1),
        )

    def probe(self, query: np.ndarray) -> QuantisedQuery:
        """Rotate and quantise a query once, for reuse against any number of codes."""
        rotated = np.array([*accumulate(self.rotations, np.matmul, initial=query)][1:])
        norm = np.linalg.norm(query)
        steps = np.abs(rotated).max(axis=1, keepdims=True) / _MAX_QUERY_LEVEL
        levels = np.rint(
            (rotated / (steps if norm else 1) + _MAX_QUERY_LEVEL) / 2
        ).astype(np.int64)
        errors = (
            np.linalg.norm(rotated - steps * (2 * levels - _MAX_QUERY_LEVEL), axis=1)
            + _BOUND_TOLERANCE * norm
        )
        return QuantisedQuery(
            norm,
            _pack_bits((levels[:, None] >> np.arange(_QUERY_BITS)[:, None]) & 1),
            steps[:, 0],
            errors,
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)
