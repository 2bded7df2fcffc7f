"""Shifted Hilbert curves over random projections of vectors (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_MAX_AXIS_BITS = 20
# With this slope, the logistic function approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class Curves:
    """Hilbert curves over normalised vectors, each with its own projection axes, standardisation and random shift.

    Neighbours separated by a cell boundary on one curve are therefore likely to stay close on another.
    """

    axes: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> Curves:
        """Draw ``num_axes`` orthogonal axes per curve and fit their scaling on a sample of non-zero vectors."""
        rng = np.random.default_rng(seed)
        axes = np.linalg.qr(
            rng.standard_normal((num_curves, sample.shape[1], num_axes))
        )[0].transpose(2, 0, 1)
        projected = axes @ _normalise_vectors(sample).T
        stddevs = np.maximum(projected.std(axis=2, keepdims=True), 1e-9)
        return cls(
            axes,
            projected.mean(axis=2, keepdims=True),
            stddevs,
            rng.random(stddevs.shape),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on each curve."""
        bits_per_axis = min(_KEY_BITS // len(self.axes), _MAX_AXIS_BITS)
        z_scores = (
            self.axes @ _normalise_vectors(vectors).T - self.centres
        ) / self.spreads
        shifted = ((1 + np.tanh(z_scores * _NORMAL_SLOPE / 2)) / 2 + self.shifts) / 2
        return hilbert_keys(
            (shifted * (1 << bits_per_axis)).astype(np.int64), bits_per_axis
        ).T


def hilbert_keys(coords: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004). Axis 0 of ``coords`` indexes the grid dimensions."""
    coords = coords.copy()
    for bit in range(bits_per_axis - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis_coords in coords:
            invert_mask = -((axis_coords >> bit) & 1) & low_bits_mask
            swap_mask = (coords[0] ^ axis_coords) & (low_bits_mask ^ invert_mask)
            coords[0] ^= invert_mask | swap_mask
            axis_coords ^= swap_mask
    coords = np.bitwise_xor.accumulate(coords, axis=0)
    keys, parity = np.zeros_like(coords[0]), 0
    for bit in range(bits_per_axis - 1, -1, -1):
        for axis_coords in coords:
            keys = (keys << 1) | (((axis_coords >> bit) & 1) ^ parity)
        parity = keys & 1
    return keys


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
