"""Thresholded edit distance checks on pairs of full texts, with working memory that scales only with the threshold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scorewright.llm.arrays import (
    to_code_points,
    counts_to_offsets,
    concat_ranges,
    find_equal_runs,
)

# Batch size limits that together bound the working memory.
_DIAGONALS_AT_ONCE = 1 << 16
_LONGEST_STRETCH = 128
_COLUMNS_AT_ONCE = 64
# Ukkonen's algorithm is quadratic in the edit count. For more edits, or for short texts, bit vectors are faster.
_DIAGONAL_EDITS, _SHORT_TEXT = 32, 1024
# Processing fewer diagonals than this per step, summed over all pairs, gives almost no speedup.
_MIN_DIAGONALS = 2048


def within_edit_distance(
    left: pa.Array, right: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Return whether the edit distance of each pair of texts is at most its limit.

    Long pairs with few edits are resolved first. The rest use a banded comparison, doubling the band width for
    unresolved pairs until it covers their full limit. Both stages are vectorised across pairs.
    """
    is_match = np.zeros(len(limits), bool)
    is_long = pc.utf8_length(left).to_numpy() > _SHORT_TEXT
    for batch in _batch_pairs(np.flatnonzero(is_long), 2 * _DIAGONAL_EDITS + 1):
        is_match[batch] = _check_diagonal_distance(
            left.take(batch),
            right.take(batch),
            np.minimum(limits[batch], _DIAGONAL_EDITS),
        )
    if len(
        remaining := np.flatnonzero(~is_match & (~is_long | (limits > _DIAGONAL_EDITS)))
    ):
        is_match[remaining] = _check_banded_batches(
            left.take(remaining), right.take(remaining), limits[remaining]
        )
    return is_match


def _batch_pairs(pair_indices: np.ndarray, diagonals_per_pair: int) -> list[np.ndarray]:
    """Split ``pair_indices`` into batches that fit in working memory, given ``diagonals_per_pair``."""
    return [
        pair_indices[batch]
        for batch in find_equal_runs(
            np.arange(len(pair_indices)) * diagonals_per_pair // _DIAGONALS_AT_ONCE
        )
    ]


def _check_banded_batches(
    left: pa.Array, right: pa.Array, limits: np.ndarray
) -> np.ndarray:
    texts = to_code_points(pa.concat_arrays([left, right]))
    lengths = texts.counts.reshape(2, -1)
    starts = counts_to_offsets(texts.counts)[:-1].reshape(2, -1)
    # Dictionary-encode the code points: dense ids usually fit in one byte, which speeds up comparisons.
    dense_ids = np.cumsum(np.bincount(texts.values, minlength=1) > 0)
    points = dense_ids.astype(np.min_scalar_type(dense_ids[-1]))[
        np.append(texts.values, np.uint32(0))
    ]
    is_match = np.zeros(len(limits), bool)
    length_diffs = np.abs(lengths[0] - lengths[1])
    band_width = 64
    unresolved = length_diffs <= limits
    while unresolved.any():
        band_width = max(band_width, _MIN_DIAGONALS // int(unresolved.sum()))
        band_limits = np.minimum(limits, band_width - 2)
        for batch in _batch_pairs(
            np.flatnonzero(unresolved & (length_diffs <= band_limits)), band_width
        ):
            is_match[batch] = _check_banded_distance(
                points, starts[:, batch], lengths[:, batch], band_limits[batch]
            )
        unresolved = unresolved & ~is_match & (band_limits < limits)
        band_width = 2 * band_width
    return is_match


def _check_banded_distance(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of slices of ``points`` is within its edit limit.

    The lengths in a pair must differ by at most its limit. Only diagonals that an alignment within the limit can
    cross are computed. The distance is read from the diagonal that ends in the last cell of the DP matrix. It never
    decreases along a diagonal, so a pair is pruned as soon as it exceeds its limit.
    """
    length_diffs = lengths[0] - lengths[1]
    band_width = 8 * ((int(limits.max()) + 1) // 8 + 1)
    band_offsets = (limits - length_diffs) // 2
    distances = np.abs(length_diffs)
    active = np.arange(len(limits))
    # The band starts above the DP matrix, where the distance decreases towards the first row.
    is_decreasing = np.arange(band_width - 1) < band_offsets[:, None]
    pos_deltas, neg_deltas = (
        np.packbits(flags, axis=1, bitorder="little")
        for flags in (~is_decreasing, is_decreasing)
    )
    columns = np.arange(_COLUMNS_AT_ONCE)[:, None]
    rows = np.arange(_COLUMNS_AT_ONCE + band_width - 1)
    while len(active):
        row_chars = points.take(
            (starts[0] - band_offsets)[active, None] + rows, mode="clip"
        )
        column_chars = points.take(starts[1, active] + columns, mode="clip")
        matches = np.equal(
            sliding_window_view(row_chars, band_width, axis=1).swapaxes(0, 1),
            column_chars[:, :, None],
            order="C",
        )
        diagonal_zeros, pos_deltas, neg_deltas = _advance_bands(
            np.packbits(matches, bitorder="little"), pos_deltas, neg_deltas
        )
        byte, bit = np.divmod((band_offsets + length_diffs)[active], 8)
        increased = diagonal_zeros[:, np.arange(len(active)), byte] >> bit & 1 == 0
        distances[active] += (increased & (columns < lengths[1, active])).sum(axis=0)
        columns = columns + _COLUMNS_AT_ONCE
        rows = rows + _COLUMNS_AT_ONCE
        still_active = (distances[active] <= limits[active]) & (
            columns[0] < lengths[1, active]
        )
        active = active[still_active]
        pos_deltas = pos_deltas[still_active]
        neg_deltas = neg_deltas[still_active]
    return distances <= limits


def _advance_bands(
    matches: np.ndarray, pos_deltas: np.ndarray, neg_deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance the bands one column right and one row down per column of ``matches`` (Myers, 1999; Hyyrö, 2003).

    Adjacent cells differ by at most one, so a band is stored as two bit vectors marking the rows with a vertical delta
    of +1 (``pos_deltas``, VP) and -1 (``neg_deltas``, VN). All bands are packed into one big integer, where the spare
    top bit of each band stops the carry. Returns the cells with a zero diagonal delta (D0) for each column, followed
    by the final VP and VN vectors.
    """
    shape, diagonal_zeros = pos_deltas.shape, []
    band_mask = _bits_to_int((b"\xff" * (shape[1] - 1) + b"\x7f") * shape[0])
    num_bytes, vp, vn = (
        pos_deltas.size,
        _bits_to_int(pos_deltas.tobytes()),
        _bits_to_int(neg_deltas.tobytes()),
    )
    for column in matches.view(f"V{num_bytes}").tolist():
        match_or_vn = _bits_to_int(column) | vn
        # The carry from the addition propagates a match down a run of +1 deltas.
        d0 = ((((match_or_vn & vp) + vp) ^ vp) | match_or_vn) & band_mask
        # Cells with a horizontal delta of +1 (HP), and cells directly above one with a zero diagonal delta.
        hp = vn | (band_mask ^ (d0 | vp))
        shifted_d0 = (d0 >> 1) & band_mask
        vp, vn = (vp & d0) | (band_mask ^ (shifted_d0 | hp)), shifted_d0 & hp
        diagonal_zeros.append(d0)
    packed = b"".join(
        [vector.to_bytes(num_bytes, "little") for vector in (*diagonal_zeros, vp, vn)]
    )
    vectors = np.frombuffer(packed, np.uint8).reshape(-1, *shape)
    return vectors[:-2], vectors[-2], vectors[-1]


def _bits_to_int(bits: bytes) -> int:
    return int.from_bytes(bits, "little")


def _check_diagonal_distance(
    left: pa.Array, right: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of texts is within its edit limit. Intended for small limits.

    For each edit count, every diagonal that can still finish within the limit is extended as far as the texts match
    (Ukkonen, 1985). The diagonals of all pairs are processed together.
    """
    texts = to_code_points(pa.concat_arrays([left, right]))
    lengths = texts.counts.reshape(2, -1)
    starts = counts_to_offsets(texts.counts)[:-1].reshape(2, -1)
    target_diagonals = lengths[1] - lengths[0]
    max_limit = int(limits.max(initial=0))
    main_diagonals = np.arange(len(limits)) * (2 * max_limit + 3) + max_limit + 1
    furthest_rows = np.full(len(limits) * (2 * max_limit + 3), -2)
    is_match = np.zeros(len(limits), bool)
    furthest_rows[main_diagonals] = -1
    for edits in range(max_limit + 1):
        lowest = np.maximum(-edits, target_diagonals - limits + edits)
        highest = np.minimum(edits, target_diagonals + limits - edits)
        widths = np.where(is_match, 0, np.maximum(highest - lowest + 1, 0))
        pair_indices = np.repeat(np.arange(len(limits)), widths)
        diagonals = concat_ranges(lowest, widths)
        cells = main_diagonals[pair_indices] + diagonals
        end_rows = np.minimum(
            lengths[0][pair_indices], lengths[1][pair_indices] - diagonals
        )
        rows = np.minimum(
            np.maximum(
                np.maximum(furthest_rows[cells], furthest_rows[cells + 1]) + 1,
                furthest_rows[cells - 1],
            ),
            end_rows,
        )
        in_bounds = (rows >= 0) & (rows + diagonals >= 0)
        max_lengths = np.where(in_bounds, end_rows - rows, 0)
        rows += _common_prefix_lengths(
            texts.values,
            starts[0][pair_indices] + rows,
            starts[1][pair_indices] + rows + diagonals,
            max_lengths,
        )
        furthest_rows[cells] = np.where(in_bounds, rows, -2)
        is_match[
            pair_indices[
                (diagonals == target_diagonals[pair_indices]) & (rows == end_rows)
            ]
        ] = True
    return is_match


def _common_prefix_lengths(
    points: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, up to ``max_lengths``, using a doubling window."""
    lengths, active, width = np.zeros_like(max_lengths), np.flatnonzero(max_lengths), 2
    active = active[points[left_starts[active]] == points[right_starts[active]]]
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left, right = (
            points.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        match_lengths = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[active] += match_lengths
        active, width = active[
            (match_lengths == width) & (lengths[active] < max_lengths[active])
        ], min(2 * width, _LONGEST_STRETCH)
    return np.minimum(lengths, max_lengths)
