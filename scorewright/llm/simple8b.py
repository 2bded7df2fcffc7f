"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised across blocks.

The top four bits of a 64-bit word select how many equal-width slots the other 60 bits hold. A slot stores ``id + 1``,
or 0 as an escape marker for an id too large for a narrow slot. Escaped ids are stored after the block's last slot as
``id - threshold``, so one rare id does not widen its neighbours. Words never span blocks, so each block can be decoded
independently.
"""

from __future__ import annotations

import numpy as np

from scorewright.llm.arrays import RaggedArray, counts_to_offsets

# Slots per word and bits per slot for each of the 16 selectors.
SELECTOR_SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Ids at or above this value are escaped, so vocabularies up to twice this size fit at least four slots per word.
ESCAPE_THRESHOLD = 2**15 - 1

_PAYLOAD_BITS = 60


def encode(
    blocks: RaggedArray, escape_threshold: int = ESCAPE_THRESHOLD
) -> RaggedArray:
    """Encode each block of unsigned 32-bit ids as 64-bit words."""
    is_escape = blocks.values >= escape_threshold
    escaped = blocks.where(is_escape)
    is_slot = _head_mask(blocks.counts, escaped.counts)
    values = np.empty(len(is_slot), np.uint32)
    values[is_slot] = np.where(is_escape, 0, blocks.values + 1)
    values[~is_slot] = escaped.values - escape_threshold
    return _pack_blocks(RaggedArray(values, blocks.counts + escaped.counts))


def decode(
    words: RaggedArray, sizes: np.ndarray, escape_threshold: int = ESCAPE_THRESHOLD
) -> np.ndarray:
    """Decode blocks of words into a flat array of ids. ``sizes`` gives the number of ids in each block."""
    selectors = (words.values >> _PAYLOAD_BITS).astype(np.intp)
    starts = counts_to_offsets(SELECTOR_SLOTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for word_idx, n_slots, bits in _group_by_selector(selectors):
        packed = words.values[word_idx]
        offsets = starts[word_idx]
        for slot in range(n_slots):
            values[offsets + slot] = (packed >> (slot * bits)) & ((1 << bits) - 1)
    is_slot = _head_mask(
        sizes, np.diff(starts[counts_to_offsets(words.counts)]) - sizes
    )
    slot_values = values[is_slot]
    ids = slot_values - 1
    ids[slot_values == 0] = values[~is_slot] + escape_threshold
    return ids


def _pack_blocks(blocks: RaggedArray) -> RaggedArray:
    """Greedily pack values into words, advancing all blocks by one word per iteration."""
    densest = _densest_selectors(blocks.values)
    selector_by_remaining = np.searchsorted(
        -SELECTOR_SLOTS, -np.arange(SELECTOR_SLOTS[0] + 1)
    )
    block_offsets = counts_to_offsets(blocks.counts)
    selector_by_position = np.full(len(blocks.values), -1, np.int8)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        selector_by_position[positions] = selected = np.maximum(
            densest[positions],
            selector_by_remaining[np.minimum(ends - positions, SELECTOR_SLOTS[0])],
        )
        positions = positions + SELECTOR_SLOTS[selected]
    starts = np.flatnonzero(selector_by_position >= 0)
    words = selector_by_position[starts].astype(np.uint64) << _PAYLOAD_BITS
    for selected, n_slots, bits in _group_by_selector(selector_by_position[starts]):
        offsets = starts[selected]
        words[selected] |= sum(
            blocks.values[offsets + slot].astype(np.uint64) << (slot * bits)
            for slot in range(n_slots)
        )
    return RaggedArray(words, np.diff(np.searchsorted(starts, block_offsets)))


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that can hold the values starting there."""
    densest = np.full(len(values), len(SELECTOR_SLOTS) - 1, np.int8)
    window_max, window_size = values, 1
    for n_slots, bits in zip(
        SELECTOR_SLOTS[-2::-1].tolist(), SELECTOR_BITS[-2::-1].tolist(), strict=True
    ):
        step, window_size = n_slots - window_size, n_slots
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max < 1 << bits
        if not fits.any():
            break
        densest[: len(fits)] -= fits
    return densest


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and slot width for each selector in use, skipping zero-width selectors."""
    in_use = np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BITS)) * SELECTOR_BITS
    )
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SELECTOR_SLOTS[selector]),
            int(SELECTOR_BITS[selector]),
        )
        for selector in in_use
    ]


def _head_mask(head_counts: np.ndarray, tail_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the first ``head_counts`` values in each block of ``head_counts + tail_counts`` values."""
    return np.repeat(
        np.tile([True, False], len(head_counts)),
        np.column_stack([head_counts, tail_counts]).ravel(),
    )
