"""Exact sparse integer matrix multiplication using dense float64 tiles, and per-row top-k selection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scorewright.llm.arrays import RaggedArray, counts_to_offsets, concat_ranges

# float64 represents every integer below 2 ** EXACT_BITS exactly.
EXACT_BITS = 53


@dataclass(frozen=True)
class Postings:
    """Postings for the texts in ``ids``: one ``(term, row, value)`` entry per distinct term of a text, sorted by term."""

    ids: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, terms: RaggedArray, values: np.ndarray) -> Postings:
        """Build postings from each text's terms and one non-negative value per term."""
        order = np.argsort(terms.values)
        return cls(ids, terms.values[order], terms.owners()[order], values[order])

    def tile(self, vocabulary: np.ndarray, dtype: type) -> np.ndarray:
        """Return a dense matrix of values with one row per term in ``vocabulary`` and one column per text."""
        starts, ends = (
            np.searchsorted(self.terms, vocabulary, side) for side in ("left", "right")
        )
        posting_idx = RaggedArray(concat_ranges(starts, ends - starts), ends - starts)
        tile = np.zeros((len(vocabulary), len(self.ids)), dtype)
        tile[posting_idx.owners(), self.rows[posting_idx.values]] = self.values[
            posting_idx.values
        ]
        return tile


def exact_inner_products(
    items: Postings, docs: Postings, tile_terms: int
) -> np.ndarray:
    """Compute the int64 inner product of every item with every document, using BLAS with no rounding error.

    Only terms that occur in the items are materialised, ``tile_terms`` at a time. Item values are split into digits
    small enough to keep a tile's partial sums below 2 ** 53 in any summation order; typical values need only one digit.
    """
    digit_bits = (
        EXACT_BITS - (tile_terms * int(docs.values.max(initial=0))).bit_length()
    )
    if digit_bits < 1:
        raise ValueError(f"tiles of {tile_terms} terms cannot be summed exactly")
    vocabulary = np.unique(items.terms)
    product = np.zeros((len(items.ids), len(docs.ids)), np.int64)
    for start in range(0, len(vocabulary), tile_terms):
        terms = vocabulary[start : start + tile_terms]
        item_tile = items.tile(terms, np.int64)
        doc_tile = docs.tile(terms, np.float64)
        for shift in range(0, int(item_tile.max()).bit_length(), digit_bits):
            digits = (item_tile >> shift) & ((1 << digit_bits) - 1)
            product += (digits.astype(np.float64).T @ doc_tile).astype(
                np.int64
            ) << shift
    return product


class TopKScores:
    """Running top-``k`` scores and their ids for each item. A score of 0 marks an empty slot."""

    def __init__(self, items: int, k: int) -> None:
        self.scores, self.ids = np.zeros((2, items, k), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in a score tile with one column per id. Ties, including those at the cutoff, go to the smaller id."""
        n_items, k = self.scores.shape
        thresholds = np.maximum(self.scores[:, -1], 1)
        if len(ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        all_rows = np.append(np.arange(n_items).repeat(k), rows)
        all_scores = np.append(self.scores, scores[rows, columns])
        all_ids = np.append(self.ids, ids[columns])
        top_idx = np.lexsort((all_ids, -all_scores, all_rows))[
            counts_to_offsets(np.bincount(all_rows))[:-1, None] + np.arange(k)
        ]
        self.scores, self.ids = all_scores[top_idx], all_ids[top_idx]
