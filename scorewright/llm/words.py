"""Tokenize texts into sequences of 64-bit word hashes and compute n-gram hashes over them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorewright.llm.arrays import RaggedArray, to_ragged_bytes, counts_to_offsets

# The hash of the empty string, which is never a word.
EMPTY_WORD_HASH = xxhash.xxh3_64_intdigest(b"")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Byte translation table for search terms: maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def hash_strings(string_lists: pa.ListArray) -> RaggedArray:
    """Hash every non-empty string in each list. Each distinct string is hashed only once."""
    encoded = string_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    hashes = RaggedArray(
        distinct_hashes[encoded.indices.to_numpy()],
        pc.list_value_length(string_lists).to_numpy(),
    )
    return hashes.where(hashes.values != EMPTY_WORD_HASH)


def hash_whitespace_words(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each word, lowercasing A-Z and keeping punctuation."""
    return hash_strings(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_search_terms(texts: pa.Array) -> RaggedArray:
    """Hash each run of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z. Null text yields no terms."""
    data = to_ragged_bytes(texts)
    return hash_whitespace_words(
        RaggedArray(_TERM_BYTE_TABLE[data.values], data.counts)
        .to_binary()
        .view(pa.string())
    )


def hash_alphanumeric_words(texts: pa.Array) -> RaggedArray:
    """Hash each lowercased run of Unicode letters and digits."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words_by_token = hash_strings(
        pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    )
    words = words_by_token.take(encoded.indices.to_numpy())
    offsets = counts_to_offsets(words.counts)[
        counts_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    return RaggedArray(words.values, np.diff(offsets))


def hash_ngrams(words: RaggedArray, pattern: Sequence[int]) -> RaggedArray:
    """Hash the words at the ascending offsets in ``pattern``, for every window that fits within a text.

    ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives bigrams that skip one word.
    """
    span = pattern[-1]
    n_windows = max(len(words.values) - span, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in pattern:
        hashes *= _GOLDEN_RATIO_64
        hashes += words.values[offset : offset + n_windows]
    row_ids = words.owners()
    return RaggedArray(
        mix_hashes(hashes[row_ids[:n_windows] == row_ids[span:]]),
        np.maximum(words.counts - span, 0),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingles. Shorter texts yield one, or none if wordless."""
    words = hash_whitespace_words(texts)
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.values, np.repeat(counts_to_offsets(words.counts)[1:], pad_counts), 0
    )
    shingles = hash_ngrams(RaggedArray(padded, words.counts + pad_counts), range(width))
    return RaggedArray(shingles.values.view(np.int64), shingles.counts).distinct()


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all 64 input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)
