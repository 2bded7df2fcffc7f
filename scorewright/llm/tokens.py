"""Tokenize text with a ``tokenizers`` library file, packing token ids as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorewright.llm.arrays import (
    Batches,
    RaggedArray,
    binary_array,
    to_ragged_bytes,
    counts_to_offsets,
    release_memory,
    slice_by_bytes,
    use_small_batches,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_SLICE_BYTES = 2 << 20
# Once a worker's cache exceeds this size, it evicts all but the most frequently used short pieces.
_MAX_CACHE_BYTES = 5 << 20
_MAX_CACHED_PIECES = 200_000
_SHORT_PIECE_BYTES = 24
# Bytes of text passed to the tokenizer per call.
_CALL_BYTES = 1024
_CLOSING_PUNCTUATION = b".,!?;:"


class SharedTokenizer:
    """A tokenizer and its end-of-text id. The file is read once and broadcast, so executors need no access to it."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        use_small_batches(spark)
        self.shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        )
        self.end = np.array(end_id, ID_TYPE).tobytes()

    def encode(self, batches: Batches) -> Batches:
        """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)`` inside a task. Null text is treated as empty.

        ``ids`` holds the token ids of the full text, with no special tokens added, followed by the end-of-text id.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state = self.shared.value
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            if "encoder" not in state:
                state["encoder"] = CachingEncoder(state["definition"])
            ids = pc.binary_join_element_wise(
                state["encoder"].encode(chunk["text"].fill_null("")), self.end, b""
            )
            release_memory()
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but caches the encoding of repeated words.

    Byte-level BPE never merges across certain character boundaries, so texts can be split there and the pieces
    encoded independently. Other tokenizer types receive the texts unsplit.
    """

    def __init__(
        self, definition: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _get_token_byte_lengths(json.loads(definition))
        self.known_bytes = max_cache_bytes
        self.pieces = self.ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self.token_bytes is None:
            encodings = (
                self.tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
                pa.binary(),
            )
        data = to_ragged_bytes(texts)
        text_offsets = counts_to_offsets(data.counts)
        is_split = _find_safe_split_points(data.values)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        ids = to_ragged_bytes(self._recall(binary_array(data.values, split_points)))
        return binary_array(
            ids.values,
            counts_to_offsets(ids.counts)[np.searchsorted(split_points, text_offsets)],
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        if self.pieces.nbytes > self.known_bytes:
            short_indices = np.flatnonzero(
                pc.binary_length(self.pieces).to_numpy() <= _SHORT_PIECE_BYTES
            )
            retained = short_indices[
                np.argsort(-self.uses[short_indices])[:_MAX_CACHED_PIECES]
            ]
            self.pieces, self.ids, self.uses = (
                self.pieces.take(retained),
                self.ids.take(retained),
                self.uses[retained],
            )
        # Dictionary encoding orders values by first occurrence, so cached pieces keep their indices.
        encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        n_cached = len(self.pieces)
        self.pieces, indices = encoded.dictionary, encoded.indices[n_cached:]
        self.ids = pa.concat_arrays([self.ids, self._ask(self.pieces[n_cached:])])
        self.uses = np.pad(self.uses, (0, len(self.pieces) - n_cached)) + np.bincount(
            indices, minlength=len(self.pieces)
        )
        return self.ids.take(indices)

    def _ask(self, pieces: pa.Array) -> pa.Array:
        """Encode many pieces per tokenizer call, then recover the piece boundaries from the token byte lengths."""
        words = pieces.cast(pa.string()).to_numpy(False)
        batches = (
            [words[rows].tolist()] for rows in slice_by_bytes(pieces, _CALL_BYTES)
        )
        id_lists = (
            self.tokenizer.encode_batch_fast(batch, True, add_special_tokens=False)[
                0
            ].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        offsets = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]),
            counts_to_offsets(to_ragged_bytes(pieces).counts),
        )
        return RaggedArray(ids, np.diff(offsets)).to_binary()


def _get_token_byte_lengths(definition: dict[str, Any]) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless this is plain byte-level BPE with splittable input."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    added_bytes = {
        token["id"]: np.frombuffer(token["content"].encode(), np.uint8)
        for token in added_tokens
    }
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or definition.get("normalizer")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or any(
            content.min() <= 0x20 or _find_safe_split_points(content).any()
            for content in added_bytes.values()
        )
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token_id: len(content) for token_id, content in added_bytes.items()}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the byte-level regex splits regardless of the surrounding text.

    It always splits before whitespace that follows a visible character, after a newline between two visible
    characters, and between a letter and closing punctuation. In UTF-8, non-ASCII whitespace starts with C2, E1, E2
    or E3.
    """
    visible_ascii = (data > 0x20) & (data < 0x7F)
    two_byte_lead = (data > 0xC2) & (data < 0xE0)
    three_byte_lead = (data > 0xE3) & (data < 0xF0)
    ends_visible = visible_ascii.copy()
    ends_visible[1:] |= two_byte_lead[:-1]
    ends_visible[2:] |= three_byte_lead[:-2]
    is_newline = data == ord("\n")
    is_letter = (data | 0x20) - ord("a") < 26
    is_closing = np.any(
        [data == punctuation for punctuation in _CLOSING_PUNCTUATION], axis=0
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
        | is_letter[:-1] & is_closing[1:]
    )
    is_split[2:-1] |= (
        ends_visible[:-2]
        & is_newline[1:-1]
        & (visible_ascii | two_byte_lead | three_byte_lead)[2:]
    )
    return is_split
