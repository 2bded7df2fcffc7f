"""Text fingerprints that map a small edit distance to a small Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk that emits the current character and
uses a random bit, determined by the step and that character, to decide whether to advance. All texts share the same
random bits. An edit misaligns two walks, but once they realign they stay aligned. A fingerprint is an evenly spaced
sample of the output of several walks. LSH bands of sampled positions generate candidates, which are verified with
the exact edit distance (Zhang and Zhang, 2017).

A header or an inserted paragraph shifts two walks too far apart to realign. Additional bands therefore sample short
walks from *anchors*: content-defined start positions that shift along with the text. Links missed by all bands are
found by :mod:`scorewright.llm.segments`.
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    sha2,
    unhex,
)

from scorewright.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    to_ragged_bytes,
    to_code_points,
    counts_to_offsets,
    map_text_batches,
    find_equal_runs,
)
from scorewright.llm.edit_distance import within_edit_distance
from scorewright.llm.identity import deduplicate_by_key
from scorewright.llm.linking import (
    SimilarityLinker,
    with_component,
    with_representative,
)
from scorewright.llm.segments import TILE_CHARS, segment_candidates
from scorewright.llm.words import mix_hashes
from scorewright.operators.joins import broadcast_if_small
from scorewright.runtime import stash

_ALPHABET_SIZE = 256
_END_SYMBOL = 255
# The random bits repeat with this period, which keeps their lookup table in the CPU cache.
_PERIOD = 512
# A walk averages two steps per character and rarely needs three.
_MEAN_STEPS, _MOST_STEPS = 2, 3
# With fewer active walks than this, a plain loop is faster than a vectorised step.
_MIN_LANES = 48
# Anchors are selected by hashing eight symbols. The walk from each anchor is sampled at these steps.
_ANCHOR_SYMBOLS = 8
_ANCHOR_STEPS = (1, 7, 13, 19, 25, 31)
# Batch sizes that together bound the working memory for anchors, bands and comparisons.
_PLACES_AT_ONCE, _TEXTS_AT_ONCE = 1 << 16, 2048


@dataclass(frozen=True)
class EditDistanceEmbedding:
    """Embeds a text as ``walks`` random walks, each sampled at up to ``samples`` evenly spaced steps over the text."""

    walks: int = 3
    samples: int = 256
    seed: int = 0

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a ``<code points>:<walk>.<walk>...`` column with base64 samples. Null text is treated as empty."""
        return map_text_batches(self.fingerprints, "string", text, SLICE_BYTES)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints: one minus the lowest normalised Hamming distance of any walk.

        Identical texts score 1 and unrelated texts about 0.1. An empty text scores 0 against any non-empty text.
        Returns null if either input is null.
        """

        @arrow_udf("double")
        def compare_fingerprints(
            left_values: pa.Array, right_values: pa.Array
        ) -> pa.Array:
            batches = find_equal_runs(np.arange(len(left_values)) // _TEXTS_AT_ONCE)
            return pa.concat_arrays(
                [
                    self.compare(left_values[batch], right_values[batch])
                    for batch in batches
                ]
            )

        return compare_fingerprints(left, right)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text in a small batch."""
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        symbols = _encode_symbols(texts)
        offsets = counts_to_offsets(lengths)
        padded_symbols = np.append(symbols, np.uint8(_END_SYMBOL))
        steps = self.stride(lengths)[:, None] * np.arange(self.samples)
        walk_samples = []
        for dwell_steps in self._stays(symbols, lengths):
            arrival_steps = counts_to_offsets(dwell_steps)
            positions = (
                np.searchsorted(
                    arrival_steps, arrival_steps[offsets[:-1], None] + steps, "right"
                )
                - 1
            )
            walk_samples.append(
                padded_symbols[np.where(positions < offsets[1:, None], positions, -1)]
            )
        return pa.array(
            [
                f"{length}:{'.'.join(map(_encode_fingerprint, walks))}"
                for length, *walks in zip(lengths, *walk_samples)
            ]
        )

    def compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Compute the similarity of each fingerprint pair in a small batch, using the steps sampled by both."""
        null_mask = pc.or_(left.is_null(), right.is_null())
        empty_fingerprint = "0:" + "." * (self.walks - 1)
        sides = [
            self.parse(side.fill_null(empty_fingerprint)) for side in (left, right)
        ]
        steps = self.stride(np.maximum(sides[0][0], sides[1][0]))[
            :, None, None
        ] * np.arange(self.samples + 1)
        left_samples, right_samples = (self.samples_at(*side, steps) for side in sides)
        num_compared = (
            (left_samples != _END_SYMBOL) | (right_samples != _END_SYMBOL)
        ).sum(axis=-1)
        mismatch_rates = (left_samples != right_samples).sum(axis=-1) / np.maximum(
            num_compared, 1
        )
        return pa.array(1 - mismatch_rates.min(axis=1), mask=np.asarray(null_mask))

    def parse(self, fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Parse fingerprints into text lengths and samples per text and walk, padded with at least one end symbol."""
        fields = pc.split_pattern_regex(fingerprints, "[:.]")
        walks = pc.ascii_rtrim(pc.list_slice(fields, 1).flatten(), "=")
        # Pad every walk to the same number of complete base64 groups so that all can be decoded in one call.
        num_groups = self.samples // 3 + 1
        padded = to_ragged_bytes(
            pc.ascii_rpad(walks, 4 * num_groups, "A")
        ).values.tobytes()
        decoded = np.frombuffer(base64.b64decode(padded), np.uint8).reshape(
            -1, 3 * num_groups
        )[:, : self.samples + 1]
        is_sample = (
            np.arange(self.samples + 1)
            < 3 * pc.binary_length(walks).to_numpy()[:, None] // 4
        )
        lengths = pc.list_element(fields, 0).cast(pa.int64()).to_numpy()
        return lengths, np.where(is_sample, decoded, np.uint8(_END_SYMBOL)).reshape(
            len(lengths), self.walks, self.samples + 1
        )

    def samples_at(
        self, lengths: np.ndarray, samples: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Look up parsed samples at ``steps``, which are given per text and walk as multiples of the text's stride."""
        return np.take_along_axis(
            samples,
            np.minimum(steps // self.stride(lengths)[:, None, None], self.samples),
            -1,
        )

    def anchored_samples(self, texts: pa.Array, num_anchors: int) -> np.ndarray:
        """Return the samples of a short walk per text and anchor, or end symbols where the anchor is missing."""
        symbols = np.append(
            _encode_symbols(texts),
            np.full(_ANCHOR_STEPS[-1] + 1, _END_SYMBOL, np.uint8),
        )
        positions = _find_anchors(
            symbols, counts_to_offsets(pc.utf8_length(texts).to_numpy()), num_anchors
        )
        advance_bits, emitted = self.coins()[0], []
        for step in range(_ANCHOR_STEPS[-1] + 1):
            emitted.append(symbols.take(positions))
            positions = positions + advance_bits[step].take(emitted[-1])
        return np.stack([emitted[step] for step in _ANCHOR_STEPS], axis=-1)

    def stride(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the steps between samples: a power of two, so a longer text's samples align with a shorter one's."""
        return 1 << np.ceil(
            np.log2(np.maximum(_MOST_STEPS * lengths / self.samples, 1))
        ).astype(np.int64)

    def coins(self) -> np.ndarray:
        """Return whether to advance, indexed by walk, step and symbol. The last step of a period always advances."""
        hash_inputs = np.arange(
            self.walks * _PERIOD * _ALPHABET_SIZE, dtype=np.uint64
        ) + np.uint64((self.seed + 1) << 32)
        advance_bits = (
            (mix_hashes(hash_inputs) & 1)
            .astype(bool)
            .reshape(self.walks, _PERIOD, _ALPHABET_SIZE)
        )
        advance_bits[:, -1] = True
        return advance_bits

    def _stays(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character, vectorised across all texts."""
        advance_steps = np.where(
            self.coins(), np.arange(1, _PERIOD + 1, dtype=np.int32)[:, None], _PERIOD
        )
        next_steps = (
            np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1] % _PERIOD
        )
        initial_states = (
            np.arange(self.walks, dtype=np.int32) * _PERIOD * _ALPHABET_SIZE
        )
        transitions = (
            next_steps * _ALPHABET_SIZE + initial_states[:, None, None]
        ).ravel()
        lane_lengths = np.tile(lengths, self.walks)
        states = _run_automaton(
            transitions,
            np.tile(symbols, self.walks),
            lane_lengths,
            np.repeat(initial_states, len(lengths)),
        )
        exit_steps = np.floor_divide(states, _ALPHABET_SIZE, out=states).astype(
            np.uint16
        )
        dwell_steps = np.diff(exit_steps, prepend=np.uint16(0))
        starts = counts_to_offsets(lane_lengths)[:-1][lane_lengths > 0]
        dwell_steps[starts] = exit_steps[starts]
        return (dwell_steps & (_PERIOD - 1)).reshape(self.walks, -1)


@dataclass(frozen=True)
class EditDistanceJoin:
    """Links texts whose edit distance is at most ``edit_share`` of the longer length, capped at ``most_edits`` if set.

    Two texts are candidates if they match at all ``band_width`` positions of one of the ``bands`` of any walk, or
    on the walks from all ``band_anchors`` anchors of one of the ``anchored_bands``. This clusters near-duplicates
    without comparing all pairs. An exact segment filter then finds the remaining links between clusters, so there are
    no false positives or false negatives, and neither the bands nor ``tile_chars`` affect the result.

    The segment filter is quadratic in the number of texts of similar length. With ``exhaustive=False`` it is skipped,
    and the join shuffles only a fixed number of keys per text plus the texts of candidates. Links are still verified,
    but some near-duplicates with many scattered edits are missed.
    """

    embedding: EditDistanceEmbedding = EditDistanceEmbedding(walks=6)
    most_edits: int | None = None
    edit_share: float = 0.1
    bands: int = 4
    band_width: int = 12
    anchored_bands: int = 16
    band_anchors: int = 4
    exhaustive: bool = True
    tile_chars: int = TILE_CHARS

    def __post_init__(self) -> None:
        if not 0 < self.edit_share < 1:
            raise ValueError("the share of edits must lie between 0 and 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_chars``, ``component_id`` and ``representative_id`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest id
        with identical text. Null text is treated as empty. Rows with a null id are dropped, and for duplicate ids the
        row with the minimum text is kept. Other columns are ignored, and empty input produces empty output.
        """
        text = coalesce("text", lit("")).alias("text")
        texts = deduplicate_by_key(
            docs.select(col("doc_id").cast("bigint"), text), "doc_id", "text"
        )
        signatures = texts.select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_chars"),
            unhex(sha2("text", 256)).alias("digest"),
            map_text_batches(
                self._band_lists, "array<bigint>", "text", SLICE_BYTES
            ).alias("bands"),
        )
        signatures = stash(signatures)
        members = stash(with_representative(signatures.drop("bands")))
        postings = signatures.join(
            members.where("doc_id = representative_id"), "doc_id", "left_semi"
        ).select(
            explode("bands").alias("key"),
            col("doc_id").alias("id"),
            col("n_chars").alias("size"),
            self._reach(col("n_chars")).alias("reach"),
            lit(True).alias("probes"),
            lit(1).alias("votes"),
        )
        shared_keys = stash(
            postings.groupBy("key").count().where("count > 1").drop("count")
        )
        linker = SimilarityLinker(
            stash(postings.join(shared_keys, "key")),
            texts.toDF("id", "value"),
            self._similar,
        )
        # Texts with a common passage collide on band keys. The segment filter separates them without shuffling every pair.
        components = linker.gathered() if self.exhaustive else linker.components()
        if self.exhaustive:
            representatives = _get_representative_texts(texts, members, components)
            components = linker.merged(
                components,
                segment_candidates(representatives, self._limits, self.tile_chars),
            )
        grouped = with_component(members, components)
        return grouped.select("doc_id", "n_chars", "component_id", "representative_id")

    def band_keys(self, texts: pa.Array) -> RaggedArray:
        """Return each text's band keys for two adjacent length buckets, so texts in neighbouring buckets can match."""
        lengths, samples = self.embedding.parse(self.embedding.fingerprints(texts))
        lower_buckets = (
            np.log(np.maximum(lengths, 1)) / math.log(self._growth())
        ).astype(np.int64)
        anchored_keys, has_all_anchors = self._anchored_bands(texts)
        keys, masks = [], []
        for length_buckets in (lower_buckets, lower_buckets + 1):
            full_walk_keys = self._whole_bands(lengths, samples, length_buckets)
            keys += [
                full_walk_keys,
                anchored_keys + mix_hashes(~length_buckets.view(np.uint64))[:, None],
            ]
            masks += [np.ones(full_walk_keys.shape, bool), has_all_anchors]
        valid_mask = np.hstack(masks)
        return RaggedArray(
            np.hstack(keys).view(np.int64)[valid_mask], valid_mask.sum(axis=1)
        )

    def _limits(self, longer_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each pair, given the length of its longer text."""
        return (
            (self.edit_share * longer_lengths).astype(np.int64).clip(0, self.most_edits)
        )

    def _reach(self, length: Column) -> Column:
        """Return an upper bound on the length of any text that can match a text of ``length``."""
        max_length = ceil(length * self._growth())
        return (
            max_length
            if self.most_edits is None
            else least(length + self.most_edits, max_length)
        )

    def _growth(self) -> float:
        """Return the maximum length ratio between two matching texts."""
        return 1 / (1 - self.edit_share)

    def _band_lists(self, texts: pa.Array) -> pa.Array:
        batches = find_equal_runs(np.arange(len(texts)) // _TEXTS_AT_ONCE)
        return pa.concat_arrays(
            [self.band_keys(texts[batch]).to_lists() for batch in batches]
        )

    def _whole_bands(
        self, lengths: np.ndarray, samples: np.ndarray, length_buckets: np.ndarray
    ) -> np.ndarray:
        """Return each text's keys for the bands that span full walks, using the layout of its length bucket."""
        unique_buckets, bucket_indices = np.unique(length_buckets, return_inverse=True)
        steps, multipliers = (
            np.stack(arrays)[bucket_indices]
            for arrays in zip(*map(self._layout, unique_buckets.tolist()), strict=True)
        )
        band_samples = self.embedding.samples_at(
            lengths, samples, steps.reshape(len(lengths), self.embedding.walks, -1)
        )
        return (
            ((band_samples.reshape(steps.shape) + np.uint64(1)) * multipliers)
            .sum(axis=-1)
            .reshape(len(lengths), -1)
        )

    def _anchored_bands(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text and anchored band, the hash of its samples and whether all its anchors are present."""
        shape = (self.anchored_bands, self.band_anchors * len(_ANCHOR_STEPS))
        samples = self.embedding.anchored_samples(
            texts, self.anchored_bands * self.band_anchors
        )
        samples = samples.reshape(len(texts), *shape)
        multipliers = mix_hashes(
            np.arange(1, math.prod(shape) + 1, dtype=np.uint64)
        ).reshape(shape)
        return ((samples + np.uint64(1)) * multipliers).sum(axis=-1), (
            samples != _END_SYMBOL
        ).all(axis=-1)

    def _layout(self, length_bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the steps each band samples, stratified over the bucket's longest walk, and the hash multipliers."""
        shape = (self.embedding.walks, self.bands, self.band_width)
        random = mix_hashes(
            np.arange(math.prod(shape), dtype=np.uint64)
            + np.uint64((length_bucket + 1) << 40)
        )
        max_length = math.ceil(self._growth() ** (length_bucket + 1))
        fractions = (
            np.arange(self.band_width) + random.reshape(shape) / 2.0**64
        ) / self.band_width
        stride = self.embedding.stride(max_length)
        return (fractions * _MEAN_STEPS * max_length / stride).astype(
            np.int64
        ) * stride, mix_hashes(random).reshape(shape)

    def _similar(self, left: Column, right: Column) -> Column:
        @arrow_udf("boolean")
        def verify_edits(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            limits = self._limits(
                np.maximum(pc.utf8_length(left_texts), pc.utf8_length(right_texts))
            )
            return pa.array(within_edit_distance(left_texts, right_texts, limits))

        return verify_edits(left, right)


def _get_representative_texts(
    texts: DataFrame, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``(id, group, size, text)`` for each representative, where ``group`` is its component id."""
    duplicate_ids = members.where("doc_id <> representative_id").select("doc_id")
    representatives = texts.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).toDF("id", "text")
    return representatives.join(broadcast_if_small(components), "id", "left").select(
        "id",
        coalesce("component", "id").alias("group"),
        F.length("text").cast("bigint").alias("size"),
        "text",
    )


def _encode_symbols(texts: pa.Array) -> np.ndarray:
    """Encode each code point as one byte: ASCII is unchanged, and the rest maps to 128-254, below the end symbol."""
    code_points = to_code_points(texts).values
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = 128 + code_points[non_ascii] % (_END_SYMBOL - 128)
    return symbols


def _find_anchors(
    symbols: np.ndarray, offsets: np.ndarray, num_anchors: int
) -> np.ndarray:
    """Return the positions in ``symbols`` of ``num_anchors`` anchors for each text delimited by ``offsets``.

    Uses one permutation hashing (Li, Owen and Zhang, 2012): the n-gram at each position is hashed into one of the
    bins, and the position with the minimum hash in a bin becomes its anchor. Only positions with room for a full walk
    before the end of their text are eligible. A missing anchor points just past the last text.
    """
    total_length = int(offsets[-1])
    position_mask = np.uint64(0xFFFFFFFF)
    ngrams = np.ndarray(total_length, f"<u{_ANCHOR_SYMBOLS}", symbols, strides=(1,))
    min_hashes = np.full(
        (len(offsets) - 1, num_anchors), ~position_mask | np.uint64(total_length)
    )
    for start in range(0, total_length if num_anchors else 0, _PLACES_AT_ONCE):
        positions = np.arange(start, min(start + _PLACES_AT_ONCE, total_length))
        text_indices = np.repeat(
            np.arange(len(min_hashes)),
            np.diff(offsets.clip(start, start + len(positions))),
        )
        is_eligible = positions + _ANCHOR_STEPS[-1] < offsets[text_indices + 1]
        positions = positions[is_eligible]
        text_indices = text_indices[is_eligible]
        hashes = mix_hashes(ngrams[positions])
        bins = ((hashes & position_mask) * np.uint64(num_anchors) >> 32).view(np.int64)
        np.minimum.at(
            min_hashes.ravel(),
            text_indices * num_anchors + bins,
            (hashes & ~position_mask) | positions.view(np.uint64),
        )
    return (min_hashes & position_mask).view(np.int64)


def _run_automaton(
    transitions: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    initial_states: np.ndarray,
) -> np.ndarray:
    """Return the state after each symbol, applying ``transitions[state + symbol]`` to lanes of the given lengths."""
    order = np.argsort(-lengths)
    starts = counts_to_offsets(lengths)[order]
    lengths = lengths[order]
    current_states = initial_states[order]
    states = np.empty(len(symbols), np.int32)
    vectorised_steps = lengths[_MIN_LANES] if len(lengths) > _MIN_LANES else 0
    for step, num_lanes in enumerate(
        np.searchsorted(-lengths, -np.arange(vectorised_steps)).tolist()
    ):
        positions = starts[:num_lanes] + step
        states[positions] = current_states = transitions.take(
            current_states[:num_lanes] + symbols.take(positions)
        )
    table = memoryview(transitions)
    for start, length, state in zip(
        starts[lengths > vectorised_steps],
        lengths,
        current_states.tolist(),
        strict=False,
    ):
        tail = slice(start + vectorised_steps, start + length)
        tail_states = accumulate(
            symbols[tail].tobytes(),
            lambda prev_state, symbol: table[prev_state + symbol],
            initial=state,
        )
        states[tail] = np.fromiter(
            tail_states, np.int32, length - vectorised_steps + 1
        )[1:]
    return states


def _encode_fingerprint(samples: np.ndarray) -> str:
    return base64.b64encode(samples.tobytes().rstrip(bytes([_END_SYMBOL]))).decode()
