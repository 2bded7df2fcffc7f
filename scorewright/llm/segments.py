"""Candidate generation for an edit-distance join, with no false negatives.

Non-overlapping segments are selected from the longer text of a pair. Each edit affects at most one segment, so with an
edit limit of k, all but k segments must occur in the other text (Li, Deng, Wang and Feng, 2011). This holds for any
placement, so segments are placed on the text's rarest n-grams, which few other texts share. Measured from the midpoint
of each text, a matching segment shifts by at most k / 2. Texts of similar length are partitioned into *tiles*. One task
indexes each tile's segments and probes the index with every text long enough to match. A shared passage can cause false
positives, so candidates are filtered again with half-width segments, of which a much larger fraction must match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from scorewright.llm.arrays import (
    Batches,
    RaggedArray,
    to_ragged_bytes,
    columns_to_numpy,
    counts_to_offsets,
    concat_ranges,
    release_memory,
    find_equal_runs,
    use_small_batches,
)
from scorewright.llm.words import mix_hashes
from scorewright.operators.joins import broadcast_if_small
from scorewright.runtime import create_small_df

EditLimitFn = Callable[[np.ndarray], np.ndarray]

# A task uses about four bytes of memory per character in its tile.
TILE_CHARS = 64 << 20
# Lower bound on the tile size when shrinking tiles only to increase parallelism.
_SMALL_TILE_CHARS = 12 << 20
_CLASSES_PER_DOUBLING = 3
# With one byte per character, a segment fits in a 64-bit word.
_MAX_SEGMENT_WIDTH = 8
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A key and a text's row index are packed into one 64-bit word.
_KEY_BITS, _ROW_BITS = 36, 28
# Sampling stride for estimating n-gram frequencies. The choice of segments does not affect recall.
_COUNTING_STEP = 3
# Segments per placement window, and the cost cap. These bounds keep the placement gains within 32 bits.
_STRETCH_SEGMENTS, _MOST_COST = 32, (1 << 14) - 1
# For groups of up to this many texts, scanning their entries is cheaper than a binary search to skip them.
_SMALL_GROUP_SIZE = 8
# Computing the edit distance is quadratic in the limit. Above this limit, it is cheaper to run an extra filter first.
_HIGH_EDIT_THRESHOLD = 512
# Together these bound the working memory of a search.
_CHARS_AT_ONCE = 1 << 19
_HITS_AT_ONCE = 1 << 16
_MOST_COUNTER_BITS = 23
_MOST_SLOT_BITS = 26


def segment_candidates(
    texts_df: DataFrame, limits: EditLimitFn, tile_chars: int = TILE_CHARS
) -> DataFrame:
    """Return candidate ``(left, right)`` pairs of ``(id, group, size, text)`` rows from different groups.

    Texts must be distinct. ``limits`` maps the longer text's size to the maximum edit distance, which must be less
    than that size.
    """
    spark = texts_df.sparkSession
    use_small_batches(spark)
    sizes, counts = columns_to_numpy(
        texts_df.groupBy("size").count().toArrow().sort_by("size"), ["size", "count"]
    )
    chars_per_core = int(sizes @ counts) // spark.sparkContext.defaultParallelism
    tile_plan = _plan_tiles(
        sizes,
        counts,
        limits(sizes),
        min(tile_chars, max(chars_per_core, _SMALL_TILE_CHARS)),
    )
    schema = (
        "tile int, lowest bigint, shortest bigint, longest bigint, part int, parts int"
    )
    size_classes = explode(sequence(_size_class("lowest"), _size_class("longest")))
    tiles_df = broadcast_if_small(
        create_small_df(spark, tile_plan, schema).withColumn("size_class", size_classes)
    )
    is_indexed = (col("size") >= col("shortest")) & (
        pmod(xxhash64("id"), "parts") == col("part")
    )
    joined_df = texts_df.withColumn("size_class", _size_class("size")).join(
        tiles_df, "size_class"
    )
    assigned_df = joined_df.where("size BETWEEN lowest AND longest")
    assigned_df = assigned_df.select(
        "tile", is_indexed.alias("indexed"), "id", "group", "size", "text"
    )
    partitioned_df = assigned_df.repartitionById(
        max(len(tile_plan), 1), "tile"
    ).sortWithinPartitions(desc("indexed"), "group")
    return partitioned_df.mapInArrow(
        partial(_search_tile, limits), "left bigint, right bigint"
    )


def _size_class(size_col: str) -> Column:
    """Return the log-scale size bucket used as the join key between texts and tiles."""
    return floor(_CLASSES_PER_DOUBLING * log2(size_col))


def _plan_tiles(
    sizes: np.ndarray, counts: np.ndarray, limits: np.ndarray, tile_chars: int
) -> list[tuple[int, ...]]:
    """Return each tile's id, minimum probe size, minimum and maximum indexed size, shard index and shard count."""
    sizes, char_counts, limits = (
        values[limits > 0] for values in (sizes, sizes * counts, limits)
    )
    size_classes = (_CLASSES_PER_DOUBLING * np.log2(sizes)).astype(int)
    subranges = np.zeros(len(sizes), int)
    for span in find_equal_runs(size_classes):
        char_offsets = counts_to_offsets(char_counts[span])
        subranges[span] = (
            char_offsets[:-1]
            / char_offsets[-1]
            * math.ceil(char_offsets[-1] / tile_chars)
        )
    tiles = []
    for span in find_equal_runs(size_classes, subranges):
        size_bounds = (
            int((sizes[span] - limits[span]).min()),
            int(sizes[span][0]),
            int(sizes[span][-1]),
        )
        n_shards = max(1, round(char_counts[span].sum() / tile_chars))
        tiles += [
            (len(tiles) + shard, *size_bounds, shard, n_shards)
            for shard in range(n_shards)
        ]
    return tiles


def _search_tile(limits: EditLimitFn, batches: Batches) -> Batches:
    indexed_batches = []
    probe_batches = []
    text_batches = _iter_text_batches(batches)
    for is_indexed, texts in text_batches:
        if not is_indexed:
            probe_batches = chain([texts], (batch for _, batch in text_batches))
            break
        indexed_batches.append(texts)
    if indexed_batches:
        yield from map(
            _SegmentIndex(indexed_batches, limits).search,
            chain(indexed_batches, probe_batches),
        )
    indexed_batches.clear()
    release_memory()


def _iter_text_batches(batches: Batches) -> Iterator[tuple[bool, _TextBatch]]:
    """Yield ``(is_indexed, texts)`` for small batches of texts."""
    for batch in batches:
        is_indexed, ids, groups, sizes = map(
            np.copy, columns_to_numpy(batch, ["indexed", "id", "group", "size"])
        )
        for chunk in find_equal_runs(
            is_indexed, counts_to_offsets(sizes)[:-1] // _CHARS_AT_ONCE
        ):
            encoded = np.append(
                to_ragged_bytes(batch["text"][chunk]).values,
                np.zeros(_MAX_SEGMENT_WIDTH + 1, np.uint8),
            )
            symbols = encoded[:-1][encoded[1:] & 0xC0 != 0x80]
            yield is_indexed[chunk.start], _TextBatch(
                ids[chunk], groups[chunk], sizes[chunk], symbols
            )


@dataclass
class _TextBatch:
    """Texts concatenated in ``symbols``: the last UTF-8 byte of each code point, plus one 64-bit word of padding."""

    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray

    def pieces(
        self, width: int, positions: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        """Return the n-gram of ``width`` symbols starting at each of ``positions``, packed into an integer."""
        words = np.ndarray(
            len(self.symbols) - _MAX_SEGMENT_WIDTH, "<u8", self.symbols, strides=(1,)
        )
        return words[positions] & np.uint64((1 << 8 * width) - 1)

    @classmethod
    def gather(cls, batches: list[_TextBatch]) -> _TextBatch:
        """Concatenate ``batches``, replacing their ``symbols`` with views of the result so no text is stored twice."""
        columns = (
            np.concatenate([getattr(batch, name) for batch in batches])
            for name in ("ids", "groups", "sizes")
        )
        unpadded = [batch.symbols[:-_MAX_SEGMENT_WIDTH] for batch in batches]
        combined = cls(
            *columns,
            np.concatenate([*unpadded, np.zeros(_MAX_SEGMENT_WIDTH, np.uint8)]),
        )
        for batch, start in zip(
            batches,
            counts_to_offsets([len(symbols) for symbols in unpadded]),
            strict=False,
        ):
            batch.symbols = combined.symbols[start : start + len(batch.symbols)]
        return combined


class _SegmentIndex:
    """Inverted index over the segments of texts that are sorted by group.

    A key is the hash of a segment and a zone (position range) in which it may match. An entry packs a key with its
    text's row index, so entries with the same key and group are contiguous. A key's leading bits select its bucket:
    ``starts`` holds the bucket offsets, and ``present`` is a bitmap with one bit set per non-empty eighth of a bucket.
    """

    def __init__(self, batches: list[_TextBatch], limits: EditLimitFn) -> None:
        self.own = _TextBatch.gather(batches)
        release_memory()
        sizes = self.own.sizes
        self.limits = limits(sizes)
        self.bounds = counts_to_offsets(sizes)
        # Use a few more segments than the edit limit so that one or two chance matches do not produce a candidate.
        self.width = int(
            np.clip(
                (sizes // (self.limits + self.limits // 5 + 3)).min(),
                1,
                _MAX_SEGMENT_WIDTH,
            )
        )
        min_segments = np.minimum(
            self.limits + self.limits // 16 + 3, sizes // self.width
        )
        self.zone = 2 * int(self.limits.max())
        self.entries, self.needed = self._entries(batches, min_segments)
        self.shift = _KEY_BITS - len(self.entries).bit_length()
        self.starts, self.present = self._buckets()
        self.slot_bits = min((32 * int(sizes.max())).bit_length(), _MOST_SLOT_BITS)

    def search(self, texts: _TextBatch) -> pa.RecordBatch:
        """Pair each text with longer indexed texts in other groups that match enough segments. Ids break length ties."""
        rows, keys, starts, counts = self._lists(texts)
        hit_offsets = counts_to_offsets(counts)[:-1]
        text_offsets = counts_to_offsets(texts.sizes)
        row_offsets = rows.searchsorted(np.arange(len(texts.ids) + 1))
        left_ids = [texts.ids[:0]]
        right_ids = [texts.ids[:0]]
        for chunk in find_equal_runs(
            np.append(hit_offsets, counts.sum())[row_offsets[:-1]] // _HITS_AT_ONCE
        ):
            span = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
            pairs, match_counts = _count_distinct_values(
                self._hits(rows[span], keys[span], starts[span], counts[span])
            )
            pairs = pairs[match_counts >= self.needed[pairs & ((1 << _ROW_BITS) - 1)]]
            probe_rows, index_rows = np.divmod(pairs, 1 << _ROW_BITS)
            size_diffs = self.own.sizes[index_rows] - texts.sizes[probe_rows]
            is_cross_group = self.own.groups[index_rows] != texts.groups[probe_rows]
            is_longer = np.where(
                size_diffs == 0,
                texts.ids[probe_rows] < self.own.ids[index_rows],
                size_diffs > 0,
            )
            is_candidate = (
                is_cross_group & is_longer & (size_diffs <= self.limits[index_rows])
            )
            probe_rows = probe_rows[is_candidate]
            index_rows = index_rows[is_candidate]
            for run in find_equal_runs(probe_rows):
                probe_row = probe_rows[run.start]
                text_span = slice(*text_offsets[probe_row : probe_row + 2])
                candidate_rows = self._confirmed(texts, text_span, index_rows[run])
                if self.limits[candidate_rows].max(initial=0) > _HIGH_EDIT_THRESHOLD:
                    candidate_rows = self._examined(texts, text_span, candidate_rows)
                left_ids.append(np.full(len(candidate_rows), texts.ids[probe_row]))
                right_ids.append(self.own.ids[candidate_rows])
        return pa.record_batch(
            {"left": np.concatenate(left_ids), "right": np.concatenate(right_ids)}
        )

    def _confirmed(
        self, texts: _TextBatch, text_span: slice, index_rows: np.ndarray
    ) -> np.ndarray:
        """Keep the ``index_rows`` whose count of half-width segments missing from the probe text is within the limit."""
        width = (self.width + 1) // 2
        is_missing = self._lacks(texts.pieces(width, text_span))
        sizes = self.own.sizes[index_rows]
        missing_counts = []
        for chunk in find_equal_runs(counts_to_offsets(sizes)[:-1] // _HITS_AT_ONCE):
            counts = sizes[chunk] // width
            positions = np.repeat(
                self.bounds[index_rows[chunk]], counts
            ) + width * concat_ranges(0, counts)
            missing_mask = is_missing(
                self.own.pieces(width, positions), self._salts(sizes[chunk], width)
            )
            missing_counts.append(
                np.add.reduceat(missing_mask, counts_to_offsets(counts)[:-1])
            )
        return index_rows[np.concatenate(missing_counts) <= self.limits[index_rows]]

    def _examined(
        self, texts: _TextBatch, text_span: slice, index_rows: np.ndarray
    ) -> np.ndarray:
        """Filter like :meth:`_confirmed`, but greedily place segments on the n-grams missing from the probe text."""
        width = (3 * self.width + 3) // 4
        is_missing = self._lacks(texts.pieces(width, text_span))
        missing_counts = []
        for index_row in index_rows:
            ngrams = self.own.pieces(
                width, slice(*self.bounds[index_row : index_row + 2])
            )
            missing_mask = is_missing(
                ngrams, self._salts(self.own.sizes[index_row, None])
            )
            missing_counts.append(
                len(re.findall(b"\x01" + b"." * (width - 1), missing_mask.tobytes()))
            )
        return index_rows[np.array(missing_counts) <= self.limits[index_rows]]

    def _lacks(
        self, ngrams: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate on n-grams and zone salts that is true only if ``ngrams`` has no match near that zone."""
        is_empty = np.ones(1 << self.slot_bits, bool)
        shift = _KEY_BITS - self.slot_bits
        for move in (-self.zone // 2, self.zone // 2):
            is_empty[
                _hash_segments(ngrams, self._salts(np.array([len(ngrams)]), move=move))
                >> shift
            ] = False
        return lambda query_ngrams, salts: is_empty.take(
            _hash_segments(query_ngrams, salts) >> shift
        )

    def _entries(
        self, batches: list[_TextBatch], min_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted entries for at least ``min_segments`` segments per text, and each text's required match count."""
        shift = _KEY_BITS - min(int(self.bounds[-1]).bit_length(), _MOST_COUNTER_BITS)
        costs = np.zeros(1 << (_KEY_BITS - shift), np.uint32)
        for texts in batches:
            np.add.at(
                costs,
                _hash_segments(texts.pieces(self.width, np.s_[::_COUNTING_STEP]))
                >> shift,
                np.uint32(1),
            )
        costs = costs.clip(max=_MOST_COST, out=costs).astype(np.int16)
        entries = np.empty(2 * (self.own.sizes // self.width).sum(), np.uint64)
        n_entries = 0
        segment_counts = []
        for texts, first_row in zip(
            batches,
            counts_to_offsets([len(texts.ids) for texts in batches]),
            strict=False,
        ):
            position_costs = RaggedArray(
                costs.take(_hash_segments(texts.pieces(self.width)) >> shift),
                texts.sizes,
            )
            rows, positions = _select_cheapest_segments(
                position_costs,
                self.width,
                min_segments[first_row : first_row + len(texts.ids)],
            )
            segment_counts.append(np.bincount(rows))
            rows += first_row
            segments = self.own.pieces(self.width, self.bounds[rows] + positions)
            midpoint_offsets = 2 * positions - self.own.sizes[rows]
            low_zones, high_zones = (
                (midpoint_offsets + sign * self.limits[rows]) // self.zone
                for sign in (-1, 1)
            )
            for zones, selection in (
                (low_zones, np.s_[:]),
                (high_zones, high_zones != low_zones),
            ):
                new_entries = (
                    _hash_segments(segments, mix_hashes(zones.view(np.uint64)))
                    << _ROW_BITS
                    | rows
                )[selection]
                entries[n_entries : n_entries + len(new_entries)] = new_entries.view(
                    np.uint64
                )
                n_entries += len(new_entries)
        entries[:n_entries].sort()
        return entries[:n_entries], np.concatenate(segment_counts) - self.limits

    def _buckets(self) -> tuple[np.ndarray, np.ndarray]:
        present = np.zeros(1 << (_KEY_BITS - self.shift), np.uint8)
        starts = np.zeros(len(present) + 1, np.uint32)
        for start in range(0, len(self.entries), _HITS_AT_ONCE):
            keys = (self.entries[start : start + _HITS_AT_ONCE] >> _ROW_BITS).view(
                np.int64
            )
            np.add.at(starts[1:], keys >> self.shift, np.uint32(1))
            np.bitwise_or.at(present, keys >> self.shift, self._eighths(keys))
        return np.cumsum(starts, dtype=np.uint32, out=starts), present

    def _eighths(self, keys: np.ndarray) -> np.ndarray:
        return np.uint8(1) << ((keys >> (self.shift - 3)).astype(np.uint8) & 7)

    def _salts(self, sizes: np.ndarray, step: int = 1, move: int = 0) -> np.ndarray:
        """Return the zone hash of each full ``step`` in texts of these sizes, shifted by ``move`` half-characters."""
        first_zones = (move - sizes) // self.zone
        zone_counts = (move + sizes) // self.zone - first_zones + 1
        zones, sizes = concat_ranges(first_zones, zone_counts), np.repeat(
            sizes, zone_counts
        )
        starts, ends = (
            -((move - sizes - self.zone * boundary) // (2 * step))
            for boundary in (zones, zones + 1)
        )
        steps_per_zone = np.maximum(
            np.minimum(ends, sizes // step) - np.maximum(starts, 0), 0
        )
        return np.repeat(mix_hashes(zones.view(np.uint64)), steps_per_zone)

    def _lists(self, texts: _TextBatch) -> tuple[np.ndarray, ...]:
        """Return the probe row, key, start and length of each entry range to scan, skipping a text's own group if large."""
        salts, rows, probe_chunks = (
            self._salts(texts.sizes),
            np.repeat(np.arange(len(texts.ids)), texts.sizes),
            [],
        )
        # Hash n-grams in small chunks so they stay in the CPU cache.
        for start in range(0, len(rows), 1 << 14):
            positions = slice(start, start + (1 << 14))
            keys = _hash_segments(texts.pieces(self.width, positions), salts[positions])
            present_idx = np.flatnonzero(
                self.present.take(keys >> self.shift) & self._eighths(keys) > 0
            )
            probe_chunks.append(
                rows[positions].take(present_idx) << _KEY_BITS | keys.take(present_idx)
            )
        probes = _count_distinct_values(np.concatenate(probe_chunks))[0]
        rows, keys = probes >> _KEY_BITS, probes & ((1 << _KEY_BITS) - 1)
        bucket_ranges = np.lib.stride_tricks.sliding_window_view(self.starts, 2).view(
            np.uint64
        )[:, 0][keys >> self.shift]
        starts, ends = (
            bucket_ranges.view(np.uint32).reshape(-1, 2).T.astype(np.int64, order="C")
        )
        group_starts, group_ends = (
            self.own.groups.searchsorted(texts.groups, side)
            for side in ("left", "right")
        )
        if len(
            split_idx := np.flatnonzero(
                (group_ends - group_starts > _SMALL_GROUP_SIZE)[rows]
            )
        ):
            boundaries = (
                (keys[split_idx] << _ROW_BITS | bound[rows[split_idx]]).view(np.uint64)
                for bound in (group_starts, group_ends)
            )
            skip_starts, skip_ends = map(self.entries.searchsorted, boundaries)
            rows, keys = np.insert(rows, split_idx, rows[split_idx]), np.insert(
                keys, split_idx, keys[split_idx]
            )
            starts = np.insert(starts, split_idx + 1, skip_ends)
            ends = np.insert(ends, split_idx, skip_starts)
        return rows, keys, starts, ends - starts

    def _hits(
        self, rows: np.ndarray, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return a packed ``(probe row, index row)`` pair for each entry that matches the key of its range."""
        hits = [rows[:0]]
        for chunk in find_equal_runs(counts_to_offsets(counts)[:-1] // _CHARS_AT_ONCE):
            range_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            positions = np.arange(len(range_idx)) + (
                starts[chunk] - counts_to_offsets(counts[chunk])[:-1]
            ).take(range_idx - chunk.start)
            index_rows = self.entries.take(positions) ^ (
                keys.take(range_idx) << _ROW_BITS
            ).view(np.uint64)
            match_idx = np.flatnonzero(index_rows < 1 << _ROW_BITS)
            hits.append(
                rows.take(range_idx.take(match_idx)) << _ROW_BITS
                | index_rows.take(match_idx).view(np.int64)
            )
        return np.concatenate(hits)


def _hash_segments(ngrams: np.ndarray, salts: np.ndarray | int = 0) -> np.ndarray:
    hashes = ngrams + salts
    hashes *= _HASH_FACTOR
    hashes >>= 64 - _KEY_BITS
    return hashes.view(np.int64)


def _select_cheapest_segments(
    costs: RaggedArray, width: int, min_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and positions of at least ``min_segments`` non-overlapping, low-cost segments per row.

    A segment's gain is a reward minus the cost of its position. Dynamic programming maximises the total gain,
    vectorised over all windows of all rows. A binary search finds the smallest reward that gives each row enough
    segments. The largest reward outweighs all costs, so it selects as many segments as fit.
    """
    n_rows = len(costs.counts)
    max_length = int(costs.counts.max())
    n_windows = math.ceil(max_length / (width * _STRETCH_SEGMENTS))
    window_size = width * math.ceil(max_length / (width * n_windows))
    rewards = np.geomspace(1, _STRETCH_SEGMENTS * (_MOST_COST + 1), 64).astype(np.int32)
    # Gains are scaled so that the total gain modulo the scale is the segment count.
    scale = 2 * _STRETCH_SEGMENTS
    positions = np.arange(n_windows * window_size)
    cost_table = np.zeros((n_rows, len(positions)), np.int32)
    cost_table[positions < costs.counts[:, None]] = costs.values
    cost_table[positions > costs.counts[:, None] - width] = rewards[-1] + 1
    cost_table = np.ascontiguousarray(cost_table.reshape(-1, window_size).T) * scale - 1
    best_gains = np.zeros((window_size + 1, n_rows * n_windows), np.int32)

    def solve_placement(reward_levels: np.ndarray) -> np.ndarray:
        gains = np.repeat(scale * rewards[reward_levels], n_windows) - cost_table
        for gain, before_segment, previous, current in zip(
            gains, best_gains, best_gains[width - 1 :], best_gains[width:], strict=False
        ):
            np.maximum(previous, np.add(gain, before_segment, out=gain), out=current)
        return (best_gains[-1] % scale).reshape(n_rows, n_windows).sum(axis=1)

    reward_levels = np.full(n_rows, len(rewards) - 1)
    for step in 1 << np.arange((len(rewards) - 1).bit_length())[::-1]:
        reward_levels -= step * (solve_placement(reward_levels - step) >= min_segments)
    solve_placement(reward_levels)
    is_selected = np.zeros(cost_table.shape, bool)
    next_start = np.full(n_rows * n_windows, window_size, np.int16)
    for end in range(window_size, width - 1, -1):
        is_selected[end - width] = (best_gains[end] > best_gains[end - 1]) & (
            next_start >= end
        )
        np.putmask(next_start, is_selected[end - width], end - width)
    return np.divmod(np.flatnonzero(is_selected.T), len(positions))


def _count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order and their counts. Sorts ``values`` in place."""
    values.sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    return values[is_run_start[:-1]], np.diff(np.flatnonzero(is_run_start)).astype(
        np.int32
    )
