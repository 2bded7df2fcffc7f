"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared lengths
of its pieces. Pieces are placed longest first, each into the sequence with the least slack among those with
room in all three dimensions (Panigrahy et al., 2011, "Heuristics for Vector Bin Packing").
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from scorewright.llm.arrays import (
    Batches,
    RaggedArray,
    binary_array,
    to_ragged_bytes,
    columns_to_numpy,
    counts_to_offsets,
    concat_ranges,
    find_equal_runs,
)
from scorewright.llm.tokens import ID_BYTES, SharedTokenizer
from scorewright.runtime import stash

PIECES_PER_SHARD = 100_000

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_IDS_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class SequenceCapacity:
    """The capacity limits of one sequence and the heuristic used to score a fit.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows; they then affect the score but
    never reject a placement. ``weights`` apply to the three residuals, each normalised by its capacity. The ``norm``
    rule minimises their weighted sum of squares, and ``dot`` their weighted dot product with the piece's demand.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            self.limits().min() < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                f"{self} needs positive limits, no negative weight and the rule 'norm' or 'dot'"
            )

    def limits(self) -> np.ndarray:
        """Return the token, document and attention capacities of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        return np.array(
            [
                self.tokens,
                documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def longest_piece(self) -> int:
        """Return the maximum piece length, in tokens, that fits an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits()[2]))

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score the slack left by placing ``demand`` in each row of ``residuals``; the lowest score is the best fit."""
        remaining = (residuals - demand) / self.limits()
        return (
            remaining
            * (remaining if self.rule == "norm" else demand / self.limits())
            * self.weights
        ).sum(axis=1)


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: SequenceCapacity
) -> DataFrame:
    """Tokenise ``(doc_id, text)`` rows and split them into ``(doc_id, piece, start, length, ids)``.

    A document is split only if it is too long for an empty sequence; every piece but the first then has the maximum
    length. Each row is processed independently, even if its ``doc_id`` is null or duplicated. A null or empty text
    yields only the end token id. Other columns are dropped, and an empty input returns no rows.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        partial(_split_documents_task, tokenizer, capacity.longest_piece()), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each row from :func:`split_into_pieces` a ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Other columns are preserved, and existing placements are overwritten. The pieces are hash-partitioned into
    shards of about ``shard_pieces``, which are packed independently. Each shard therefore has the same length
    distribution regardless of source, and the result does not depend on the input partitioning. An empty input
    returns no rows.
    """
    pieces = stash(pieces.drop(*_PLACEMENT_COLUMNS))
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    shard_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_shards))
    sharded_df = pieces.repartitionById(num_shards, shard_id.cast("int")).withColumn(
        "sequence_id", shard_id * _IDS_PER_SHARD
    )
    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return sharded_df.sortWithinPartitions(
        desc("length"), "doc_id", "piece"
    ).mapInArrow(partial(_place, capacity), schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence from :func:`pack_pieces`, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_and_assemble(
    pieces: DataFrame, capacity: SequenceCapacity, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Combine :func:`pack_pieces` and :func:`assemble_sequences`, saving a shuffle as no sequence spans partitions."""
    packed_df = pack_pieces(
        pieces.select("doc_id", "piece", "length", "ids"), capacity, shard_pieces
    )
    schema = (
        "sequence_id bigint, ids binary, doc_ids array<bigint>, lengths array<bigint>"
    )
    return packed_df.sortWithinPartitions(*_PLACEMENT_COLUMNS).mapInArrow(
        _assemble_sequences_task, schema
    )


class Bins:
    """Tracks the residual capacities of one shard's sequences."""

    def __init__(self, capacity: SequenceCapacity) -> None:
        self.capacity = capacity
        self.residuals = np.empty((0, 3), np.int64)

    def place(self, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Place ``count`` pieces of equal length and return their sequences and offsets; ties go to the older sequence.

        The best-fit sequence for one such piece remains the best fit for the next as long as it has room.
        Ranking the sequences once therefore gives the same result as placing the pieces one at a time.
        """
        if not 0 < length <= self.capacity.longest_piece():
            raise ValueError(
                f"a piece of {length} tokens does not suit {self.capacity}"
            )
        demand = np.array([length, 1, length**2])
        limits = self.capacity.limits()
        candidate_bins = np.flatnonzero(self.residuals[:, 0] >= length)
        ranked_bins = candidate_bins[
            np.argsort(
                self.capacity.slack(self.residuals[candidate_bins], demand),
                kind="stable",
            )
        ]
        free_slots = (self.residuals[ranked_bins] // demand).min(axis=1)
        if (num_unplaced := count - free_slots.sum()) > 0:
            slots_per_bin = (limits // demand).min()
            new_bins = len(self.residuals) + np.arange(
                math.ceil(num_unplaced / slots_per_bin)
            )
            self.residuals = np.vstack(
                [self.residuals, np.tile(limits, (len(new_bins), 1))]
            )
            ranked_bins = np.append(ranked_bins, new_bins)
            free_slots = np.append(free_slots, np.full(len(new_bins), slots_per_bin))
        used_slots = np.diff(np.minimum(counts_to_offsets(free_slots), count))
        assigned_bins = np.repeat(ranked_bins, used_slots)
        offsets = (
            self.capacity.tokens
            - self.residuals[assigned_bins, 0]
            + concat_ranges(np.zeros_like(used_slots), used_slots) * length
        )
        np.subtract.at(self.residuals, assigned_bins, demand)
        return assigned_bins, offsets


def _split_documents_task(
    tokenizer: SharedTokenizer, longest: int, batches: Batches
) -> Batches:
    for batch in tokenizer.encode(batches):
        ids = to_ragged_bytes(batch["ids"])
        token_counts = ids.counts // ID_BYTES
        piece_counts = -(-token_counts // longest)
        piece_indices = RaggedArray(
            concat_ranges(np.zeros_like(piece_counts), piece_counts), piece_counts
        )
        doc_indices = piece_indices.owners()
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices.values) * longest
        )
        lengths = np.minimum(ends, longest)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.values.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": RaggedArray(ids.values, lengths * ID_BYTES).to_binary(),
            }
        )


def _place(capacity: SequenceCapacity, batches: Batches) -> Batches:
    """Pack one shard. Rows must be sorted longest first, with ``sequence_id`` set to the shard's base id."""
    bins = Bins(capacity)
    for batch in batches:
        lengths, base_ids = columns_to_numpy(batch, ["length", "sequence_id"])
        bin_indices, offsets = np.empty((2, len(lengths)), np.int64)
        for run in find_equal_runs(lengths):
            bin_indices[run], offsets[run] = bins.place(
                int(lengths[run.start]), run.stop - run.start
            )
        passthrough = batch.drop_columns("sequence_id")
        yield passthrough.append_column(
            "sequence_id", base_ids + bin_indices
        ).append_column("offset", offsets)


def _assemble_sequences_task(batches: Batches) -> Batches:
    """Concatenate sorted pieces into sequences, buffering each batch's last sequence as it may continue in the next."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        last_run = find_equal_runs(np.asarray(pieces["sequence_id"]))[-1]
        pending = [pieces[last_run]]
        if last_run.start:
            yield _build_sequence_batch(pieces[: last_run.start])
    yield from map(_build_sequence_batch, pending)


def _build_sequence_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    sequence_ids, counts = np.unique(
        np.asarray(pieces["sequence_id"]), return_counts=True
    )
    offsets = counts_to_offsets(counts).astype(np.int32)
    ids = to_ragged_bytes(pieces["ids"])
    list_columns = [
        pa.ListArray.from_arrays(offsets, pieces[column])
        for column in ("doc_id", "length")
    ]
    concatenated_ids = binary_array(ids.values, counts_to_offsets(ids.counts)[offsets])
    return pa.record_batch(
        [sequence_ids, concatenated_ids, *list_columns],
        ["sequence_id", "ids", "doc_ids", "lengths"],
    )
