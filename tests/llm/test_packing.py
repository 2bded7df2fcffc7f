"""Tests for vector best-fit packing, using a sequential reference implementation and exact round trips."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scorewright.llm import queries
from scorewright.llm.packing import (
    Bins,
    SequenceCapacity,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_and_assemble,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, read_rows, session_settings, collect_sorted_rows


def pack_sequentially(
    lengths: list[int], capacity: SequenceCapacity
) -> list[tuple[int, int]]:
    residuals, placements = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidate_bins = [
            bin_id
            for bin_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not candidate_bins:
            candidate_bins = [len(residuals)]
            residuals.append(capacity.limits())
        best_bin = min(
            candidate_bins,
            key=lambda bin_id: capacity.slack(residuals[bin_id][None], demand)[0],
        )
        placements.append((best_bin, capacity.tokens - residuals[best_bin][0]))
        residuals[best_bin] -= demand
    return placements


def pack_by_runs(
    lengths: list[int], capacity: SequenceCapacity
) -> list[tuple[int, int]]:
    bins = Bins(capacity)
    return [
        placement
        for run in Counter(lengths).items()
        for placement in zip(*bins.place(*run), strict=True)
    ]


def reference_chunks(
    doc_id: int | None, ids: list[int], max_length: int
) -> list[tuple]:
    ends = list(range(len(ids), 0, -max_length))[::-1]
    spans = enumerate(zip([0, *ends], ends))
    id_array = np.array(ids, "<u4")
    return [
        (doc_id, piece, start, end - start, id_array[start:end].tobytes())
        for piece, (start, end) in spans
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [(64, None, None), (64, 3, None), (64, 5, 1700)])
def test_batched_placement_matches_sequential_placement(limits, rule):
    lengths = sorted(random.Random(1).choices(range(1, 41), k=400), reverse=True)
    capacity = SequenceCapacity(*limits, weights=(1, 0.5, 2), rule=rule)
    assert pack_by_runs(lengths, capacity) == pack_sequentially(lengths, capacity)


def test_weights_determine_best_fit_sequence():
    # After placing 14 and 8 + 8, the first sequence has less attention budget left and the second has fewer tokens left.
    assert pack_by_runs([14, 8, 8, 3], SequenceCapacity(20, weights=(1, 0, 0)))[-1] == (
        1,
        16,
    )
    assert pack_by_runs([14, 8, 8, 3], SequenceCapacity(20, weights=(0, 0, 1)))[-1] == (
        0,
        14,
    )


def test_rejects_invalid_limits_and_oversized_pieces():
    with pytest.raises(ValueError, match="positive limits"):
        SequenceCapacity(10, documents=0)
    with pytest.raises(ValueError, match="does not suit"):
        Bins(SequenceCapacity(10, attention=50)).place(8, 1)


def test_edge_case_documents_are_packed_losslessly_within_limits(
    spark, odd_docs, plain_ids
):
    capacity = SequenceCapacity(tokens=128, documents=3, attention=100**2 + 20**2)
    pieces_df = split_into_pieces(
        odd_docs, queries.load_corpus_tokenizer(spark), capacity
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("stale"), "note": lit("kept")}),
        capacity,
        shard_pieces=500,
    )
    expected = [
        piece
        for doc_id, text in EDGE_CASE_TEXTS
        for piece in reference_chunks(doc_id, plain_ids(text), 101)
    ]
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, "kept") for piece in expected],
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), capacity, shard_pieces=500)
    ) == collect_sorted_rows(packed_df.drop("note"))

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in sequences.values():
        assert len(row.ids) == 4 * sum(row.lengths)
        assert (
            np.array([sum(row.lengths), len(row.lengths), sum(np.square(row.lengths))])
            <= capacity.limits()
        ).all()
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert {
            row.sequence_id: row
            for row in pack_and_assemble(pieces_df, capacity, 500).collect()
        } == sequences


def test_sample_data_sequence_count_is_near_lower_bound(spark, sample_dir, plain_ids):
    plan_df = queries.packed_documents(spark, sample_dir)
    docs = read_rows(sample_dir, "documents")
    pieces = [
        piece
        for row in docs
        for piece in reference_chunks(row["doc_id"], plain_ids(row["text"]), 1024)
    ]
    assert_rows(
        plan_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    token_counts = [
        total
        for _, total in collect_sorted_rows(
            plan_df.groupBy("sequence_id").sum("length")
        )
    ]
    assert max(token_counts) == 1024 and len(token_counts) <= 1.02 * math.ceil(
        sum(token_counts) / 1024
    )


def test_packed_sequences_contain_every_piece_and_respect_all_limits(
    spark, sample_dir, plain_ids
):
    sequences = queries.packed_sequences(spark, sample_dir).collect()
    piece_counts = Counter()
    for row in sequences:
        parts = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        piece_counts.update(
            zip(row.doc_ids, (part.tobytes() for part in parts), strict=True)
        )
        assert row[1:4] == (
            len(row.ids) // 4,
            len(parts),
            sum(len(part) ** 2 for part in parts),
        )
    docs = read_rows(sample_dir, "documents")
    pieces = [
        piece
        for row in docs
        for piece in reference_chunks(row["doc_id"], plain_ids(row["text"]), 512)
    ]
    assert piece_counts == Counter((doc_id, ids) for doc_id, *_, ids in pieces)
    utilisation = (
        np.array([row[1:4] for row in sequences]) / queries.LIMITED_SEQUENCE.limits()
    )
    assert (
        utilisation.max() == 1
        and utilisation.max(axis=0).min() > 0.999
        and utilisation[:, 0].mean() > 0.85
    )


def test_empty_input_returns_no_pieces(no_docs):
    assert queries.packing_plan(no_docs).collect() == []
