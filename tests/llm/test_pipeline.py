"""End-to-end tests for the corpus pipeline, plus per-stage tests on edge-case and empty input."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, find_connected_components
from tests.llm.test_jaccard import reference_similar_pairs, reference_shingle_sets
from tests.support import get_file_mtimes, collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, plain_ids
):
    plan = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    non_toxic, high_quality, deduplicated, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for before, after in [
        (docs, non_toxic),
        (non_toxic, high_quality),
        (high_quality, deduplicated),
        (deduplicated, mixed),
    ]:
        assert list(after.columns) == list(docs.columns)
        assert len(after.merge(before)) == len(after) < len(before)

    assert labels[labels.toxic == 1].doc_id.isin(non_toxic.doc_id).mean() < 0.25
    assert labels[labels.quality == 0].doc_id.isin(high_quality.doc_id).mean() < 0.05
    assert (
        labels[(labels.toxic == 0) & (labels.quality == 1)]
        .doc_id.isin(high_quality.doc_id)
        .mean()
        > 0.98
    )
    shingle_sets = reference_shingle_sets(
        list(zip(high_quality.doc_id, high_quality.text, strict=True)), 5
    )
    assert set(deduplicated.doc_id) == set(
        find_connected_components(
            shingle_sets, reference_similar_pairs(shingle_sets, 80)
        ).values()
    )
    assert set(plan.doc_id) == set(mixed.doc_id)

    sequence_rows = collect_sorted_rows(
        corpus_pipeline.read_sequences(spark, str(tmp_path)).select(
            "sequence_id", "ids"
        )
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequence_rows
    }
    tokens_by_doc = {}
    for piece in plan.sort_values(["doc_id", "piece"]).itertuples():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    assert tokens_by_doc == {
        doc.doc_id: plain_ids(doc.text) for doc in mixed.itertuples()
    }
    assert (
        max(map(len, sequences.values())) == 1024
        and sum(map(len, sequences.values())) == plan.length.sum()
    )


def test_resumed_run_skips_completed_stages_and_model_fits(
    spark, small_dir, sample_dir, tmp_path, monkeypatch
):
    failing_mock = Mock(side_effect=OSError("stopped"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(corpus_pipeline.QualityModel, "score", failing_mock)
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="no finished run"):
        corpus_pipeline.read_sequences(spark, str(tmp_path))
    toxicity_mtimes = get_file_mtimes(tmp_path / "toxicity")

    for fit_function_name in ("toxicity_model", "quality_model"):
        monkeypatch.setattr(corpus_pipeline, fit_function_name, failing_mock)
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
    completed_mtimes = get_file_mtimes(tmp_path)
    assert toxicity_mtimes and get_file_mtimes(tmp_path / "toxicity") == toxicity_mtimes
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
        == pieces
        and get_file_mtimes(tmp_path) == completed_mtimes
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name, stage
):
    assert stage(spark, no_docs, small_dir).collect() == []
    result_df = stage(spark, odd_docs, small_dir)
    if name == "packing":
        assert result_df.where("piece = 0").count() == len(EDGE_CASE_TEXTS)
        return
    output_rows = collect_sorted_rows(result_df)
    assert (
        result_df.dtypes == odd_docs.dtypes
        and output_rows
        and not Counter(output_rows) - Counter(collect_sorted_rows(odd_docs))
    )
    if name == "near_duplicates":
        assert [row[0] for row in output_rows] == [
            -(2**63),
            1,
            2,
            3,
            4,
            6,
            7,
            10,
            2**63 - 1,
        ]
