"""Tests for Hilbert curve nearest-neighbour search, compared with brute-force search."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import product
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from scorewright.llm import neighbours, queries
from scorewright.llm.curves import Curves, hilbert_keys
from scorewright.llm.neighbours import CurveSearch
from scorewright.runtime import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import read_rows, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Compute recall@k against exact neighbours, using every twentieth vector as a query."""
    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    true_pairs = {
        (query, hit)
        for query, hits in zip(query_ids, np.argsort(-scores)[:, :k], strict=True)
        for hit in hits
    }
    assert len(results) == len(true_pairs)
    return len(
        true_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(true_pairs)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_skips_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    rng = np.random.default_rng(0)
    valid_vectors = {
        vec_id: (rng.normal(size=3) * 3 ** (vec_id % 4)).astype("f").tolist()
        for vec_id in range(30)
    }
    valid_vectors |= {vec_id: [0.5, 0.25, 90.0] for vec_id in range(30, 45)} | {
        45: [7.0],
        46: [-1.0, 0.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=50),
        (None, [9.0] * 3),
        (46, [9.0] * 3),
        (0, valid_vectors[0]),
    ]
    df = with_clashing_columns(create_small_df(spark, rows, SCHEMA))

    expected = []
    for query_id, query in valid_vectors.items():
        candidates = sorted(
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(candidates[:5], start=1)
        ]
    assert (
        collect_sorted_rows(
            CurveSearch(k=5, curves=2, window=50, block_rows=8).search(df, df)
        )
        == expected
    )


def test_search_handles_fewer_than_k_vectors_and_empty_input(spark):
    two_row_df = create_small_df(spark, [(1, [1.0]), (2, [-2.0])], SCHEMA)
    empty_df = create_small_df(spark, [], SCHEMA)
    assert collect_sorted_rows(CurveSearch().search(two_row_df, two_row_df)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert (
        collect_sorted_rows(CurveSearch().search(two_row_df, empty_df))
        == collect_sorted_rows(CurveSearch().search(empty_df, two_row_df))
        == []
    )


def test_clustered_vectors_meet_recall_target_with_narrow_windows(
    spark, caplog, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 48))[
        rng.integers(200, size=8000)
    ] + 0.15 * rng.normal(size=(8000, 48))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("f")
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    with caplog.at_level(logging.INFO, "scorewright"):
        results = collect_sorted_rows(
            CurveSearch(k=10, block_rows=32).search(df, df.where("vec_id % 20 = 0"))
        )
    window, curves = caplog.records[-1].args
    assert recall(results, vectors, 10) >= 0.9
    assert curves * 2 * (window + 32) < len(vectors) / 4


@pytest.mark.parametrize("random_keys", [False, True], ids=["curves", "random keys"])
def test_only_hilbert_keys_prune_most_comparisons_for_unnormalised_vectors(
    spark, monkeypatch, random_keys
):
    rng = np.random.default_rng(2)
    captured_blocks = []
    original_blocks = CurveSearch._blocks
    vectors = rng.normal(size=(200, 48))[
        rng.integers(200, size=8000)
    ] + 0.15 * rng.normal(size=(8000, 48))
    vectors = (vectors * rng.lognormal(0, 0.7, (8000, 1))).astype("f")

    class RandomKeyCurves(Curves):
        def keys(self, vectors):
            return np.abs(vectors[:, :8] * 1e9).astype(np.int64) % 1009

    if random_keys:
        monkeypatch.setattr(neighbours, "Curves", RandomKeyCurves)
    monkeypatch.setattr(
        CurveSearch,
        "_blocks",
        lambda *args: captured_blocks.append(original_blocks(*args))
        or captured_blocks[0],
    )
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert (
        recall(
            collect_sorted_rows(CurveSearch().search(df, df.where("vec_id % 20 = 0"))),
            vectors,
            20,
        )
        >= 0.9
    )
    block_sizes = collect_sorted_rows(
        captured_blocks[0]
        .groupBy("block")
        .agg(F.sum("indexed"), count_if(col("indexed") == 0))
    )
    assert (
        sum(n_indexed * n_queries for _, n_indexed, n_queries in block_sizes)
        < 400 * 8000 / 4
    ) != random_keys


def test_sample_data_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)),
            vectors,
            20,
        )
        >= 0.9
    )
