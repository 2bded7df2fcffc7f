"""Test hard negative mining against brute-force scoring in plain Python, and the one-bit quantisation bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scorewright.llm import queries
from scorewright.llm.bit_codes import QuantisedQuery, Quantiser
from scorewright.llm.negatives import AnchorSearch, NegativeMiner, Shard, ScoreWindow
from scorewright.runtime import create_small_df
from tests.llm.corpus import CLASHING_COLUMNS, run_reference_query
from tests.support import assert_rows, session_settings

INVALID_ROWS = [
    (None, [1.0], 0),
    (900, None, 0),
    (910, [1.0], None),
    (920, [1.0, None], 1),
    (930, [math.nan], 1),
    (940, [-math.inf], 1),
    (950, [1e30], 1),
]


def embeddings(spark, rows: list[tuple]):
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS if name != "label"}
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns(extra_columns).repartition(3)


def reference_negatives(rows: list[tuple], anchor_every: int) -> list[tuple]:
    quantised_rows = sorted(
        (
            (vec_id, [math.floor(256 * x) for x in vector], label)
            for vec_id, vector, label in rows
        ),
        reverse=True,
    )
    vectors = {vec_id: vector for vec_id, vector, _ in quantised_rows}
    labels = {vec_id: label for vec_id, _, label in quantised_rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_every == 0):
        scores = {
            vec_id: sum(map(int.__mul__, vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            set(vectors) - {anchor},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:5]:
            negatives = [
                vec_id for vec_id in ranked if labels[vec_id] != labels[anchor]
            ]
            hard_negatives = [
                vec_id
                for vec_id in negatives
                if 80 * scores[positive]
                <= 100 * scores[vec_id]
                <= 100 * scores[positive]
            ]
            triplets += [
                (anchor, positive, n + 1, vec_id, scores[positive], scores[vec_id])
                for n, vec_id in enumerate(hard_negatives[:5])
            ]
    return triplets


@pytest.mark.parametrize("layers", [1, 3])
@pytest.mark.parametrize("width", [1, 5, 64, 200])
def test_inner_products_lie_within_error_bounds(width, layers):
    rng = np.random.default_rng(width)
    quantiser = Quantiser.draw(width, layers, seed=0)
    random_vectors = (
        rng.normal(size=(300, width)) * 10 ** rng.uniform(0, 7, (300, 1))
    ).astype(np.int64)
    inverse_rotation = quantiser.rotations[0].T
    code_aligned_vectors = (
        np.sign(rng.normal(size=(5, len(inverse_rotation)))) @ inverse_rotation * 1e7
    ).astype(int)
    vectors = np.vstack(
        [
            random_vectors,
            -random_vectors[:9],
            code_aligned_vectors,
            np.eye(2, width, dtype=int),
            np.zeros((1, width), int),
        ]
    )
    codes = quantiser.encode(vectors)
    for query in vectors:
        quantised_query = quantiser.probe(query)
        bounds = None
        centres, radii = quantised_query.intervals(codes)
        assert np.all(
            (centres - radii <= vectors @ query) & (vectors @ query <= centres + radii)
        )
        for depth, layer in enumerate(codes.layers()):
            bounds = quantised_query.narrow(bounds, depth, [layer])
            assert np.all(np.abs(vectors @ query - bounds.centres) <= bounds.radii)


@pytest.mark.parametrize(
    ("between", "within", "layers"), [(30, 6, 1), (0, 30, 4)], ids=["clustered", "even"]
)
def test_bit_codes_prune_most_rows(between, within, layers):
    rng = np.random.default_rng(0)
    quantiser = Quantiser.draw(64, layers, seed=1)
    vectors = between * rng.normal(size=(50, 64)).repeat(
        200, axis=0
    ) + within * rng.normal(size=(10_000, 64))
    vectors = (256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        int
    )
    shard = Shard(np.arange(10_000), vectors, quantiser.encode(vectors))
    scores = vectors @ vectors[0]
    max_score = int(np.sort(scores)[-5])
    search = AnchorSearch(
        quantiser, vectors[0], [ScoreWindow(0, max_score * 8 // 10, max_score)], k=5
    )
    assert len(search.survivors(shard, shard.ids)) < 1000
    for rows in np.split(shard.ids, [2, 90, 5000]):
        search.offer(shard, rows)
    assert [hit[-1] for hit in search.hits()] == sorted(
        scores[scores <= max_score], reverse=True
    )[:5]


def test_deeper_layers_are_read_only_for_unpruned_rows(monkeypatch):
    rng = np.random.default_rng(0)
    quantiser = Quantiser.draw(256, 4, seed=1)
    narrow = QuantisedQuery.narrow
    rows_read = []
    vectors = (
        30 * rng.normal(size=(50, 256)).repeat(100, axis=0)
        + 6 * rng.normal(size=(5000, 256))
    ).astype(int)

    def narrow_spy(quantised_query, bounds, depth, layers):
        rows_read.extend(len(layer.alignments) for layer in layers)
        return narrow(quantised_query, bounds, depth, layers)

    monkeypatch.setattr(QuantisedQuery, "narrow", narrow_spy)
    search = AnchorSearch(quantiser, vectors[0], [ScoreWindow(0, 0, 2**62)], k=5)
    search.offer(
        Shard(np.arange(5000), vectors, quantiser.encode(vectors)), np.arange(5000)
    )
    assert rows_read[0] == 5000 and sum(rows_read[1:]) <= 300
    assert [hit[-1] for hit in search.hits()] == sorted(
        vectors @ vectors[0], reverse=True
    )[:5]


@pytest.mark.parametrize(
    "miner",
    [NegativeMiner(), NegativeMiner(block_bytes=50_000)],
    ids=["one block", "four"],
)
def test_negatives_match_brute_force(spark, as_on_a_cluster, miner):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, (rng.integers(-3, 4, 6) / 200).tolist(), int(rng.integers(4)))
        for vec_id in range(-20, 280)
    ]
    rows += [(vec_id, [0.02] * 6, vec_id % 3) for vec_id in range(300, 450)]
    rows += [
        (500, [0.0] * 6, 0),
        (510, [], 1),
        (520, [0.01], 2),
        (530, [0.01] * 9, 3),
        (2**63 - 1, [0.02] * 6, 1),
    ]
    rows += [
        (600, [0.01] * 6, 7),
        (601, [-0.01] * 6, 7),
        (610, [0.01] * 6, 8),
        rows[20],
        (10, [-1.0] * 6, rows[30][2]),
    ]
    embeddings_df = embeddings(spark, rows + INVALID_ROWS)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        negatives_df = miner.mine(embeddings_df, embeddings_df.where("vec_id % 10 = 0"))
    assert_rows(negatives_df, reference_negatives(rows, anchor_every=10))


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1 / 256], 0),
        (1, [101 / 256], 0),
        *((vec_id, [vec_id / 256], 1) for vec_id in (80, 81, 101, 102)),
    ]
    embeddings_df = embeddings(spark, rows)
    negatives_df = NegativeMiner().mine(
        embeddings_df, embeddings_df.where("vec_id = 0")
    )
    assert_rows(negatives_df, [(0, 1, 1, 101, 101, 101), (0, 1, 2, 81, 101, 81)])


@pytest.mark.parametrize(
    ("rows", "anchors"),
    [([], []), ([(1, [1.0], 0)], INVALID_ROWS), ([], [(1, [1.0], 0)])],
)
def test_returns_no_negatives_without_rows_or_valid_anchors(spark, rows, anchors):
    assert (
        NegativeMiner()
        .mine(embeddings(spark, rows), embeddings(spark, anchors))
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.hard_negatives(spark, sample_dir),
        run_reference_query("hard_negatives", "embeddings", sample_dir),
    )
