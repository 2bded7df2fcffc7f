"""Test the Jaccard join and its underlying graph algorithms against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import chain, combinations, pairwise
from operator import eq

import pytest
from pyspark.sql.functions import array, col, explode, lit

from scorewright.llm import queries
from scorewright.llm.components import connected_components
from scorewright.llm.jaccard import JaccardJoin
from scorewright.llm.linking import SimilarityLinker
from scorewright.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_min_text_per_id,
    generate_text,
    find_connected_components,
    run_reference_query,
)
from tests.support import assert_rows, collect_sorted_rows


def generate_near_duplicate_texts() -> list[tuple[int, str]]:
    """Generate clusters of incrementally edited texts, short texts from a three-word vocabulary, and edge cases."""
    rng, texts = random.Random(3), []
    for cluster_id, length in enumerate([6, 12, 25, 60, 200]):
        versions = [
            generate_text(cluster_id, length).split()
            + generate_text(99, length // 3).split()
        ]
        for _ in range(30):
            words = list(rng.choice(versions))
            pos = rng.randrange(length)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["x", "y", "z"], k=rng.randrange(2)
            )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [" ".join(rng.choices("aAbc", k=rng.randrange(9))) for _ in range(80)]
    rng.shuffle(texts)
    return [*enumerate(texts, start=100), *EDGE_CASE_TEXTS]


TEXTS = generate_near_duplicate_texts()


def reference_shingle_sets(texts: list[tuple], width: int) -> dict[int, frozenset]:
    def extract_shingles(text: str) -> frozenset:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        return frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )

    return {
        doc_id: extract_shingles(text)
        for doc_id, text in sorted(get_min_text_per_id(texts).items())
    }


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        (left_id, right_id)
        for left_id, right_id in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[left_id], shingle_sets[right_id])
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(words=3, percent=90, boundary=0),
        JaccardJoin(words=2, percent=50, boundary=9, tile_postings=4),
        JaccardJoin(words=3, percent=75, subset_size=3, boundary=12),
    ],
    ids=["all large", "mixed", "triples"],
)
def test_finds_all_similar_pairs_of_distinct_sets_on_both_sides_of_size_boundary(
    spark, join
):
    shingle_sets = reference_shingle_sets(TEXTS, join.words)
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    pairs_df, members_df = join.pairs(documents(spark, TEXTS))
    assert_rows(
        pairs_df,
        reference_similar_pairs(
            {
                doc_id: shingles
                for doc_id, shingles in shingle_sets.items()
                if min_id_by_set[shingles] == doc_id
            },
            join.percent,
        ),
    )
    assert_rows(
        members_df,
        [
            (doc_id, len(shingles), min_id_by_set[shingles] if shingles else doc_id)
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_components_match_brute_force(spark, as_on_a_cluster):
    shingle_sets = reference_shingle_sets(TEXTS, 3)
    components = find_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets, 80)
    )
    groups_df = JaccardJoin(words=3, percent=80, tile_postings=4).groups(
        documents(spark, TEXTS)
    )
    assert_rows(
        groups_df.drop("representative_id"),
        [
            (doc_id, len(shingles), components[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["copies and odd rows", "no rows"])
def test_link_counts_match_brute_force(spark, texts):
    shingle_sets = reference_shingle_sets(texts, 3)
    expected_counts = Counter(
        chain.from_iterable(reference_similar_pairs(shingle_sets, 80))
    )
    counts_df = JaccardJoin(words=3, percent=80).link_counts(documents(spark, texts))
    assert_rows(
        counts_df.select("doc_id", "n_links"),
        [(doc_id, expected_counts[doc_id]) for doc_id in shingle_sets],
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []

    def verify_spy(
        linker: SimilarityLinker, pairs_df, verify=SimilarityLinker._verified
    ):
        pair_counts.append(pairs_df.count())
        return verify(linker, pairs_df)

    monkeypatch.setattr(SimilarityLinker, "_verified", verify_spy)
    return pair_counts


def test_merges_group_split_across_two_leaders_without_cross_joining_halves(
    spark, compared
):
    # The two longest posting lists each hold one half of the items; the other three span both halves.
    items_df = spark.range(600).withColumn("value", lit(0))
    key_col = explode(array(col("id") % 2, 2 + col("id") % 3)).alias("key")
    postings_df = items_df.select("id", key_col).selectExpr(
        "*", "1 AS size", "1 AS reach", "true AS probes", "1 AS votes"
    )
    assert_rows(
        SimilarityLinker(postings_df, items_df, eq).components(),
        [(item_id, 0) for item_id in range(1, 600)],
    )
    assert sum(compared) < 2 * 600


def test_large_near_duplicate_group_takes_one_comparison_per_member(spark, compared):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(7, 120)} visitor {doc_id % 600}")
            for doc_id in range(900)
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.schema == docs_df.schema and collect_sorted_rows(
        deduplicated_df.select("doc_id")
    ) == [(0,)]
    assert sum(compared) == 599


def test_size_boundary_is_cost_crossover_between_subsets_and_scans(spark):
    def compute_boundary(posting_list_length: int, same_shingles: bool) -> int:
        prefixes = [
            (
                [
                    {
                        "sets": posting_list_length,
                        "shingle": pos + 100 * set_id * (not same_shingles),
                    }
                    for pos in range(width)
                ],
            )
            for set_id, width in enumerate([3, 8, 40] * 100)
        ]
        schema = "front array<struct<sets: bigint, shingle: bigint>>"
        return JaccardJoin()._cheapest_boundary(
            create_small_df(spark, prefixes, schema)
        )

    assert [
        compute_boundary(2, False),
        compute_boundary(100, False),
        compute_boundary(1000, False),
        compute_boundary(300, True),
    ] == [0, 8, 40, 0]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query("shingle_components", "documents", sample_dir)
    assert_rows(queries.shingle_components(spark, sample_dir), expected)
    assert any(
        component != representative for *_, component, representative in expected
    )


def test_connected_components_handles_long_path_and_hub_across_tasks(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (1000, 9999),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(spark, edges, "left bigint, right bigint"), links_per_task=120
    )
    assert_rows(
        components_df,
        [
            (node, component)
            for node, component in components.items()
            if node != component
        ],
    )
