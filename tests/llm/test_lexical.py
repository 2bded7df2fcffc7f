"""Test lexical search against brute-force BM25 scoring in plain Python. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from scorewright.llm import queries
from scorewright.llm.arrays import RaggedArray
from scorewright.llm.lexical import Bm25, CorpusStats, LexicalSearch
from scorewright.llm.tiles import TopKScores, Postings, exact_inner_products
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_min_text_per_id,
    generate_text,
    run_reference_query,
)
from tests.support import assert_rows

DOCS = [
    *EDGE_CASE_TEXTS,
    *((100 + i, generate_text(i % 40, 30)) for i in range(200)),
    (11, "?!"),
    (12, "ÄB_c-3\x7f"),
]
ITEMS = [
    *enumerate(
        [
            None,
            "",
            "...",
            "nowhere",
            "ONE one",
            "äb ÄB C 3",
            "漢字 it",
            generate_text(7, 30),
            LONG_TEXT,
        ]
    ),
    (20, generate_text(8, 9)),
    (20, generate_text(9, 9)),
    (None, generate_text(3, 9)),
]


def reference_matches(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str) -> Counter:
        return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    terms_by_doc = {
        doc_id: count_terms(text)
        for doc_id, text in get_min_text_per_id(docs).items()
        if count_terms(text)
    }
    doc_freqs = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    total_length = sum(map(Counter.total, terms_by_doc.values()))

    def bm25_score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 25 + 75 * doc_terms.total() * len(terms_by_doc) // total_length
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(terms_by_doc) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in doc_terms
        }
        return sum(
            query_terms[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + 8 * length_norm))
            for term, tf in doc_terms.items()
        )

    matches = []
    for item_id, query_terms in (
        (item_id, count_terms(text))
        for item_id, text in get_min_text_per_id(items).items()
    ):
        ranked = sorted(
            (-bm25_score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in terms_by_doc.items()
        )[:k]
        matches += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(ranked, start=1)
            if negated_score
        ]
    return matches


def make_items_df(spark, rows: list[tuple]):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "search",
    [
        LexicalSearch(),
        LexicalSearch(k=3, block_bytes=400, tile_items=2, tile_docs=7, tile_terms=50),
    ],
)
def test_search_matches_brute_force_regardless_of_block_and_tile_sizes(spark, search):
    matches_df = search.search(documents(spark, DOCS), make_items_df(spark, ITEMS))
    assert matches_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(matches_df, reference_matches(DOCS, ITEMS, search.k))


def test_inner_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    weights = rng.integers(2**33, size=(3, 500))
    impacts = rng.integers(10**6, size=(4, 500))
    items, docs = (
        Postings.of(
            np.arange(len(rows)),
            RaggedArray(np.tile(range(500), len(rows)), np.full(*rows.shape)),
            rows.ravel(),
        )
        for rows in (weights, impacts)
    )
    expected = (weights.astype(object) @ impacts.T.astype(object)).tolist()
    assert exact_inner_products(items, docs, tile_terms=256).tolist() == expected
    assert (weights.astype(float) @ impacts.T).astype(np.int64).tolist() != expected


def test_length_norm_does_not_overflow_for_long_document_in_large_corpus():
    impacts = Bm25().impacts(
        RaggedArray(np.array([5000]), np.array([1])),
        np.array([10**8]),
        CorpusStats(10**11, 10**14),
    )
    assert impacts.tolist() == [10**9 * 5000 // (1000 * 5000 + 8 * (25 + 75 * 10**5))]


def test_top_k_breaks_ties_by_smallest_id_across_and_within_tiles():
    rng = np.random.default_rng(1)
    top_k = TopKScores(items=5, k=4)
    scores = rng.integers(3, size=(5, 90))
    ids = rng.permutation(90) - 40
    for tile in np.split(np.arange(90), [2, 50]):
        top_k.offer(scores[:, tile], ids[tile])
    assert top_k.ids.tolist() == [sorted(ids[row == 2])[:4] for row in scores]


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (DOCS, []), (DOCS[:3], ITEMS), (DOCS, ITEMS[:3])]
)
def test_returns_no_matches_when_either_side_has_no_terms(spark, docs, items):
    assert (
        LexicalSearch()
        .search(documents(spark, docs), make_items_df(spark, items))
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query("lexical_matches", "documents benchmark", sample_dir)
    assert_rows(queries.lexical_matches(spark, sample_dir), expected)
