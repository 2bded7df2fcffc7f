"""Test raking against textbook iterative proportional fitting, and samples against their target distributions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scorewright.llm import queries
from scorewright.llm.mixing import Mixture, TemperedTarget, with_tokens_and_topic
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus in which one source has half the rows and a different language distribution."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 3 = 0 THEN 'books' END AS source",
        "IF(id % 7 < 3 + 2 * (id % 2), 'de', 'en') AS lang",
        "int(id % 11 % 2) AS topic",
        "10 + id % 13 AS n_tokens",
    )


def test_rates_match_reference_raking_and_sample_meets_all_targets(
    corpus, as_on_a_cluster
):
    targets = {
        "source": {"web": 2, "books": 1, None: 2},
        "lang": TemperedTarget(0),
        "topic": {0: 0.4, 1: 0.6, 5: 9},
    }
    mixture = Mixture(targets, token_share=0.3, tolerance=1e-5)
    rates_df = mixture.rates(corpus)
    cells_pdf = rates_df.select("cell.*", "tokens", "rate").fillna("none").toPandas()
    shares_by_column = {
        "source": {"web": 0.4, "books": 0.2, "none": 0.4},
        "lang": {"de": 0.5, "en": 0.5},
        "topic": {0: 0.4, 1: 0.6},
    }
    token_budget = 0.3 * cells_pdf.tokens.sum()
    weights = cells_pdf.tokens.copy()
    for _ in range(50):
        for column, target_shares in shares_by_column.items():
            weights *= (
                token_budget
                * cells_pdf[column].map(target_shares)
                / weights.groupby(cells_pdf[column]).transform("sum")
            )
    assert np.allclose(cells_pdf.rate, weights / cells_pdf.tokens, atol=1e-5)

    sampled_pdf = mixture.sample(corpus, rates_df).fillna("none").toPandas()
    assert sampled_pdf.doc_id.is_unique
    for column, target_shares in shares_by_column.items():
        assert (
            sampled_pdf.groupby(column).n_tokens.sum() / token_budget
        ).to_dict() == pytest.approx(target_shares, abs=0.015)


def test_underrepresented_value_is_fully_sampled_and_unlisted_value_is_excluded(corpus):
    mixture = Mixture({"source": {"web": 1, "books": 1}})
    single_token_df = corpus.withColumn("n_tokens", lit(1))
    marginals_df = mixture.marginals(mixture.rates(single_token_df)).drop("column")
    assert_rows(
        marginals_df,
        [
            ("web", 2e4, 1e4, 1e4),
            ("books", 6667.0, 1e4, 6667.0),
            (None, 13333.0, 0.0, 0.0),
        ],
        1e-6,
    )


def test_sample_preserves_input_columns_and_drops_rows_without_tokens(odd_docs):
    annotated_df = with_tokens_and_topic(odd_docs, topics=4)
    sampled_df = Mixture(
        dict.fromkeys(["source", "lang", "topic"], TemperedTarget(1)), token_share=1
    ).sample(annotated_df)
    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_TEXTS
    ]
    expected = [
        (doc_id, count, 1.0, "extra", "extra")
        for doc_id, count in token_counts
        if count
    ]
    assert_rows(
        sampled_df.select("doc_id", "n_tokens", "probability", "rate", "cell"), expected
    )
    topics = dict(collect_sorted_rows(annotated_df.select("doc_id", "topic")))
    assert topics[1] is topics[4] is None and topics[7] == topics[8] in range(4)


def test_query_samples_half_the_tokens_without_python_udfs(spark, sample_dir):
    sampled_df = queries.mixed_documents(spark, sample_dir)
    assert not any(
        operator in get_physical_plan(sampled_df)
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    sampled_pdf = sampled_df.toPandas()
    assert sampled_pdf.n_tokens.sum() / (
        sampled_pdf.n_tokens / sampled_pdf.probability
    ).sum() == pytest.approx(0.5, abs=0.03)
    rates = sampled_pdf.groupby("lang").probability.mean()
    assert rates["en"] < 0.5 < rates["es"]
