"""Test the language model against reference counts, a reference softmax and held-out texts. All texts are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scorewright.llm import queries
from scorewright.llm.arrays import RaggedArray
from scorewright.llm.language_model import MaxentTrainer, tokenise_texts
from scorewright.llm.maxent import MaxentModel
from scorewright.llm.word_classes import WordClasses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, read_rows, collect_sorted_rows

SMALL_TRAINING_CONFIG = MaxentTrainer(
    vocabulary=40, branching=4, levels=9, bucket_range=(1, 1), steps=2
)


def plain_tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_metrics(
    training_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in plain_tokens(text))
    total = counts.total() + len(counts) + 1
    metrics = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in plain_tokens(text)]
        metrics.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((count + 1) / total) for count in token_counts),
            )
        )
    return metrics


def reference_choices(model: MaxentModel, text: str):
    """Yield the chosen child, hash buckets and child probabilities for each hierarchical softmax step in ``text``."""
    tokens, (_, num_buckets, branching) = (
        tokenise_texts(pa.array([text])),
        model.weights.shape,
    )
    for leaf, contexts in zip(
        model.classes.leaves_of(tokens.values), model.contexts(tokens).T, strict=True
    ):
        for choice in model.classes.paths_to(np.array([leaf])).values:
            class_id, child = divmod(int(choice), branching)
            buckets = [(context + class_id) % num_buckets for context in contexts]
            odds = model.classes.shares[class_id].astype(float)
            for pattern, bucket in enumerate(buckets):
                odds *= np.exp(model.weights[pattern, bucket])
            yield child, buckets, odds / odds.sum()


@pytest.mark.parametrize("words", [0, 1, 3, 4, 500])
def test_path_probabilities_multiply_to_word_probability(words):
    classes = WordClasses.build(
        np.arange(words),
        1000 / np.arange(1, words + 1),
        other_mass=7,
        branching=4,
        levels=9,
    )
    paths = classes.paths_to(classes.leaves_of(np.arange(words + 1)))
    products = [np.prod(classes.shares.flat[path]) for path in paths.rows()]
    assert products == pytest.approx(classes.masses / classes.masses.sum(), rel=1e-5)
    assert paths.counts[:words].tolist() == sorted(paths.counts[:words])


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_next_word_probabilities_sum_to_one(levels):
    rng = np.random.default_rng(0)
    classes = WordClasses.build(np.arange(30), np.arange(1, 31), 5, 4, levels)
    assert classes.paths_to(np.arange(31)).counts.max() == levels
    model = MaxentModel(
        classes,
        SMALL_TRAINING_CONFIG.patterns,
        rng.normal(size=(4, 101, 4)).astype("f"),
    )
    continuations = RaggedArray(
        np.array([[3, 99, 17, word] for word in range(31)]).ravel(), np.full(31, 4)
    )
    gains = model.gains(continuations) - model.gains(
        RaggedArray(np.array([3, 99, 17]), np.array([3]))
    )
    assert np.ptp(
        gains
    ) > 1 and 10**gains @ classes.masses / classes.masses.sum() == pytest.approx(1)


def test_context_hash_identifies_pattern_words_within_document_boundary():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=length)) for length in (0, 1, 2, 40, 0, 40)]
    model = MaxentModel(None, SMALL_TRAINING_CONFIG.patterns, np.empty((0, 1 << 30, 0)))
    for pattern, contexts in zip(
        model.patterns, model.contexts(tokenise_texts(pa.array(texts))), strict=True
    ):
        context_words = [
            tuple(tokens[pos - offset] if pos >= offset else None for offset in pattern)
            for tokens in map(plain_tokens, texts)
            for pos in range(len(tokens))
        ]
        assert (
            len(set(context_words))
            == len(set(contexts))
            == len(set(zip(context_words, contexts, strict=True)))
        )


def test_training_and_scoring_match_reference(spark):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(30)]
    model = SMALL_TRAINING_CONFIG.fit(documents(spark, rows))
    step_by_id = dict(
        collect_sorted_rows(
            spark.range(len(rows)).selectExpr(
                "id", f"pmod(xxhash64(id), {SMALL_TRAINING_CONFIG.steps})"
            )
        )
    )

    reference = replace(model.maxent, weights=np.zeros(model.maxent.weights.shape))
    visits = np.zeros(reference.weights.shape)
    for step in range(SMALL_TRAINING_CONFIG.steps):
        gradient = np.zeros(reference.weights.shape)
        for text in (text for doc_id, text in rows if step_by_id[doc_id] == step):
            for child, buckets, probs in reference_choices(reference, text):
                for pattern, bucket in enumerate(buckets):
                    gradient[pattern, bucket] += (
                        np.eye(SMALL_TRAINING_CONFIG.branching)[child] - probs
                    )
                    visits[pattern, bucket] += 1
        reference.weights[:] += SMALL_TRAINING_CONFIG.move(gradient, visits)
    np.testing.assert_allclose(model.maxent.weights, reference.weights, atol=1e-5)

    counts = dict(collect_sorted_rows(model.counts))
    classes = reference.classes

    def reference_score(text: str) -> float:
        oov_words = [
            word
            for word in tokenise_texts(pa.array([text])).values
            if word not in classes.words
        ]
        oov_log_prob = sum(
            math.log10((counts.get(word, 0) + 1) / classes.masses[-1])
            for word in oov_words
        )
        return oov_log_prob + sum(
            math.log10(probs[child])
            for child, _, probs in reference_choices(reference, text)
        )

    eval_rows = [*rows[:3], (90, generate_text(90, 5000)), (91, "")]
    expected = [(doc_id, reference_score(text)) for doc_id, text in eval_rows]
    assert_rows(
        model.score(documents(spark, eval_rows)).select("doc_id", "score"),
        expected,
        tolerance=1e-3,
    )


def test_learns_word_order_including_skip_grams(spark):
    def generate_phrases(seed: int, shift: int) -> str:
        rng = random.Random(seed)
        numbers = rng.choices(range(6), k=40)
        return " ".join(
            f"open{n} x{rng.randrange(10**6)} close{(n + shift) % 6}" for n in numbers
        )

    model = MaxentTrainer().fit(
        documents(
            spark, [(doc_id, generate_phrases(doc_id, 0)) for doc_id in range(200)]
        )
    )
    scores_df = model.score(
        documents(spark, [(0, generate_phrases(900, 0)), (1, generate_phrases(900, 1))])
    )
    (_, base_score, matched_score), (_, _, mismatched_score) = collect_sorted_rows(
        scores_df.select("doc_id", "base_score", "score")
    )
    assert matched_score > base_score + 40 and matched_score > mismatched_score + 20


def test_counts_are_exact_for_edge_cases_and_out_of_vocabulary_words(
    odd_docs, spark, as_on_a_cluster
):
    model = SMALL_TRAINING_CONFIG.fit(odd_docs)
    rows = [*EDGE_CASE_TEXTS, (11, "ONE Ünknown " * 3000)]
    scores_df = model.score(documents(spark, rows))
    assert_rows(
        scores_df.drop("score"),
        reference_metrics([text for _, text in EDGE_CASE_TEXTS], rows),
        tolerance=1e-6,
    )
    assert scores_df.where("score < 0").count() == len(rows)
    assert model.counts.count() > 100 * len(model.maxent.classes.words)


def test_fit_and_score_handle_empty_input(odd_docs, no_docs):
    model = SMALL_TRAINING_CONFIG.fit(no_docs)
    assert model.score(no_docs).collect() == []
    assert_rows(
        model.score(odd_docs),
        [(*row, 0.0) for row in reference_metrics([], EDGE_CASE_TEXTS)],
    )


def test_bucket_count_scales_with_corpus_size_up_to_maximum():
    assert [MaxentTrainer().buckets(1 << power) for power in (0, 28, 32, 60)] == [
        1 << 15,
        1 << 17,
        1 << 19,
        1 << 20,
    ]


def test_held_out_documents_are_excluded_from_training_and_beat_unigram_baseline(
    spark, sample_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    expected = sorted(
        reference_metrics(
            [text for doc_id, text in rows if doc_id not in held_out_ids], rows
        )
    )
    scores_pdf = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(
        scores_pdf[["doc_id", "n_tokens", "n_known", "base_score"]],
        expected,
        rtol=1e-10,
    )
    assert set(scores_pdf.doc_id[scores_pdf.held_out]) == held_out_ids
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (scores_pdf.score > scores_pdf.base_score)[scores_pdf.held_out].mean() > 0.9
