"""Train a maximum-entropy language model on a full corpus and score texts by their likelihood.

Spark aggregates token counts into a table that grows with the corpus. The most frequent words each get a leaf in a
word-class tree; all other words share one leaf, within which probabilities come from their exact counts. The n-gram and
skip-gram feature weights are trained in synchronous steps: tasks compute partial gradients, a shuffle aggregates them,
and the updated weights are rebroadcast. Each training text is used in exactly one step, and texts are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from scorewright.llm.arrays import (
    WORD_SLICE_BYTES,
    Batches,
    RaggedArray,
    to_ragged_bytes,
    columns_to_numpy,
    counts_to_offsets,
    release_memory,
    slice_by_bytes,
    use_small_batches,
)
from scorewright.llm.maxent import MaxentModel, unpack_gradient
from scorewright.llm.word_classes import WordClasses
from scorewright.llm.words import EMPTY_WORD_HASH, hash_whitespace_words
from scorewright.operators.joins import lookup_join
from scorewright.runtime import stash

_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_mass double, gain double, rare array<bigint>"
)
# Flush threshold for buffered tokens, low enough that float32 accumulators do not lose counts.
_MAX_BUFFERED_TOKENS = 1 << 21
# Gradients are shuffled in stripes of this many values. The bucket count per pattern is a multiple of it.
_STRIPE_SIZE = 1 << 13
# The number of contexts frequent enough to learn from grows roughly with the square root of the token count.
_BUCKETS_PER_ROOT = 8
# On a large corpus each task reads about this many tokens per bucket, so its gradient is smaller than its input text.
_TOKENS_PER_BUCKET = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``(word, count)`` table over ``train_tokens`` training tokens, plus the maxent weights."""

    counts: DataFrame
    train_tokens: int
    smoothing: float
    maxent: MaxentModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``(doc_id, text)`` row.

        ``score`` is the log10 probability of the full text, including its end-of-text token; ``base_score`` is the same
        using only the smoothed unigram counts. Both map all out-of-vocabulary words to a single unknown word, and
        ``n_known`` counts the remaining tokens. A null or blank text consists of just the end-of-text token.
        Rows are scored independently, even if ``doc_id`` is null or duplicated. Other columns are dropped, and empty
        input yields empty output. Of the text, only rare words are shuffled.
        """
        use_small_batches(docs.sparkSession)
        broadcast = docs.sparkSession.sparkContext.broadcast
        model_factory = partial(
            _rebuild_model,
            broadcast(vars(self.maxent.classes)),
            self.maxent.patterns,
            broadcast(self.maxent.weights),
        )
        scored = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            partial(_score_batches, model_factory), _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = stash(scored.withColumn("row", monotonically_increasing_id()))
        rare_counts = lookup_join(
            partial_scores.select("row", explode("rare").alias("word")),
            self.counts,
            ["word"],
            "row",
        )
        rare_stats = rare_counts.groupBy("row").agg(
            count_if(col("count").isNull()).alias("n_unknown"),
            F.sum(log10(zeroifnull("count") + self.smoothing)).alias("rare_log_mass"),
        )
        log_total = math.log10(self.maxent.classes.masses.sum())
        base_score = (
            col("log_mass") + zeroifnull("rare_log_mass") - col("n_tokens") * log_total
        )
        # Force a sort-merge join: the planner underestimates row counts after explode and would broadcast the aggregate.
        return partial_scores.join(rare_stats.hint("merge"), "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


@dataclass(frozen=True)
class MaxentTrainer:
    """Trainer and hyperparameters for the maximum-entropy language model.

    The default ``patterns`` are bigrams, trigrams, and skip-grams that skip one and two words. The ``vocabulary`` most
    frequent words are arranged in classes of ``branching`` members, which must be even. Features apply to the first
    ``levels`` levels of the class tree; deeper levels use only the counts, with additive ``smoothing``. The bucket
    count per pattern grows with the corpus within ``bucket_range``. Its upper bound and ``vocabulary`` cap the
    broadcast size, at 140 MB by default.

    Texts are hash-partitioned by ``doc_id`` into ``steps`` batches. Each step updates a weight by ``rate`` times its
    gradient divided by its curvature, clipped to ``longest_move``. Curvature is estimated from the bucket's cumulative
    visit count plus ``prior_visits``. Up to rounding, the model does not depend on the input partitioning.
    """

    patterns: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    vocabulary: int = 1 << 17
    branching: int = 8
    levels: int = 3
    smoothing: float = 1.0
    bucket_range: tuple[int, int] = (1 << 15, 1 << 20)
    steps: int = 4
    rate: float = 0.5
    prior_visits: float = 100.0
    longest_move: float = 0.6

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on all ``(doc_id, text)`` rows, including duplicates and null ids. Other columns are ignored.

        Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; a null text is
        treated as empty. With no training rows, all words are unknown and every text has probability 1.
        """
        use_small_batches(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            _count, "word bigint, count bigint"
        )
        counts = stash(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        top_words = (
            counts.orderBy(desc("count"), "word").limit(self.vocabulary).toArrow()
        )
        words, word_counts = columns_to_numpy(top_words, ["word", "count"])
        other_mass = (
            n_tokens
            - word_counts.sum()
            + self.smoothing * (n_distinct - len(words) + 1)
        )
        classes = WordClasses.build(
            words, word_counts + self.smoothing, other_mass, self.branching, self.levels
        )
        maxent = MaxentModel(
            classes, self.patterns, self._learn(docs, classes, n_tokens)
        )
        return LanguageModel(counts, n_tokens, self.smoothing, maxent)

    def buckets(self, n_tokens: int) -> int:
        """Return the number of hash buckets per pattern for a corpus of ``n_tokens`` tokens."""
        return _STRIPE_SIZE * math.ceil(
            np.clip(_BUCKETS_PER_ROOT * math.sqrt(n_tokens), *self.bucket_range)
            / _STRIPE_SIZE
        )

    def move(self, gradient: np.ndarray, visits: np.ndarray) -> np.ndarray:
        """Compute a damped Newton update. The curvature estimate assumes class members are about equally likely."""
        curvature = (visits + self.prior_visits) / self.branching
        return np.clip(
            self.rate * gradient / curvature, -self.longest_move, self.longest_move
        )

    def _learn(
        self, docs: DataFrame, classes: WordClasses, n_tokens: int
    ) -> np.ndarray:
        sc = docs.sparkSession.sparkContext
        n_buckets = self.buckets(n_tokens)
        tasks_per_core = math.ceil(
            n_tokens
            / (self.steps * _TOKENS_PER_BUCKET * n_buckets * sc.defaultParallelism)
        )
        classes_bc = sc.broadcast(vars(classes))
        shape = (len(self.patterns), n_buckets, self.branching)
        weights = np.zeros(shape, np.float32)
        total_visits = 0
        for step in range(self.steps if n_tokens else 0):
            batch = docs.where(
                pmod(xxhash64("doc_id"), lit(self.steps)) == step
            ).select("text")
            weights_bc = sc.broadcast(weights)
            gradient_fn = partial(
                _sum_gradient,
                partial(_rebuild_model, classes_bc, self.patterns, weights_bc),
                shape,
            )
            gradient, visits = unpack_gradient(
                _aggregate_stripes(
                    batch.coalesce(tasks_per_core * sc.defaultParallelism),
                    gradient_fn,
                    shape,
                )
            )
            weights_bc.destroy()
            total_visits += visits
            weights += self.move(gradient, total_visits)
        classes_bc.destroy()
        return weights


def tokenise_texts(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes, followed by an end-of-text hash that is distinct from any word's."""
    words = hash_whitespace_words(texts.fill_null(""))
    return RaggedArray(
        np.insert(
            words.values, counts_to_offsets(words.counts)[1:], EMPTY_WORD_HASH
        ).view(np.int64),
        words.counts + 1,
    )


def _rebuild_model(
    classes: Broadcast, patterns: tuple[tuple[int, ...], ...], weights: Broadcast
) -> MaxentModel:
    return MaxentModel(WordClasses(**classes.value), patterns, weights.value)


def _tokenise_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], WORD_SLICE_BYTES)
    ):
        yield chunk, tokenise_texts(chunk["text"])
    release_memory()


def _count(batches: Batches) -> Batches:
    """Pre-aggregate counts a few million tokens at a time, so Spark receives one row per word instead of per token."""
    buffer = []
    for _, tokens in _tokenise_batches(batches):
        buffer.append(tokens.values)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_TOKENS:
            yield _count_tokens(buffer)
            buffer = []
    if buffer:
        yield _count_tokens(buffer)


def _count_tokens(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(token_arrays), return_counts=True)),
        ["word", "count"],
    )


def _sum_gradient(
    rebuild: Callable[[], MaxentModel], shape: tuple[int, ...], batches: Batches
) -> Batches:
    model, sums, buffer, n_buffered = (
        rebuild(),
        np.zeros(shape),
        np.zeros(shape, np.float32),
        0,
    )
    for _, tokens in _tokenise_batches(batches):
        model.add_gradient(tokens, buffer)
        if (n_buffered := n_buffered + len(tokens.values)) >= _MAX_BUFFERED_TOKENS:
            sums += buffer
            buffer[:] = n_buffered = 0
    sums += buffer
    yield from _stripes_to_batches(
        {
            stripe_id: stripe
            for stripe_id, stripe in enumerate(sums.reshape(-1, _STRIPE_SIZE))
            if stripe.any()
        }
    )


def _aggregate_stripes(
    texts: DataFrame, gradient_fn: Callable[[Batches], Batches], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the gradient stripes of all tasks. Stripes are reduced on executors, so the driver collects each only once."""
    schema = "stripe int, sums binary"
    total = np.zeros(shape, np.float32)
    for batch in (
        texts.mapInArrow(gradient_fn, schema)
        .repartition("stripe")
        .mapInArrow(_sum_stripes_task, schema)
        .toArrow()
        .to_batches()
    ):
        total.reshape(-1, _STRIPE_SIZE)[np.asarray(batch["stripe"])] = _numbers(batch)
    return total


def _sum_stripes_task(batches: Batches) -> Batches:
    totals = defaultdict(partial(np.zeros, _STRIPE_SIZE))
    for batch in batches:
        for stripe_id, stripe in zip(
            batch["stripe"].to_pylist(), _numbers(batch), strict=True
        ):
            totals[stripe_id] += stripe
    yield from _stripes_to_batches(totals)


def _stripes_to_batches(stripes: dict[int, np.ndarray]) -> Batches:
    for stripe_id, stripe in stripes.items():
        yield pa.record_batch(
            {
                "stripe": pa.array([stripe_id], pa.int32()),
                "sums": [stripe.astype("<f4").tobytes()],
            }
        )


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return to_ragged_bytes(batch["sums"]).values.view("<f4").reshape(-1, _STRIPE_SIZE)


def _score_batches(rebuild: Callable[[], MaxentModel], batches: Batches) -> Batches:
    """Yield each text's partial score from the broadcast model, plus the rare words that still need a count lookup."""
    model = rebuild()
    log_masses = np.append(np.log10(model.classes.masses[:-1]), 0.0)
    for chunk, tokens in _tokenise_batches(batches):
        leaves = model.classes.leaves_of(tokens.values)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.counts.astype(np.int64),
                "log_mass": np.bincount(tokens.owners(), log_masses[leaves]),
                "gain": model.gains(tokens),
                "rare": tokens.where(leaves == len(model.classes.words)).to_lists(),
            }
        )
