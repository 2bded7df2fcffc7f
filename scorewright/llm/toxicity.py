"""Toxicity scoring: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, and its L1 penalty drives nearly all weights to
exactly zero. The resulting model is sparse and cheap to broadcast.
Features are binary (counted once per text), so an insult has the same weight in a long text as in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, zeroifnull

from scorewright.functions.probability import MIN_PROBABILITY
from scorewright.llm.arrays import (
    WORD_SLICE_BYTES,
    Batches,
    RaggedArray,
    columns_to_numpy,
    map_text_batches,
    release_memory,
    slice_by_bytes,
    use_small_batches,
)
from scorewright.llm.labelled import sample_training_data
from scorewright.llm.words import hash_alphanumeric_words, hash_ngrams
from scorewright.runtime import stash

_BIAS_INDEX = 0
_BIAS_VALUE = 3.0
# A candidate feature must occur in at least this many toxic documents across the whole sample.
_MIN_TOXIC_DOCS = 2
_PRIOR_ROWS = 4
_REFIT_PASSES = 8
# Each task counts millions of buckets, so it emits one row per block of buckets. Offsets within a block fit a smallint.
_BUCKETS_PER_BLOCK = 1 << 15
_BLOCK_COUNTS_SCHEMA = "block int, offsets array<smallint>, holders array<int>"


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed unigrams, bigrams, and bigrams that skip one or two words. Each pattern has ``2 ** bits`` buckets."""

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    bits: int = 22

    def size(self) -> int:
        """Return the number of buckets, including the bias bucket."""
        return 1 + (len(self.patterns) << self.bits)

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield one array per pattern, holding the bucket of every n-gram in each text."""
        words = hash_alphanumeric_words(texts)
        for index, pattern in enumerate(self.patterns):
            ngrams = hash_ngrams(words, pattern)
            yield RaggedArray(
                (ngrams.values >> (64 - self.bits)).astype(np.int32)
                + 1
                + (index << self.bits),
                ngrams.counts,
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only nonzero weights and their buckets. An empty model scores every text 0.5."""

    features: HashedFeatures
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> ToxicityModel:
        """Deserialize a model from the output of :meth:`to_record`."""
        features = HashedFeatures(tuple(map(tuple, record["patterns"])), record["bits"])
        return cls(
            features,
            np.array(record["buckets"], np.int32),
            np.array(record["weights"], np.float32),
        )

    def to_record(self) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return {
            **asdict(self.features),
            "buckets": self.buckets.tolist(),
            "weights": self.weights.tolist(),
        }

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or wordless text is scored on the bias alone."""
        features = self.features
        model_bc = SparkSession.active().sparkContext.broadcast(
            (self.buckets, self.weights)
        )
        return map_text_batches(
            lambda texts: ToxicityModel(features, *model_bc.value).probabilities(texts),
            "double",
            text,
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in a small batch."""
        bucket_index = pd.Index(self.buckets)
        margins = np.full(
            len(texts), float(self.weights[self.buckets == _BIAS_INDEX].sum())
        )
        for text_buckets in self.features.of(texts):
            active = _index_known_buckets(bucket_index, text_buckets).distinct()
            margins += np.bincount(
                active.owners(), self.weights[active.values], len(texts)
            )
        return pa.array((1 + np.tanh(margins / 2)) / 2)


@dataclass(frozen=True)
class FtrlTrainer:
    """Trains a :class:`ToxicityModel` with FTRL-proximal.

    Training uses at most ``most_rows`` labelled documents and follows the same steps for any sample size. Candidate
    features are counted and filtered over the whole sample. Shards of about ``shard_bytes`` of text are then trained in
    parallel, each with its share of the L1 penalty, for feature selection only. A single task fits the union of the
    selected features on all documents, so no weight is diluted by averaging. Each fit runs for at most ``epochs``
    epochs and stops early once the mean loss is below ``target_loss``. The per-feature learning rate is
    ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of the feature's squared gradients.

    During training, each feature is scaled by how much it raises the log-odds of toxicity on its own (Wang and
    Manning, 2012). The L1 penalty then retains a rare insult rather than the thousands of harmless words around it.
    The remaining features are refitted with feature dropout at rate ``dropout``, so that an insult is detected even
    when it appears alone. Applying dropout any earlier would let harmless words become proxies for insults.
    """

    features: HashedFeatures = HashedFeatures()
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 12
    target_loss: float = 0.002
    dropout: float = 0.3
    most_rows: int = 100_000
    shard_bytes: int = 32 << 20
    seed: int = 0

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Fit a model that predicts the 0/1 ``label_col`` from ``text``, joining documents to labels on ``doc_id``.

        Duplicate ids are deduplicated by keeping the minimum text, and other columns are ignored. With no labelled
        documents, the model scores every text 0.5.
        """
        use_small_batches(docs.sparkSession)
        sample = stash(sample_training_data(docs, labels, label_col, self.most_rows))
        total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(1, math.ceil(total_bytes / self.shard_bytes))
        broadcast = sample.sparkSession.sparkContext.broadcast
        # Every counting task re-emits the common features, so base the task count on sample size, not file count.
        buckets, values = self._admitted(sample.coalesce(n_shards))
        sharded = sample.repartitionById(
            n_shards, pmod("draw", lit(n_shards)).cast("int")
        )
        select_features = partial(
            replace(self, l1=self.l1 / n_shards)._propose, broadcast((buckets, values))
        )
        selected = (
            sharded.sortWithinPartitions("draw", "text")
            .mapInArrow(select_features, "bucket int")
            .distinct()
        )
        is_selected = np.isin(buckets, selected.toArrow()["bucket"]) | (
            buckets == _BIAS_INDEX
        )
        features_bc = broadcast((buckets[is_selected], values[is_selected]))
        examples = sample.mapInArrow(
            partial(self._listed, features_bc),
            "draw bigint, label int, example array<int>",
        )
        sorted_examples = examples.repartition(1).sortWithinPartitions(
            "draw", "example"
        )
        weights = sorted_examples.mapInArrow(
            partial(self._fit_all, features_bc), "bucket int, weight float"
        )
        return ToxicityModel(
            self.features, *columns_to_numpy(weights.toArrow(), ["bucket", "weight"])
        )

    def learn(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Run FTRL and return the weights. Examples list feature indices; ``values`` has each feature's fixed value."""
        z, sqrt_n = np.zeros((2, len(values)))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            loss = 0.0
            for row in rng.permutation(len(examples)):
                active = examples[row].astype(np.intp)
                active_z = z[active]
                active_sqrt_n = sqrt_n[active]
                x = values[active]
                weights = self._weights(active_z, active_sqrt_n)
                error = (1 + math.tanh(weights @ x / 2)) / 2 - labels[row]
                sqrt_n[active] = new_sqrt_n = np.sqrt(
                    active_sqrt_n**2 + (error * x) ** 2
                )
                z[active] = (
                    active_z
                    + error * x
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
                loss -= math.log(max(1 - abs(error), MIN_PROBABILITY))
            if loss <= self.target_loss * len(examples):
                break
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def _admitted(self, sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and values of the bias and the features with positive toxicity lift in the full sample."""
        n_docs, n_toxic = sample.agg(count("*"), zeroifnull(F.sum("label"))).first()
        buckets, toxic_counts = self._holders(
            sample.where("label = 1"), _MIN_TOXIC_DOCS
        )
        _, total_counts = self._holders(
            sample, 1, sample.sparkSession.sparkContext.broadcast(buckets)
        )
        values = _log_odds_lift(
            toxic_counts, total_counts, (n_toxic + 1) / (n_docs + 2)
        )
        is_candidate = (values > 0) & (buckets != _BIAS_INDEX)
        return np.insert(buckets[is_candidate], 0, _BIAS_INDEX), np.insert(
            values[is_candidate], 0, _BIAS_VALUE
        )

    def _holders(
        self, docs: DataFrame, min_docs: int, buckets_bc: Broadcast | None = None
    ) -> list[np.ndarray]:
        """Return buckets in at least ``min_docs`` documents and their counts, limited to ``buckets_bc`` if given."""
        counts = docs.select("text").mapInArrow(
            partial(self._count, buckets_bc), _BLOCK_COUNTS_SCHEMA
        )
        totals = counts.groupBy("block").applyInArrow(
            lambda block: _aggregate_block_counts(block, min_docs),
            "bucket int, holders long",
        )
        return columns_to_numpy(
            totals.toArrow().sort_by("bucket"), ["bucket", "holders"]
        )

    def _count(self, buckets_bc: Broadcast | None, batches: Batches) -> Batches:
        doc_counts = np.zeros(self.features.size(), np.int32)
        for _, examples in self._examples(batches):
            np.add.at(doc_counts, np.concatenate(examples), np.int32(1))
        buckets = (
            np.flatnonzero(doc_counts)
            if buckets_bc is None
            else buckets_bc.value[doc_counts[buckets_bc.value] > 0]
        )
        blocks, sizes = np.unique(buckets // _BUCKETS_PER_BLOCK, return_counts=True)
        offsets = RaggedArray((buckets % _BUCKETS_PER_BLOCK).astype(np.int16), sizes)
        counts = RaggedArray(doc_counts[buckets], sizes)
        release_memory()
        yield pa.record_batch(
            {
                "block": blocks.astype(np.int32),
                "offsets": offsets.to_lists(),
                "holders": counts.to_lists(),
            }
        )

    def _examples(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield each slice of documents with one example per text: the bias bucket plus the text's distinct buckets."""
        bias = np.array([_BIAS_INDEX], np.int32)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], WORD_SLICE_BYTES)
        ):
            by_pattern = [
                text_buckets.distinct().rows()
                for text_buckets in self.features.of(chunk["text"])
            ]
            yield chunk, [
                np.concatenate([bias, *buckets])
                for buckets in zip(*by_pattern, strict=True)
            ]

    def _listed(self, features_bc: Broadcast, batches: Batches) -> Batches:
        """Yield the documents with each text replaced by the indices of its features in ``features_bc``."""
        bucket_index = pd.Index(features_bc.value[0])
        for chunk, examples in self._examples(batches):
            buckets = RaggedArray(
                np.concatenate(examples),
                np.array([len(example) for example in examples]),
            )
            yield chunk.select(["draw", "label"]).append_column(
                "example", _index_known_buckets(bucket_index, buckets).to_lists()
            )
        release_memory()

    def _propose(self, features_bc: Broadcast, batches: Batches) -> Batches:
        buckets, values = features_bc.value
        weights = self.learn(
            *_concat_examples(self._listed(features_bc, batches)), values
        )
        release_memory()
        yield pa.record_batch({"bucket": buckets[weights != 0]})

    def _fit_all(self, features_bc: Broadcast, batches: Batches) -> Batches:
        weights = self._final_weights(*_concat_examples(batches), *features_bc.value)
        release_memory()
        yield weights

    def _final_weights(
        self,
        examples: list[np.ndarray],
        labels: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
    ) -> pa.RecordBatch:
        is_selected = (self.learn(examples, labels, values) != 0) | (
            buckets == _BIAS_INDEX
        )
        buckets, values = _filter_features(examples, is_selected, buckets, values)
        weights = self._refit(examples, labels.tolist(), values) * values
        return pa.record_batch(
            {
                "bucket": buckets[weights != 0],
                "weight": weights[weights != 0].astype(np.float32),
            }
        )

    def _refit(
        self, examples: list[np.ndarray], labels: list[int], values: np.ndarray
    ) -> np.ndarray:
        uniform = np.random.default_rng(self.seed).random
        masked_examples = [
            row[(uniform(len(row)) >= self.dropout) | (row == _BIAS_INDEX)]
            for row in examples * _REFIT_PASSES
        ]
        return replace(self, epochs=1).learn(
            masked_examples, np.array(labels * _REFIT_PASSES), values
        )


def _aggregate_block_counts(block: pa.Table, min_docs: int) -> pa.Table:
    """Sum the per-task counts for one block and keep the buckets that occur in at least ``min_docs`` documents."""
    offsets, doc_counts = (
        pc.list_flatten(block[name]).to_numpy() for name in ("offsets", "holders")
    )
    totals = np.bincount(offsets, doc_counts).astype(np.int64)
    frequent = np.flatnonzero(totals >= min_docs).astype(np.int32)
    return pa.table(
        {
            "bucket": block["block"][0].as_py() * _BUCKETS_PER_BLOCK + frequent,
            "holders": totals[frequent],
        }
    )


def _index_known_buckets(bucket_index: pd.Index, buckets: RaggedArray) -> RaggedArray:
    """Map each bucket to its position in ``bucket_index``, dropping unknown buckets."""
    indices = bucket_index.get_indexer(buckets.values).astype(np.int32)
    return RaggedArray(indices, buckets.counts).where(indices >= 0)


def _concat_examples(batches: Batches) -> tuple[list[np.ndarray], np.ndarray]:
    """Concatenate the examples and labels of all batches."""
    examples, labels = [], []
    for batch in batches:
        examples += list(batch["example"].to_numpy(False))
        labels += batch["label"].to_pylist()
    return examples, np.array(labels)


def _filter_features(
    examples: list[np.ndarray], mask: np.ndarray, *feature_arrays: np.ndarray
) -> list[np.ndarray]:
    """Restrict ``examples`` in place to the features selected by ``mask``; return the filtered ``feature_arrays``."""
    _reindex_features(examples, np.flatnonzero(mask), len(mask))
    return [array[mask] for array in feature_arrays]


def _reindex_features(
    examples: list[np.ndarray], selected: np.ndarray, n_features: int
) -> None:
    """Remap each feature in place to its position in ``selected``, dropping unselected features."""
    index_map = np.full(n_features, -1, np.int32)
    index_map[selected] = np.arange(len(selected))
    for row, features in enumerate(examples):
        remapped = index_map[features]
        examples[row] = remapped[remapped >= 0]


def _log_odds_lift(
    toxic_counts: np.ndarray, total_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return the log-odds of toxicity given each feature minus the overall log-odds, smoothed with pseudo-counts."""
    clean_counts = np.maximum(total_counts - toxic_counts, 0)
    return np.log(
        (toxic_counts / toxic_rate + _PRIOR_ROWS)
        / (clean_counts / (1 - toxic_rate) + _PRIOR_ROWS)
    )
