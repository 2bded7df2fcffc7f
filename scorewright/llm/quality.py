"""Text quality scoring with gradient-boosted trees over character, word, line and repetition features."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from scorewright.llm.arrays import RaggedArray, to_ragged_bytes, map_text_batches
from scorewright.llm.boosting import GradientBoostingTrainer, Forest
from scorewright.llm.labelled import sample_training_data
from scorewright.llm.words import hash_ngrams, hash_strings, hash_whitespace_words

MAX_TRAINING_ROWS = 100_000

# Each class gives one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]-",
    "markup": b"<>{}=/\\_`",
    "bar": b"|",
    "symbol": b"#$%&*+@^~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    "bytes",
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_line_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_2gram_share",
    "top_2gram_share",
    "distinct_5gram_share",
    "top_5gram_share",
)


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble trained on the features in :data:`STATISTICS`."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Train a classifier to predict the binary column ``label`` from document ``text``, joined on ``doc_id``.

        The executors compute features for at most ``max_rows`` labelled texts, and the trees are trained on the driver
        from that small matrix. Documents are deduplicated by id, keeping the text that sorts first, and other columns
        are ignored. If there are no labelled documents, every text scores 0.5.
        """
        features_col = map_text_batches(
            _compute_statistics_array, "array<float>", "text"
        ).alias("statistics")
        sample_df = sample_training_data(docs, labels, label, max_rows).select(
            "draw", "label", features_col
        )
        table = sample_df.orderBy("draw", "statistics").limit(max_rows).toArrow()
        features = np.asarray(pc.list_flatten(table["statistics"]), np.float32).reshape(
            -1, len(STATISTICS)
        )
        return cls(trainer.fit(features, np.asarray(table["label"])))

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> QualityModel:
        """Deserialise a model from the output of :meth:`to_record`."""
        return cls(
            Forest(
                record["base"],
                *(
                    np.array(record[key])
                    for key in ("features", "thresholds", "leaves")
                ),
            )
        )

    def to_record(self) -> dict[str, Any]:
        """Serialise the model to a JSON-compatible dict."""
        return {
            name: np.asarray(value).tolist()
            for name, value in vars(self.forest).items()
        }

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a full text is high quality. A null is treated as empty, with all features 0."""
        return map_text_batches(
            lambda texts: pa.array(self.forest.probabilities(statistics(texts))),
            "double",
            text,
        )


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row of :data:`STATISTICS` per text."""
    text_bytes = to_ragged_bytes(texts)
    words = hash_whitespace_words(texts)
    lines = hash_strings(pc.split_pattern(texts, "\n"))
    byte_histograms = np.array(
        [np.bincount(row, minlength=256) for row in text_bytes.rows()]
    )
    columns = [
        _safe_ratio(byte_histograms[:, list(byte_class)].sum(axis=1), text_bytes.counts)
        for byte_class in BYTE_CLASSES.values()
    ]
    columns += [
        text_bytes.counts,
        words.counts,
        _safe_ratio(text_bytes.counts, words.counts),
        _safe_ratio(words.counts, lines.counts),
    ]
    columns.append(_safe_ratio(lines.distinct().counts, lines.counts))
    for ngrams in (words, hash_ngrams(words, range(2)), hash_ngrams(words, range(5))):
        columns += _repetition_ratios(ngrams)
    return np.column_stack(columns).astype(np.float32)


def _repetition_ratios(ngrams: RaggedArray) -> list[np.ndarray]:
    """Return, per text, the fraction of n-grams that are distinct and the fraction that repeat the most frequent one."""
    distinct, occurrences = ngrams.tally()
    max_repeats = np.zeros(len(ngrams.counts), np.int64)
    np.maximum.at(max_repeats, distinct.owners(), occurrences - 1)
    return [
        _safe_ratio(distinct.counts, ngrams.counts),
        _safe_ratio(max_repeats, ngrams.counts),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return RaggedArray(
        statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
    ).to_lists()
