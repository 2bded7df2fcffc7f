"""Expressions for probabilities, log-odds and deterministic train/test splits."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, log, pmod, when, xxhash64

SEED = 1000
DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15
TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 1 << 40


def log_odds(probability: Column, eps: float = 1e-6) -> Column:
    """Return ``ln(p / (1 - p))``, with ``p`` clipped to ``[eps, 1 - eps]``."""
    clipped = (
        when(probability < eps, eps)
        .when(probability > 1 - eps, 1 - eps)
        .otherwise(probability)
    )
    return log(clipped / (1 - clipped))


def sigmoid(value: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-value))


def log_loss(true_label_probability: Column) -> Column:
    """Return ``-ln(p)``, with ``p`` clipped so the loss stays finite when the true label has probability 0."""
    clipped = when(true_label_probability < MIN_PROBABILITY, MIN_PROBABILITY)
    return 0.0 - log(clipped.otherwise(true_label_probability))


def positive_class_probability(probability_col: str) -> Column:
    """Extract the probability of label 1 from a classifier's probability vector."""
    return vector_to_array(probability_col)[1]


def assign_train_test_split(
    key_col: str, test_fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Assign ``'test'`` with probability ``test_fraction``, else ``'train'``, by hashing the key and seed.

    Unlike ``randomSplit``, the result does not depend on partitioning, row order or other rows.
    """
    bucket = pmod(xxhash64(lit(seed), key_col), lit(_HASH_BUCKETS))
    return when(bucket < test_fraction * _HASH_BUCKETS, TEST).otherwise(TRAIN)
