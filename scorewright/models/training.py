"""Preparation and partitioning of labelled data for iterative training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from scorewright.functions.probability import positive_class_probability
from scorewright.operators.splits import ClassSizes, with_class_weights, with_folds
from scorewright.runtime import MAX_CONCURRENT_ACTIONS, pin
from scorewright.sources.journal import fingerprint

FEATURES_COL = "features"
PROBABILITIES_COL = "chances"
SHARD_BYTES = 16 << 20
MIN_SHARD_ROWS = 10_000
LINEAR_ROWS_PER_TASK = 250_000

_MAX_SMALL_SHARDS = 128
# Bytes per double, and the approximate bytes per row for the key, label, weights and headers.
_VALUE_BYTES, _ROW_OVERHEAD = 8, 96
_QUEUED_TASKS_PER_CORE = 8
# With this few tasks, MLlib aggregates their results in a single step.
_MIN_LINEAR_TASKS = 4


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


def require_both_classes(samples_df: DataFrame) -> ClassSizes:
    """Return the class sizes of ``samples_df``, raising :class:`SingleClassError` unless both classes occur."""
    class_sizes = ClassSizes.of(samples_df)
    if not class_sizes.has_both:
        raise SingleClassError(f"training needs both labels, but got {class_sizes}")
    return class_sizes


def shard_count(num_rows: int, width: int, min_shard_rows: int = MIN_SHARD_ROWS) -> int:
    """Return the number of shards, and so tasks per iteration, for ``num_rows`` rows of ``width`` values.

    Each task returns a full gradient or histogram, so large datasets are sharded by size in bytes. Small ones are split
    into shards of ``min_shard_rows`` to use more cores. Nothing else affects the count, so a model is reproducible on
    any cluster.
    """
    return max(
        full_shard_count(num_rows, width),
        min(math.ceil(num_rows / min_shard_rows), _MAX_SMALL_SHARDS),
    )


def full_shard_count(num_rows: int, width: int) -> int:
    """Return how many shards of ``SHARD_BYTES`` the data would fill: a fit's cluster load, however it is sharded."""
    return max(
        math.ceil(num_rows * (width * _VALUE_BYTES + _ROW_OVERHEAD) / SHARD_BYTES), 1
    )


def linear_task_count(num_rows: int) -> int:
    """Return the maximum number of tasks for each of a linear model's hundreds of passes over ``num_rows`` rows.

    A linear model processes a shard in less time than it takes to launch a task, so each task handles many shards.
    """
    return max(math.ceil(num_rows / LINEAR_ROWS_PER_TASK), _MIN_LINEAR_TASKS)


def repartition_into_shards(
    df: DataFrame, key_cols: Sequence[str], num_shards: int
) -> DataFrame:
    """Repartition and pin ``df``. Shard contents and pseudo-random row order depend on the key, not the input order."""
    return pin(
        df.repartition(num_shards, *key_cols).sortWithinPartitions(
            xxhash64(*key_cols), *key_cols
        )
    )


def max_concurrent_fits(spark: SparkSession, num_shards: int) -> int:
    """Return how many concurrent fits saturate the cluster. More would only evict each other's cached data."""
    return min(
        max(
            _QUEUED_TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            // num_shards,
            1,
        ),
        MAX_CONCURRENT_ACTIONS,
    )


def assemble_vector(
    df: DataFrame, input_cols: Sequence[str], output_col: str = FEATURES_COL
) -> DataFrame:
    """Assemble numeric and vector columns into one vector column.

    Only the vector size is kept in the metadata. MLlib would otherwise name every attribute and serialise all those
    names with each task of each pass.
    """
    assembled_df = VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col
    ).transform(df)
    num_attrs = assembled_df.schema[output_col].metadata["ml_attr"]["num_attrs"]
    return assembled_df.withMetadata(output_col, {"ml_attr": {"num_attrs": num_attrs}})


def with_probability(
    model: Transformer, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add a binary classifier's positive class probability, dropping its other output columns."""
    return model.transform(df).select(
        *df.columns, positive_class_probability(PROBABILITIES_COL).alias(output_col)
    )


class Learner(Protocol):
    """A hyperparameter configuration that can fit a model."""

    def fit(self, df: DataFrame) -> Transformer:
        """Fit a model that predicts ``label`` from the feature vector."""


@dataclass(frozen=True)
class TrainingSet:
    """Training data with a key, a ``label``, both class weights, a feature vector and an optional ``fold``."""

    rows: DataFrame
    features: tuple[str, ...]
    folds: int
    size: int

    @classmethod
    def prepare(
        cls,
        samples_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        folds: int = 0,
    ) -> TrainingSet:
        """Add class weights to ``samples_df`` and shard it. It is scanned repeatedly and must contain both classes."""
        class_sizes = require_both_classes(samples_df)
        df = samples_df.select(key_col, "label", *feature_cols)
        if folds:
            df = df.join(
                with_folds(samples_df.select(key_col, "label"), key_col, folds).drop(
                    "label"
                ),
                key_col,
            )
        weighted_df = with_class_weights(
            assemble_vector(df, feature_cols), class_sizes
        ).drop("class_rows", *feature_cols)
        sharded_df = repartition_into_shards(
            weighted_df, [key_col], shard_count(class_sizes.total, len(feature_cols))
        )
        return cls(sharded_df, tuple(feature_cols), folds, class_sizes.total)

    @property
    def shards(self) -> int:
        """The number of shards in the training data."""
        return shard_count(self.size, len(self.features))

    def identity(self) -> str:
        """Return a fingerprint of everything a training result depends on, apart from the hyperparameters."""
        return fingerprint(self.rows)

    def rows_for(self, learner: Learner, fold: int) -> DataFrame:
        """Return all rows, with the feature vectors used to fit and evaluate ``learner`` when ``fold`` is held out."""
        return self.rows

    def fit(self, learner: Learner, condition: Column | str = "true") -> Transformer:
        """Fit a model to the rows that satisfy ``condition``."""
        return learner.fit(self.rows.where(condition))
