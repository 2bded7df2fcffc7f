"""Multiclass classification with MLlib's multilayer perceptron, trained one optimiser step at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    lit,
)

from scorewright.functions.probability import SEED
from scorewright.models.neural.classifier import chances, stacks, summed_gradient
from scorewright.models.neural.descent import minimize_lbfgs
from scorewright.models.neural.parallel import tree_sum
from scorewright.models.training import (
    PROBABILITIES_COL,
    FEATURES_COL,
    repartition_into_shards,
    shard_count,
)
from scorewright.operators.scaling import Standardizer
from scorewright.runtime import pin

EPOCHS = 50
EPOCHS_PER_FIT = 10

# A network costs far more per row than a tree or a linear model, so small datasets use smaller shards.
_MIN_SHARD_ROWS = 2_000
# Each task receives all weights and returns a full gradient, so it handles several shards, up to about this many rows.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Perceptron:
    """A trained network with the order and scaling of its inputs.

    ``model`` is None if there were no training rows, in which case all classes are equally probable.
    """

    standardizer: Standardizer
    classes: int
    model: MultilayerPerceptronClassificationModel | None

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the standardised feature vector."""
        return df.withColumn(
            FEATURES_COL, array_to_vector(array(*self.standardizer.scores().values()))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities (``chances``) and most probable class (``predicted``); ties go to the lowest."""
        if self.model is None:
            scored_df = df.withColumn(
                PROBABILITIES_COL, lit([1 / self.classes] * self.classes)
            )
        else:
            probabilities = vector_to_array(PROBABILITIES_COL).alias(PROBABILITIES_COL)
            scored_df = self.model.transform(self.with_inputs(df)).select(
                *df.columns, probabilities
            )
        return _with_predicted_class(scored_df)

    def predict_many(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but scores rows in batches for large tables. Requires Python workers."""
        if self.model is None:
            return self.predict(df)
        features = array(*self.standardizer.scores().values())
        return predict_in_batches(
            df, self.model.getLayers(), self.model.weights.toArray(), features
        )


@dataclass(frozen=True)
class Trainer:
    """Fits a network with the given ``layers`` to rows packed into ``stacks`` across ``tasks`` partitions.

    An epoch is one full-batch L-BFGS step, and training is a sequence of fits of ``EPOCHS_PER_FIT`` steps. MLlib would
    take the same steps, but it exposes the weights only at the end of a fit, and its passes are much slower.
    """

    stacks: DataFrame | None
    layers: Sequence[int]
    tasks: int
    _last_pass: list[np.ndarray] = field(default_factory=list, compare=False)

    @classmethod
    def prepare(cls, df: DataFrame, key_col: str, layers: Sequence[int]) -> Trainer:
        """Build a trainer from rows with a feature vector and a zero-based class index in ``label``."""
        num_rows = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if not num_rows:
            return cls(None, layers, 0)
        num_shards = shard_count(num_rows, layers[0], _MIN_SHARD_ROWS)
        num_tasks = min(
            num_shards, num_cores * math.ceil(num_rows / num_cores / _ROWS_PER_TASK)
        )
        labelled_features = array_prepend(
            vector_to_array(FEATURES_COL), col("label").cast("double")
        ).alias(FEATURES_COL)
        packed_df = (
            repartition_into_shards(
                df.select(key_col, labelled_features), [key_col], num_shards
            )
            .select(FEATURES_COL)
            .mapInArrow(stacks, "stack binary")
        )
        return cls(pin(packed_df.repartition(num_tasks)), layers, num_tasks)

    def fit(
        self,
        start_weights: Vector | None,
        num_steps: int,
        on_step_end: Callable[[int, np.ndarray | None], None] | None = None,
    ) -> MultilayerPerceptronClassificationModel | None:
        """Train for ``num_steps`` from ``start_weights``, or from the initial weights if it is None.

        Returns None if there are no training rows. ``on_step_end`` is called with the one-based step number and the
        current weights before the next step begins.
        """
        weights = (
            _initial_weights(self.layers) if start_weights is None else start_weights
        ).toArray()
        iterates = minimize_lbfgs(self._measure, weights)
        for step in range(1, num_steps + 1):
            weights = None if self.stacks is None else next(iterates)
            if on_step_end:
                on_step_end(step, weights)
        return (
            None
            if self.stacks is None
            else build_mllib_model(self.stacks.sparkSession, self.layers, weights)
        )

    def tallies(self, weights: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Return the row count and total loss by label and predicted class. Cached for the last step's weights."""
        counts, losses = self._sums(weights)[2 + len(weights) :].reshape(
            2, self.layers[-1], -1
        )
        return [
            (*cell, int(counts[cell]), float(losses[cell]))
            for cell in np.ndindex(counts.shape)
            if counts[cell]
        ]

    def _measure(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient. A fit that resumes from the previous one reuses the cached pass."""
        sums = self._sums(weights)
        return sums[1] / sums[0], sums[2 : 2 + len(weights)] / sums[0]

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        if not (self._last_pass and np.array_equal(weights, self._last_pass[0])):
            partial_sums_df = self.stacks.mapInArrow(
                partial(summed_gradient, self.layers, weights), "vector array<double>"
            )
            self._last_pass[:] = weights, tree_sum(partial_sums_df, self.tasks)
        return self._last_pass[1]


def build_mllib_model(
    spark: SparkSession, layers: Sequence[int], weights: np.ndarray
) -> MultilayerPerceptronClassificationModel:
    """Build an MLlib model from ``weights``. MLlib has no constructor for this, so it is fitted with ``maxIter=0``."""
    dummy_df = spark.range(1, numPartitions=1).select(
        "id", array_to_vector(array_repeat(lit(0.0), layers[0]))
    )
    params = {
        "featuresCol": FEATURES_COL,
        "layers": layers,
        "maxIter": 0,
        "initialWeights": Vectors.dense(weights),
    }
    model = MultilayerPerceptronClassifier(**params).fit(
        dummy_df.toDF("label", FEATURES_COL)
    )
    model.clear(model.initialWeights)
    return (
        model.setRawPredictionCol("")
        .setPredictionCol("")
        .setProbabilityCol(PROBABILITIES_COL)
    )


def predict_in_batches(
    df: DataFrame,
    layers: Sequence[int],
    weights: np.ndarray,
    features_col: Column | str = FEATURES_COL,
) -> DataFrame:
    """Like :meth:`Perceptron.predict`, given an array column of scaled features. Avoids MLlib's row-by-row scoring."""

    @arrow_udf("array<double>")
    def predict_probabilities(features: pa.Array) -> pa.Array:
        probabilities = chances(
            layers, weights, features.flatten().to_numpy().reshape(-1, layers[0])
        )
        return pa.FixedSizeListArray.from_arrays(
            probabilities.ravel(), layers[-1]
        ).cast(pa.list_(pa.float64()))

    # Mark the UDF as nondeterministic so that Spark evaluates it once rather than for every use of its result.
    return _with_predicted_class(
        df.withColumn(
            PROBABILITIES_COL, predict_probabilities.asNondeterministic()(features_col)
        )
    )


def _with_predicted_class(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "predicted",
        (array_position(PROBABILITIES_COL, array_max(PROBABILITIES_COL)) - 1).cast(
            "int"
        ),
    )


def _initial_weights(layers: Sequence[int]) -> Vector:
    """Return Glorot-initialised weights for sigmoid units, with biases that cancel their mean activation of 0.5.

    With MLlib's narrower default initialisation the signal vanishes across layers, so deep networks learn very slowly.
    """
    rng = np.random.default_rng(SEED)
    layer_params = []
    for layer_index, (fan_in, fan_out) in enumerate(pairwise(layers)):
        matrix = rng.uniform(-1, 1, (fan_in, fan_out)) * math.sqrt(
            6 / (fan_in + fan_out)
        )
        matrix *= 4 if 0 < layer_index < len(layers) - 2 else 1
        layer_params += [
            matrix.ravel(),
            -matrix.sum(axis=0) / 2 if layer_index else np.zeros(fan_out),
        ]
    return Vectors.dense(np.concatenate(layer_params))
