"""Logistic regression: class-balanced and regularised for prediction, unpenalised for scorecards and calibration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCA, ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, zeroifnull

from scorewright.functions.points import weighted_sum
from scorewright.models.training import (
    PROBABILITIES_COL,
    FEATURES_COL,
    TrainingSet,
    repartition_into_shards,
    linear_task_count,
    shard_count,
    assemble_vector,
)
from scorewright.operators.scaling import Standardizer
from scorewright.runtime import pin

MAX_ITERATIONS = 10_000

_CONVERGENCE_TOLERANCE = 1e-12
_RELATIVE_NOISE_TOLERANCE = 1e-12
_TYPICAL_L2_PASSES = 100
_L1_RATIO_BY_PENALTY = {"l1": 1.0, "l2": 0.0}


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters of a model that minimises ``c`` times the summed, class-balanced log loss plus the ``penalty``.

    The penalty is the sum of the absolute coefficients (``'l1'``) or half the sum of their squares (``'l2'``).
    """

    penalty: str = "l2"
    c: float = 1.0
    max_iter: int = 1000
    tolerance: float = 1e-6

    def effort(self) -> float:
        """Estimate the number of passes over the data that a fit takes. L2 fits converge well before ``max_iter``."""
        return (
            self.max_iter
            if self.penalty == "l1"
            else min(self.max_iter, _TYPICAL_L2_PASSES)
        )

    def fit(
        self, df: DataFrame, features_col: str = FEATURES_COL
    ) -> LogisticRegressionModel:
        """Fit a model that predicts ``label`` from the ``features_col`` vector of the training data."""
        row_count, total_weight = df.agg(count("*"), F.sum("balanced_weight")).first()
        return LogisticRegression(
            featuresCol=features_col,
            probabilityCol=PROBABILITIES_COL,
            weightCol="balanced_weight",
            family="binomial",
            regParam=1 / (self.c * total_weight),
            elasticNetParam=_L1_RATIO_BY_PENALTY[self.penalty],
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tolerance,
        ).fit(df.coalesce(linear_task_count(row_count)))

    def model_with(
        self, spark: SparkSession, coefficients: np.ndarray, intercept: float
    ) -> LogisticRegressionModel:
        """Build a standard MLlib model on the feature vector with the given coefficients and intercept.

        MLlib has no constructor for this, so the model is fitted on two dummy rows with equal lower and upper bounds.
        """
        coefficient_matrix = Matrices.dense(1, len(coefficients), coefficients)
        intercept_vector = Vectors.dense([intercept])
        bounds = {
            f"{side}BoundsOnCoefficients": coefficient_matrix
            for side in ("lower", "upper")
        }
        bounds |= {
            f"{side}BoundsOnIntercepts": intercept_vector for side in ("lower", "upper")
        }
        dummy_features = array_to_vector(
            array_repeat(col("label").cast("double"), len(coefficients))
        )
        dummy_df = (
            spark.range(2, numPartitions=1)
            .toDF("label")
            .withColumn(FEATURES_COL, dummy_features)
        )
        estimator = LogisticRegression(
            featuresCol=FEATURES_COL,
            probabilityCol=PROBABILITIES_COL,
            maxIter=self.max_iter,
            **bounds,
        )
        model = estimator.fit(dummy_df)
        for name in bounds:
            model.clear(model.getParam(name))
        return model


def fit_baseline(
    training: TrainingSet, standardizer: Standardizer, c: float = 1.0
) -> PipelineModel:
    """Fit an L2 model on standardised features to its unique optimum. The pipeline takes raw feature vectors.

    The intercept is unpenalised, so the features need no centring. They are rotated with PCA, which leaves
    the penalty and the optimum unchanged but converges in about a fifth of the passes over the data.
    """
    stddevs = [standardizer.moments[feature][1] for feature in training.features]
    scale_factors = Vectors.dense([1 / stddev if stddev else 0.0 for stddev in stddevs])
    scaler = ElementwiseProduct(
        scalingVec=scale_factors, inputCol=FEATURES_COL, outputCol="_scaled"
    )
    scaled_df = scaler.transform(training.rows)
    pca = PCA(k=len(scale_factors), inputCol="_scaled", outputCol="_turned")
    pca_model = pca.fit(scaled_df)
    # Drop zero-variance components: they hold only rounding noise, which the solver would scale to unit variance.
    if (
        rank := int(
            (pca_model.explainedVariance.toArray() > _RELATIVE_NOISE_TOLERANCE).sum()
        )
    ) < len(scale_factors):
        pca_model = pca.setK(max(rank, 1)).fit(scaled_df)
    model = LogisticSettings("l2", c, MAX_ITERATIONS, _CONVERGENCE_TOLERANCE).fit(
        pca_model.transform(scaled_df), "_turned"
    )
    return PipelineModel([scaler, pca_model, model])


@dataclass(frozen=True)
class LinearFit:
    """The coefficients of a logistic model by input column, and its mean log loss per iteration, starting at 0."""

    intercept: float
    coefficients: dict[str, float]
    losses: list[float]

    def log_odds(self) -> Column:
        """Return the fitted log-odds of label 1."""
        return self.intercept + weighted_sum(
            (col(name), weight) for name, weight in self.coefficients.items()
        )


def fit_maximum_likelihood(
    df: DataFrame,
    label_col: str,
    input_cols: Sequence[str],
    max_iter: int = MAX_ITERATIONS,
) -> LinearFit:
    """Regress ``label_col`` on ``input_cols`` and an intercept, without class weights or penalty.

    Duplicate rows are first aggregated into one weighted row, so with binned inputs the cost of an iteration
    depends on the number of bin combinations rather than on the row count.
    """
    grouped_df = pin(df.groupBy(label_col, *input_cols).count())
    positives = F.sum(col(label_col) * col("count"))
    total = F.sum("count")
    group_count, positives, total = grouped_df.agg(
        count("*"), zeroifnull(positives), zeroifnull(total)
    ).first()
    if not input_cols or positives in (0, total):
        return _fit_intercept_only(positives, total - positives, input_cols)
    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        maxIter=max_iter,
        tol=_CONVERGENCE_TOLERANCE,
    )
    model = estimator.fit(
        assemble_vector(
            repartition_into_shards(
                grouped_df,
                [label_col, *input_cols],
                shard_count(group_count, len(input_cols)),
            ),
            input_cols,
        )
    )
    coefficients = dict(
        zip(input_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearFit(
        model.intercept, coefficients, list(model.summary.objectiveHistory)
    )


def _fit_intercept_only(
    positives: int, negatives: int, input_cols: Sequence[str]
) -> LinearFit:
    """Fit an intercept-only model. A zero class count is smoothed to 0.5 to keep the intercept finite."""
    odds = (positives or 0.5) / (negatives or 0.5)
    loss = (positives * math.log1p(1 / odds) + negatives * math.log1p(odds)) / max(
        positives + negatives, 1
    )
    return LinearFit(math.log(odds), dict.fromkeys(input_cols, 0.0), [loss])
