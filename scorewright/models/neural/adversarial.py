"""Generative adversarial models that impute missing values or generate synthetic rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    rint,
    sinh,
    size,
    zeroifnull,
)

from scorewright.functions.probability import SEED
from scorewright.models.neural.objectives import ConditionalGeneration, Imputation
from scorewright.models.neural.parallel import TrainingSchedule, Shards, applied, train
from scorewright.models.training import shard_count
from scorewright.operators.scaling import deviation
from scorewright.operators.summaries import compute_column_statistics

HIDDEN_WIDTHS = (64, 64)
NOISE_WIDTH = 24
IMPUTER_SCHEDULE = TrainingSchedule(epochs=15, batch_size=64, rate=5e-3)
GENERATOR_SCHEDULE = TrainingSchedule(
    epochs=40, batch_size=64, rate=2e-3, steady_epochs=20, momentum=0.5
)

_OUTPUTS_COLUMN = "_outputs"


@dataclass(frozen=True)
class ColumnScaler:
    """Standardises a long-tailed column on the asinh scale, and maps network outputs back to valid values."""

    name: str
    centre: float
    spread: float
    lowest: float
    highest: float
    whole: bool

    @classmethod
    def fit_all(cls, df: DataFrame, columns: Sequence[str]) -> list[ColumnScaler]:
        """Fit a scaler for each of ``columns`` in one pass. An all-null column decodes to 0."""
        value = col("value")
        stats_df = compute_column_statistics(
            df,
            columns,
            centre=zeroifnull(avg(asinh(value))),
            spread=deviation(asinh(value)),
            lowest=zeroifnull(F.min(value)),
            highest=zeroifnull(F.max(value)),
            whole=count_if(value != rint(value)) == 0,
        )
        scalers = {
            row.column: cls(*row) for row in stats_df.drop("row_count").collect()
        }
        return [scalers[column] for column in columns]

    def encoded(self) -> Column:
        """Return the column scaled for network input, with nulls encoded as NaN."""
        return coalesce(
            (asinh(self.name) - self.centre) / (self.spread or 1.0), lit(float("nan"))
        )

    def decoded(self, output: Column) -> Column:
        """Invert the scaling, clip to the observed range, and round if all observed values are integers."""
        value = sinh(output * self.spread + self.centre)
        clipped = greatest(lit(self.lowest), least(lit(self.highest), value))
        return rint(clipped) if self.whole else clipped


@dataclass(frozen=True)
class AdversarialImputer:
    """Imputes the missing values of a row from its observed values."""

    scales: list[ColumnScaler]
    objective: Imputation
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        schedule: TrainingSchedule = IMPUTER_SCHEDULE,
    ) -> AdversarialImputer:
        """Train on all rows of ``df``, including those with missing values."""
        scalers = ColumnScaler.fit_all(df, columns)
        objective = Imputation(len(columns), HIDDEN_WIDTHS)
        shards = Shards.of(df, key, [scaler.encoded() for scaler in scalers])
        return cls(scalers, objective, train(shards, objective, schedule))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the fitted columns and count them in ``imputed_cells``. Non-null values are unchanged."""
        null_count = size(
            F.filter(array(*(scaler.name for scaler in self.scales)), isnull)
        )
        counted_df = df.withColumn("imputed_cells", null_count)
        is_complete = col("imputed_cells") == 0
        estimates = applied(
            self.objective, self.weights, [scaler.encoded() for scaler in self.scales]
        )
        imputed_cols = {
            scaler.name: coalesce(scaler.name, scaler.decoded(col(_OUTPUTS_COLUMN)[i]))
            for i, scaler in enumerate(self.scales)
        }
        imputed_df = (
            counted_df.where(~is_complete)
            .withColumn(_OUTPUTS_COLUMN, estimates)
            .withColumns(imputed_cols)
            .drop(_OUTPUTS_COLUMN)
        )
        return imputed_df.unionByName(counted_df.where(is_complete))


@dataclass(frozen=True)
class ConditionalGenerator:
    """Generates synthetic feature rows that resemble the real rows of a given label."""

    scales: list[ColumnScaler]
    objective: ConditionalGeneration
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        schedule: TrainingSchedule = GENERATOR_SCHEDULE,
    ) -> ConditionalGenerator:
        """Train on ``df``, which must have no missing values and a ``label`` of 0 or 1."""
        scalers = ColumnScaler.fit_all(df, columns)
        objective = ConditionalGeneration(len(columns), NOISE_WIDTH, HIDDEN_WIDTHS)
        shards = Shards.of(
            df, key, [_signed_label(), *(scaler.encoded() for scaler in scalers)]
        )
        return cls(scalers, objective, train(shards, objective, schedule))

    def generate(
        self, spark: SparkSession, label: int, num_rows: int, seed: int = SEED
    ) -> DataFrame:
        """Generate ``num_rows`` synthetic rows for ``label``, numbered from 1 in ``synthetic_no``."""
        ids_df = spark.range(
            1, num_rows + 1, numPartitions=shard_count(num_rows, len(self.scales))
        )
        base_df = ids_df.select(
            col("id").alias("synthetic_no"), lit(label).alias("label")
        )
        noise = [
            _normal_noise("synthetic_no", f"{seed}-{i}") for i in range(NOISE_WIDTH)
        ]
        generated_df = base_df.withColumn(
            _OUTPUTS_COLUMN,
            applied(self.objective, self.weights, [_signed_label(), *noise]),
        )
        feature_cols = (
            scaler.decoded(col(_OUTPUTS_COLUMN)[i]).alias(scaler.name)
            for i, scaler in enumerate(self.scales)
        )
        return generated_df.select(*base_df.columns, *feature_cols)


def _signed_label() -> Column:
    return 2 * col("label") - 1


def _normal_noise(key: str, salt: str) -> Column:
    """Generate standard normal noise by applying the Box-Muller transform to salted hashes of the key.

    ``randn`` is avoided because it adds the partition index to its seed, so adjacent seeds produce duplicate values.
    """
    u1, u2 = (
        f"(pmod(xxhash64('{salt}-{suffix}', {key}), {2**40}) + 0.5d) / {2**40}"
        for suffix in "ab"
    )
    return expr(f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})")
