"""Feature scaling with parameters fitted on the whole population in one aggregation and applied as literals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from scorewright.functions.points import min_max_points, round_off_noise
from scorewright.operators.summaries import compute_column_statistics
from scorewright.runtime import create_small_df


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum of each column, ignoring nulls."""
    ranges = compute_column_statistics(
        df, columns, low=F.min("value"), high=F.max("value")
    )
    return {row.column: (row.low, row.high) for row in ranges.collect()}


def deviation(value: Column) -> Column:
    """Return the population standard deviation, exactly 0 for a constant column despite floating-point error."""
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)


def min_max_scale(df: DataFrame, column: str, into: str) -> DataFrame:
    """Rescale ``column`` so that its minimum becomes 0 and its maximum 100."""
    low, high = compute_column_ranges(df, [column])[column]
    return df.withColumn(into, round_off_noise(min_max_points(col(column), low, high)))


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler using the population standard deviation (MLlib's scaler uses the sample standard deviation)."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, population: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute the mean and standard deviation of ``columns`` in one pass."""
        value = col("value")
        return cls.from_frame(
            compute_column_statistics(
                population, columns, mean=avg(value), deviation=deviation(value)
            )
        )

    @classmethod
    def from_frame(cls, moments: DataFrame) -> Standardizer:
        """Rebuild a standardizer from the output of :meth:`to_frame`."""
        return cls({row.column: (row.mean, row.deviation) for row in moments.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the moments as a DataFrame with one row per fitted column."""
        rows = [(column, *moments) for column, moments in self.moments.items()]
        return create_small_df(
            spark, rows, "column string, mean double, deviation double"
        )

    def scores(self) -> dict[str, Column]:
        """Return the z-score expression of each fitted column, in order; a constant column gives 0."""
        moments = self.moments.items()
        return {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in moments
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their :meth:`scores`."""
        return df.withColumns(self.scores())
