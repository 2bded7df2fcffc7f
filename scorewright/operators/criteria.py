"""Multi-criteria scoring: convert indicators to points, average them per criterion and combine them into one score."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scorewright.functions.points import min_max_points, weighted_mean, weighted_sum
from scorewright.operators.scaling import compute_column_ranges, min_max_scale


@dataclass(frozen=True)
class Indicator:
    """A weighted input column. Without a ``rule``, its points are min-max scaled over the population."""

    name: str
    weight: float
    rule: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Criterion:
    """A group of indicators scored as the weighted mean of their points. ``weight`` is its weight in the total."""

    name: str
    weight: float
    indicators: Sequence[Indicator]


def build_point_columns(
    population_df: DataFrame, criteria: Sequence[Criterion]
) -> dict[str, Column]:
    """Return a points expression for each indicator. All ranges are computed in one pass over ``population_df``."""
    indicators = [
        indicator for criterion in criteria for indicator in criterion.indicators
    ]
    min_max_cols = [
        indicator.name for indicator in indicators if indicator.rule is None
    ]
    ranges = compute_column_ranges(population_df, min_max_cols) if min_max_cols else {}
    return {
        indicator.name: (
            indicator.rule(col(indicator.name))
            if indicator.rule
            else min_max_points(col(indicator.name), *ranges[indicator.name])
        )
        for indicator in indicators
    }


def with_scores(population_df: DataFrame, criteria: Sequence[Criterion]) -> DataFrame:
    """Add one column per criterion, their weighted ``total``, and ``score``: the total min-max scaled to 0-100.

    Scores are relative to ``population_df``, so filter afterwards. It is scanned twice to compute the ranges.
    """
    points = build_point_columns(population_df, criteria)
    scored_df = population_df.withColumns(
        {
            criterion.name: weighted_mean(
                (points[indicator.name], indicator.weight)
                for indicator in criterion.indicators
            )
            for criterion in criteria
        }
    )
    total = weighted_sum(
        (col(criterion.name), criterion.weight) for criterion in criteria
    )
    return min_max_scale(scored_df.withColumn("total", total), "total", into="score")
