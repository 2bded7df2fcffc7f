"""Expressions for converting raw values to points and combining them. Null values produce null points."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, try_divide, when, zeroifnull

MAX_POINTS = 100.0

_ROUNDING_SCALE = 1e9


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, else ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def linear_points(value: Column, factor: float, cap: float | None = None) -> Column:
    """Return ``factor`` points per unit of ``value``, optionally capped at ``cap``."""
    points = value * float(factor)
    return points if cap is None else when(points > cap, float(cap)).otherwise(points)


def code_points(value: Column, points: Mapping[int, float]) -> Column:
    """Map a code to its points; unmapped codes fall back to their own numeric value."""
    return first_match(
        ((value == code, float(score)) for code, score in points.items()),
        value.cast("double"),
    )


def tier_points(value: Column, up_to: Mapping[float, float], above: float) -> Column:
    """Map ``value`` to points using tiers with inclusive upper bounds."""
    tiers = [(value <= bound, float(score)) for bound, score in sorted(up_to.items())]
    return first_match([*tiers, (value.isNotNull(), float(above))])


def min_max_points(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale ``value`` from ``low`` (0 points) to ``high`` (100); return 0 if the bounds are equal."""
    if low == high:
        return when(value.isNotNull(), 0.0)
    return MAX_POINTS * (value.cast("double") - low) / (high - low)


def weighted_sum(terms: Iterable[tuple[Column, float]]) -> Column:
    """Return the weighted sum of ``(value, weight)`` pairs, added in the given order."""
    return reduce(add, (value * weight for value, weight in terms), lit(0.0))


def weighted_mean(terms: Iterable[tuple[Column, float]]) -> Column:
    """Return the :func:`weighted_sum` with the weights normalised to sum to 1."""
    terms = list(terms)
    return weighted_sum(terms) / sum(weight for _, weight in terms)


def row_total(columns: Iterable[str]) -> Column:
    """Sum ``columns`` row-wise, treating nulls as 0."""
    return reduce(add, (zeroifnull(column) for column in columns))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 where the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def round_off_noise(value: Column) -> Column:
    """Round to 9 decimal places, so floating-point error cannot push a value across a threshold.

    Avoids ``round``, which would allocate a decimal object per row.
    """
    return rint(value * _ROUNDING_SCALE) / _ROUNDING_SCALE
