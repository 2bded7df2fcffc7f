"""Weighted supplier scores and their distribution."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorewright.functions.points import code_points, linear_points, tier_points
from scorewright.operators.criteria import (
    Criterion,
    Indicator,
    build_point_columns,
    with_scores,
)
from scorewright.operators.scaling import min_max_scale
from scorewright.operators.summaries import histogram
from scorewright.plans.suppliers.population import INDICATORS, get_approved_suppliers
from scorewright.runtime import stash
from scorewright.sources.tables import Tables

# Point rules for ratings out of 5, document counts, firm type and registered capital tiers.
_RATING_RULE = partial(linear_points, factor=20)
_DOCUMENTS_RULE = partial(linear_points, factor=5, cap=100)
_FIRM_TYPE_RULE = partial(code_points, points={1: 100, 2: 50, 3: 0})
_CAPITAL_RULE = partial(
    tier_points, up_to={1_000: 10, 10_000: 30, 100_000: 60, 500_000: 80}, above=100
)

# The scoring hierarchy: each criterion's weight in the total and each indicator's weight in its criterion.
CRITERIA = (
    Criterion(
        "commerce",
        0.2,
        (
            Indicator("attach_count", 0.1, _DOCUMENTS_RULE),
            Indicator("type", 0.2, _FIRM_TYPE_RULE),
            Indicator("fund", 0.3, _CAPITAL_RULE),
            Indicator("service_level_average", 0.1, _RATING_RULE),
        ),
    ),
    Criterion(
        "technical",
        0.3,
        (
            Indicator("instock_service_average", 0.1, _RATING_RULE),
            Indicator("instock_product_average", 0.15, _RATING_RULE),
            Indicator("instock_deliverspeed_average", 0.25, _RATING_RULE),
            Indicator("iswin_count", 0.3),
        ),
    ),
    Criterion("price", 0.1, (Indicator("price_level_average", 1.0, _RATING_RULE),)),
    Criterion(
        "credit",
        0.4,
        (
            Indicator("tender_count", 0.1),
            Indicator("semester_tender_count", 0.1),
            Indicator("bidconcern_count", 0.1),
            Indicator("semester_bidconcern_count", 0.1),
            Indicator("login_days", 0.1),
            Indicator("semester_login_days", 0.1),
            Indicator("integrity_count", 0.15, partial(linear_points, factor=2)),
            Indicator("contract_rate", 0.05, partial(linear_points, factor=100)),
            Indicator("instock_honesty_average", 0.05, _RATING_RULE),
        ),
    ),
)

# A few very large suppliers skew the scale, so the residual scores exclude scores above this cutoff.
RESIDUAL_CUTOFF = 40


def build_scoring_population(
    registry: DataFrame, metrics: DataFrame, *extra_cols: str
) -> DataFrame:
    """Materialize the indicators and ``extra_cols`` of approved suppliers so all scoring passes reuse one join."""
    return stash(
        get_approved_suppliers(registry, metrics).select(
            "supplier_id", *INDICATORS, *extra_cols
        )
    )


def score_suppliers(
    registry: DataFrame, metrics: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return :func:`build_scoring_population` with the criterion scores, their ``total`` and the 0-100 ``score``."""
    return with_scores(
        build_scoring_population(registry, metrics, *extra_cols), CRITERIA
    )


def residual_scores(scored: DataFrame, cutoff: float = RESIDUAL_CUTOFF) -> DataFrame:
    """Filter to scores at or below ``cutoff`` and min-max scale them to 0-100."""
    return min_max_scale(
        scored.where(col("score") <= cutoff).select("supplier_id", "score"),
        "score",
        into="score",
    )


def build_score_histograms(scored: DataFrame, residual: DataFrame) -> DataFrame:
    """Build ten-bin histograms of all scores and of the residual scores."""
    overall_histogram, residual_histogram = (
        histogram(df, "score", "suppliers").select(lit(scope).alias("scope"), "*")
        for scope, df in (("all", scored), ("residual", residual))
    )
    return overall_histogram.union(residual_histogram)


def indicator_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each approved supplier's 18 indicators to points."""
    tables = Tables(spark, input_dir)
    suppliers = get_approved_suppliers(tables.registry, tables.metrics)
    return suppliers.withColumns(build_point_columns(suppliers, CRITERIA)).select(
        "supplier_id", *INDICATORS
    )


def composite_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each approved supplier's four criterion scores, their total and the 0-100 score."""
    tables = Tables(spark, input_dir)
    scored = score_suppliers(tables.registry, tables.metrics)
    return scored.select(
        "supplier_id", *(criterion.name for criterion in CRITERIA), "total", "score"
    )


def residual_supplier_scores(
    spark: SparkSession, input_dir: str, cutoff: float = RESIDUAL_CUTOFF
) -> DataFrame:
    """Return supplier scores rescaled to 0-100 after excluding outliers above ``cutoff``."""
    return residual_scores(_materialize_scores(spark, input_dir), cutoff)


def score_histograms(
    spark: SparkSession, input_dir: str, cutoff: float = RESIDUAL_CUTOFF
) -> DataFrame:
    """Return ten-bin histograms of supplier scores, with and without the outliers above ``cutoff``."""
    scored = _materialize_scores(spark, input_dir)
    return build_score_histograms(scored, residual_scores(scored, cutoff))


def _materialize_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize the scores so that downstream filters do not re-evaluate the scoring hierarchy."""
    return stash(composite_score(spark, input_dir).select("supplier_id", "score"))
