"""Supplier activeness and lifecycle segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    explode,
    lit,
    try_divide,
)

from scorewright.functions.points import first_match, safe_ratio, round_off_noise
from scorewright.functions.times import DAYS_PER_YEAR
from scorewright.operators.summaries import (
    coalesce_for_sketch,
    group_by_all_combinations,
    sort_single_partition,
    percentile_sketch,
)
from scorewright.plans.evaluation.scores import (
    build_score_histograms,
    residual_scores,
    score_suppliers,
)
from scorewright.plans.suppliers.population import get_approved_suppliers
from scorewright.plans.suppliers.tenure import AS_OF, with_tenure
from scorewright.runtime import run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

SEGMENTS = (
    "new",
    "unscored",
    "old_low",
    "old_high_dormant",
    "old_high_fading",
    "old_high_active",
)

_COUNTER_COLUMNS = (
    "tender_count",
    "semester_tender_count",
    "bidconcern_count",
    "semester_bidconcern_count",
    "login_days",
    "semester_login_days",
)


def with_tenure_years(registry: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add ``years``, the tenure used for supplier evaluation."""
    return with_tenure(registry, as_of).withColumn(
        "years", col("first_valid_days") / DAYS_PER_YEAR
    )


def with_activeness(
    suppliers: DataFrame, tender_weight: float = 0.7, login_weight: float = 0.3
) -> DataFrame:
    """Add ``activeness`` and its two terms. A value of 1 means the last half-year matches the supplier's average."""

    def weighted_term(weight: float, counter_col: str) -> Column:
        return safe_ratio(
            weight * 2 * col("years") * col(f"semester_{counter_col}"), col(counter_col)
        )

    terms = {
        "tender_term": weighted_term(tender_weight, "tender_count"),
        "login_term": weighted_term(login_weight, "login_days"),
    }
    return suppliers.withColumns(terms).withColumn(
        "activeness", round_off_noise(col("tender_term") + col("login_term"))
    )


def lifecycle_segment(
    max_new_years: float = 0.5,
    max_low_score: float = 20,
    max_dormant: float = 0.1,
    max_fading: float = 0.4,
) -> Column:
    """Return the first of ``SEGMENTS`` that a row matches. The arguments are inclusive upper bounds."""
    conditions = (
        col("years") <= max_new_years,
        col("score").isNull(),
        col("score") <= max_low_score,
        col("activeness") <= max_dormant,
        col("activeness") <= max_fading,
    )
    return first_match(zip(conditions, SEGMENTS[:-1], strict=True), SEGMENTS[-1])


def evaluate_suppliers(
    registry: DataFrame, metrics: DataFrame, *extra_cols: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each approved supplier with its score, tenure in years, activeness, ``segment`` and ``extra_cols``."""
    scored = score_suppliers(
        with_tenure_years(registry, as_of), metrics, "years", *extra_cols
    )
    return with_activeness(scored).withColumn("segment", lifecycle_segment())


def summarize_segments(evaluated: DataFrame) -> DataFrame:
    """Compute the supplier count, share, mean score and mean activeness per segment, including empty segments."""
    supplier_count = count("supplier_id")
    summary = group_by_all_combinations(evaluated, segment=SEGMENTS).agg(
        supplier_count.alias("suppliers"),
        try_divide(supplier_count, lit(evaluated.count())).alias("share"),
        avg("score").alias("mean_score"),
        avg("activeness").alias("mean_activeness"),
    )
    return sort_single_partition(
        summary, array_position(lit(list(SEGMENTS)), col("segment"))
    )


def supplier_activeness(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each approved supplier's bids and logins in the last half-year with its own half-year average."""
    tables = Tables(spark, input_dir)
    suppliers = get_approved_suppliers(
        with_tenure_years(tables.registry, as_of), tables.metrics
    )
    return with_activeness(suppliers).select(
        "supplier_id", "years", "tender_term", "login_term", "activeness"
    )


def supplier_evaluation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score and segment every approved supplier, and publish the scores with their distributions."""
    tables = Tables(spark, input_dir, strict=True)
    output = Output(spark, output_dir)
    columns = (
        "supplier_id",
        *_COUNTER_COLUMNS,
        "score",
        "years",
        "activeness",
        "segment",
    )
    evaluated = output.table(
        "evaluation",
        evaluate_suppliers(tables.registry, tables.metrics, as_of=as_of).select(
            *columns
        ),
    )
    residual = residual_scores(evaluated)
    run_together(
        spark,
        [
            lambda: output.csv("scores", evaluated.select("supplier_id", "score")),
            lambda: output.csv("residual_scores", residual),
            lambda: output.report(
                "histograms", build_score_histograms(evaluated, residual)
            ),
            lambda: output.report("segments", summarize_segments(evaluated)),
        ],
    )
    return evaluated


def lifecycle_segment_counts(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count suppliers per lifecycle segment: new, unscored, low-scoring, or high-scoring (dormant, fading, active)."""
    tables = Tables(spark, input_dir)
    return summarize_segments(
        evaluate_suppliers(tables.registry, tables.metrics, as_of=as_of)
    )


def approx_score_percentiles(
    spark: SparkSession,
    input_dir: str,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute approximate score percentiles per segment and overall, for reviewing the fixed thresholds."""
    tables = Tables(spark, input_dir)
    evaluated = evaluate_suppliers(tables.registry, tables.metrics, as_of=as_of)
    sketches = (
        coalesce_for_sketch(evaluated)
        .select("score", explode(array("segment", lit("all"))).alias("segment"))
        .groupBy("segment")
        .agg(
            count("score").alias("suppliers"),
            percentile_sketch("score", percents).alias("at"),
        )
    )
    estimates = sketches.select(
        "segment", "suppliers", explode("at").alias("pct", "score")
    )
    return estimates.select("segment", "pct", "suppliers", "score")
