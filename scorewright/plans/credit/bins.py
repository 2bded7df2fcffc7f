"""Weight of evidence (WoE) binning of historical borrower predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from scorewright.models.binning import Binning
from scorewright.models.scorecard import (
    MIN_INFORMATION_VALUE,
    select_informative_predictors,
)
from scorewright.operators.summaries import (
    compute_column_statistics,
    coalesce_for_sketch,
    percentile_sketch,
)
from scorewright.runtime import create_small_df
from scorewright.sources.tables import Tables

NUMERIC_PREDICTORS = (
    "utilization",
    "age",
    "late_payments",
    "debt_ratio",
    "monthly_income",
    "open_lines",
    "dependents",
    "guarantees",
)
TEXT_PREDICTORS = ("housing", "occupation")
PREDICTORS = (*NUMERIC_PREDICTORS, *TEXT_PREDICTORS)


def complete_borrowers(tables: Tables) -> DataFrame:
    """Return the borrowers usable for training: those with a target of 0 or 1 and no missing predictors."""
    return tables.borrowers.where(col("target").isin(0, 1)).dropna(subset=PREDICTORS)


def woe_numeric_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bins of each numeric predictor that best separate defaulters, with their weight of evidence."""
    return Binning.fit(
        complete_borrowers(Tables(spark, input_dir)), "target", NUMERIC_PREDICTORS
    ).numeric_bins()


def woe_categorical_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin the categorical predictors, pooling rare values, and return each category with its bin."""
    binning = Binning.fit(
        complete_borrowers(Tables(spark, input_dir)),
        "target",
        categorical=TEXT_PREDICTORS,
    )
    return binning.category_bins().select(
        "predictor",
        "category",
        "bin_no",
        col("size").alias("borrowers"),
        "positives",
        "negatives",
        "woe",
        "iv",
    )


def information_value_selection(
    spark: SparkSession, input_dir: str, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Rank the predictors by information value and flag those selected for the scorecard."""
    binning = _fit_binning(Tables(spark, input_dir))
    selected = select_informative_predictors(binning, threshold)
    iv_by_predictor = {
        predictor: binning.information_value(predictor)
        for predictor, bins in binning.bins.items()
        if bins
    }
    ranking = sorted(
        iv_by_predictor,
        key=lambda predictor: (-round(iv_by_predictor[predictor], 9), predictor),
    )
    return create_small_df(
        spark,
        [
            (
                name,
                len(binning.bins[name]),
                iv_by_predictor[name],
                name in selected,
                rank,
            )
            for rank, name in enumerate(ranking, 1)
        ],
        "predictor string, bins int, iv double, kept boolean, iv_rank int",
    )


def woe_transform(spark: SparkSession, input_dir: str) -> DataFrame:
    """WoE-encode the predictors of all borrowers, including incomplete rows."""
    tables = Tables(spark, input_dir)
    return _fit_binning(tables).transform(tables.borrowers, "row_id")


def approx_credit_cut_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate percentiles 1 to 99 of all numeric predictors in a single pass, without sorting."""
    borrowers = coalesce_for_sketch(complete_borrowers(Tables(spark, input_dir)))
    sketches = compute_column_statistics(
        borrowers, NUMERIC_PREDICTORS, cuts=percentile_sketch("value", range(1, 100))
    )
    cut_points = sketches.select(
        "column", "row_count", explode("cuts").alias("pct", "cut_value")
    )
    return cut_points.select(
        col("column").alias("predictor"),
        "pct",
        col("row_count").alias("borrowers"),
        "cut_value",
    )


def _fit_binning(tables: Tables) -> Binning:
    return Binning.fit(
        complete_borrowers(tables), "target", NUMERIC_PREDICTORS, TEXT_PREDICTORS
    )
