"""Model features for approved suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from scorewright.functions.times import DAYS_PER_YEAR
from scorewright.operators.summaries import (
    compute_column_statistics,
    coalesce_for_sketch,
    percentile_sketch,
)
from scorewright.plans.suppliers.clicks import compute_click_totals
from scorewright.plans.suppliers.population import INDICATORS, get_approved_suppliers
from scorewright.plans.suppliers.tenure import AS_OF, with_tenure
from scorewright.runtime import stash
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

FEATURES = (*INDICATORS, "operate_total", "years")
FEATURE_COLUMNS_DDL = ", ".join(f"{feature} double" for feature in FEATURES)
FEATURE_SCHEMA = (
    f"supplier_id bigint, name string, province string, {FEATURE_COLUMNS_DDL}"
)

_FEATURE_TABLE = "supplier_features"


def build_profile_features(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return one row per approved supplier with its indicators (nulls filled with 0) and tenure in years."""
    return with_tenure(
        get_approved_suppliers(tables.registry, tables.metrics), as_of
    ).selectExpr(
        "supplier_id",
        "name",
        "province",
        *(f"nvl(double({indicator}), 0d) AS {indicator}" for indicator in INDICATORS),
        f"latest_days / {DAYS_PER_YEAR} AS years",
    )


def with_click_totals(profiles: DataFrame, click_totals: DataFrame) -> DataFrame:
    """Add each supplier's total membership page clicks to the output of :func:`build_profile_features`."""
    joined_df = profiles.join(click_totals, "supplier_id", "left")
    filled_df = joined_df.withColumn(
        "operate_total", zeroifnull("operate_total").cast("double")
    )
    return filled_df.select("supplier_id", "name", "province", *FEATURES)


def build_features(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Build the 20 model features for each approved supplier."""
    return with_click_totals(
        build_profile_features(tables, as_of), compute_click_totals(tables)
    )


def publish_features(tables: Tables, output: Output, as_of: date = AS_OF) -> DataFrame:
    """Write the output of :func:`build_features` to a table and return the stored copy."""
    return output.table(_FEATURE_TABLE, build_features(tables, as_of))


def read_features(output: Output) -> DataFrame:
    """Read the table written by :func:`publish_features`."""
    return output.spark.read.schema(FEATURE_SCHEMA).parquet(output.path(_FEATURE_TABLE))


def supplier_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the 20 model features for each approved supplier and write them to a table."""
    return publish_features(
        Tables(spark, input_dir, strict=True), Output(spark, output_dir), as_of
    )


def approx_feature_outliers(
    spark: SparkSession,
    input_dir: str,
    low_pct: int = 1,
    high_pct: int = 99,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each feature's min, max, approximate percentile bounds and exact counts outside those bounds."""
    features = stash(build_features(Tables(spark, input_dir), as_of).select(*FEATURES))
    percentiles_df = compute_column_statistics(
        coalesce_for_sketch(features),
        FEATURES,
        at=percentile_sketch("value", [low_pct, high_pct]),
    )
    bounds_by_feature = {row.column: row.at or {} for row in percentiles_df.collect()}
    low_bound, high_bound = (
        lit([bounds_by_feature[feature].get(percentile) for feature in FEATURES])[
            col("place")
        ].cast("double")
        for percentile in (low_pct, high_pct)
    )
    value = col("value")
    stats_df = compute_column_statistics(
        features,
        FEATURES,
        min_value=F.min(value),
        max_value=F.max(value),
        low_bound=low_bound,
        high_bound=high_bound,
        below_count=count_if(value < low_bound),
        above_count=count_if(value > high_bound),
    )
    return stats_df.where(col("row_count") > 0).withColumnsRenamed(
        {"column": "feature", "row_count": "suppliers"}
    )
