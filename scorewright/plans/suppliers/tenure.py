"""Supplier tenure on the platform and cohort assignment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, when

from scorewright.functions.times import (
    DAYS_PER_YEAR,
    timestamp_literal,
    parse_time,
    elapsed_days,
)
from scorewright.plans.suppliers.population import get_approved_entries
from scorewright.sources.tables import Tables

AS_OF = date(2019, 12, 31)
PLATFORM_LAUNCH = date(2015, 4, 8)

NEW, ESTABLISHED = "new", "established"
MIN_ESTABLISHED_YEARS = 0.25


def cohort(
    years: Column, min_established_years: float = MIN_ESTABLISHED_YEARS
) -> Column:
    """Return ``'new'`` for tenure below ``min_established_years`` and ``'established'`` otherwise."""
    return when(years < min_established_years, NEW).otherwise(ESTABLISHED)


def with_registration_times(suppliers: DataFrame) -> DataFrame:
    """Add ``approved_at`` and ``created_at``, which are null where the registry value is not a valid timestamp."""
    return suppliers.withColumns(
        {
            "approved_at": parse_time(col("regchecktime")),
            "created_at": parse_time(col("createtime")),
        }
    )


def with_tenure(suppliers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add both tenure measures, each as a start timestamp and in whole days, and the ``cohort``.

    Sales measures tenure from the later of approval and creation (``latest_``). The supplier score uses approval,
    falling back to creation (``first_valid_``). Missing or invalid timestamps default to the platform launch date.
    """
    launch_ts = timestamp_literal(PLATFORM_LAUNCH)
    as_of_ts = timestamp_literal(as_of)
    start_times_df = with_registration_times(suppliers).withColumns(
        {
            "latest_start": greatest(
                coalesce("approved_at", launch_ts), coalesce("created_at", launch_ts)
            ),
            "first_valid_start": coalesce("approved_at", "created_at", launch_ts),
        }
    )
    tenure_df = start_times_df.withColumns(
        {
            "latest_days": elapsed_days(col("latest_start"), as_of_ts),
            "first_valid_days": elapsed_days(col("first_valid_start"), as_of_ts),
        }
    )
    return tenure_df.withColumn("cohort", cohort(col("latest_days") / DAYS_PER_YEAR))


def supplier_tenure(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return both tenure measures and the cohort for each approved supplier."""
    tables = Tables(spark, input_dir)
    return with_tenure(
        get_approved_entries(tables.registry, tables.metrics), as_of
    ).select(
        "supplier_id",
        "latest_start",
        "first_valid_start",
        "latest_days",
        "first_valid_days",
        "cohort",
    )
