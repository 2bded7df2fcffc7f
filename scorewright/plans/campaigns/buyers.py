"""Analysis of the suppliers that made a purchase."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from scorewright.functions.times import elapsed_days
from scorewright.operators.summaries import count_by_class
from scorewright.plans.campaigns.call_lists import likely_buyers
from scorewright.plans.samples.list_upkeep import find_new_members
from scorewright.plans.suppliers.names import get_uniquely_named_suppliers
from scorewright.plans.suppliers.population import (
    INDICATORS,
    get_approved_suppliers,
    with_approval,
)
from scorewright.runtime import pin, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

HIT, MISS = "hit", "miss"

_SUPPLIER_COLUMNS = ("supplier_id", *INDICATORS, "regchecktime", "createtime")


def review_predictions(tables: Tables) -> DataFrame:
    """Return one row per new member, with whether it was predicted and the data of its first approved supplier."""
    predicted = (
        likely_buyers(tables.leads, inclusive=True)
        .select("name")
        .distinct()
        .withColumn("outcome", lit(HIT))
    )
    first_approved_id = F.min(when(col("approved"), col("supplier_id"))).alias(
        "supplier_id"
    )
    supplier_by_name = (
        with_approval(tables.registry, tables.metrics)
        .groupBy("name")
        .agg(first_approved_id)
    )
    members = pin(
        find_new_members(tables.name_lists)
        .join(predicted, "name", "left")
        .join(supplier_by_name.withColumn("registered", lit(True)), "name", "left")
        .fillna({"outcome": MISS, "registered": False})
    )
    # Members without a supplier bypass the join to avoid skew: their null join keys would all go to one task.
    suppliers = get_approved_suppliers(tables.registry, tables.metrics).select(
        *_SUPPLIER_COLUMNS
    )
    unmatched = members.where(col("supplier_id").isNull())
    reviewed = members.join(suppliers, "supplier_id").unionByName(
        unmatched, allowMissingColumns=True
    )
    return reviewed.select("name", "outcome", "registered", *_SUPPLIER_COLUMNS)


def prediction_review_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which members added since the last snapshot were predicted or missed, with their supplier data."""
    output = Output(spark, output_dir)
    reviewed = pin(review_predictions(Tables(spark, input_dir, strict=True)))
    hits, misses = (
        reviewed.where(col("outcome") == outcome).drop("outcome")
        for outcome in (HIT, MISS)
    )
    run_together(
        spark,
        [
            partial(output.csv, "hits", hits),
            partial(output.csv, "misses", misses),
            partial(
                output.report,
                "outcomes",
                count_by_class(reviewed, "outcome", (HIT, MISS), "members"),
            ),
            partial(
                output.report,
                "unregistered_misses",
                misses.where(~col("registered")).select("name"),
            ),
        ],
    )
    return reviewed


def conversion_age_distribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_age_days: int = 91,
) -> DataFrame:
    """Count suppliers by days to first purchase, up to three months by default, to help choose contact windows.

    A purchase made before the supplier's start counts as day 0.
    """
    tables = Tables(spark, input_dir)
    dated_conversions = tables.conversions.where(col("opened_at").isNotNull())
    buyers = (
        dated_conversions.groupBy("name")
        .agg(F.min("opened_at").alias("opened_at"))
        .join(get_uniquely_named_suppliers(tables), "name")
    )
    age_days = greatest(elapsed_days(col("latest_start"), col("opened_at")), lit(0))
    early_buyers = buyers.select(age_days.alias("age_days")).where(
        col("age_days") <= max_age_days
    )
    daily_counts = count_by_class(
        early_buyers, "age_days", range(max_age_days + 1), "buyers"
    )
    # The unpartitioned window is safe because there is only one row per day.
    distribution = pin(
        daily_counts.withColumn(
            "cumulative_buyers", F.sum("buyers").over(Window.orderBy("age_days"))
        )
    )
    Output(spark, output_dir).csv("conversion_ages", distribution)
    return distribution
