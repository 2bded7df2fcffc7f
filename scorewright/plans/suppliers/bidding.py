"""Supplier bidding activity in tenders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    to_date,
    trunc,
)

from scorewright.functions.times import timestamp_literal
from scorewright.plans.suppliers.population import (
    get_registered_suppliers,
    sales_region,
)
from scorewright.sources.tables import Tables


def is_win() -> Column:
    """Return whether a bid was won, treating undecided (null) bids as not won."""
    return col("iswin").eqNullSafe(1)


def get_bidders_since(bids: DataFrame, since: date) -> DataFrame:
    """Return one row per supplier with a bid strictly after ``since``, flagging whether it ``won`` any of them."""
    recent_bids = bids.where(
        col("supplier_id").isNotNull() & (col("tendertime") > timestamp_literal(since))
    )
    return recent_bids.groupBy("supplier_id").agg(bool_or(is_win()).alias("won"))


def approx_active_suppliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the registered suppliers that bid and won each month, per sales region and overall.

    An approximate count would suffice, but bids are already pre-aggregated by supplier and month to avoid
    skew from high-volume suppliers in the registry join. Counting those rows is exact and needs no sketch.
    """
    tables = Tables(spark, input_dir)
    monthly_bids = (
        tables.bids.where(col("tendertime").isNotNull())
        .groupBy(
            "supplier_id", trunc(to_date("tendertime"), "month").alias("bid_month")
        )
        .agg(count("*").alias("bids"), bool_or(is_win()).alias("won"))
    )
    supplier_regions = get_registered_suppliers(tables.registry).select(
        "supplier_id", sales_region(col("province")).alias("home")
    )
    return (
        monthly_bids.join(supplier_regions, "supplier_id")
        .withColumn("region", explode(array("home", lit("all"))))
        .groupBy("bid_month", "region")
        .agg(
            F.sum("bids").alias("bids"),
            count("*").alias("bidders"),
            count_if("won").alias("winners"),
        )
    )
