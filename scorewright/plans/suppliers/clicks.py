"""Membership page clicks, attributed to suppliers through their login accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from scorewright.functions.points import row_total
from scorewright.plans.suppliers.population import with_approval
from scorewright.sources.tables import Tables

CLICK_TYPES = range(1, 10)


def has_known_type() -> Column:
    """Return whether the click type is in ``CLICK_TYPES``. The result is never null."""
    return col("operator_type").isNotNull() & col("operator_type").between(
        CLICK_TYPES[0], CLICK_TYPES[-1]
    )


def with_supplier_id(account_clicks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up the ``supplier_id`` for each ``user_id`` and drop rows without one.

    Pre-aggregate clicks by account to avoid join skew: a single account can dominate the log.
    """
    account_suppliers = accounts.select(
        col("id").alias("user_id"), col("company_id").alias("supplier_id")
    )
    return account_clicks.join(
        account_suppliers.where(col("supplier_id").isNotNull()), "user_id"
    )


def compute_click_totals(tables: Tables) -> DataFrame:
    """Count clicks of all known types as ``operate_total``, for each supplier that has any."""
    account_clicks = tables.clicks.where(has_known_type()).groupBy("user_id").count()
    return (
        with_supplier_id(account_clicks, tables.accounts)
        .groupBy("supplier_id")
        .agg(F.sum("count").alias("operate_total"))
    )


def aggregate_clicks_by_type(clicks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the click count (``operate_num``) and latest click time per supplier and known type."""
    click_events = clicks.where(has_known_type()).select(
        "user_id",
        "operator_type",
        lit(1).alias("operate_num"),
        col("operate_time").alias("last_click_at"),
    )
    return add_up_clicks(
        with_supplier_id(add_up_clicks(click_events, "user_id"), accounts)
    )


def add_up_clicks(counts: DataFrame, owner: str = "supplier_id") -> DataFrame:
    """Merge partial aggregates of :func:`aggregate_clicks_by_type` by the ``owner`` column and click type."""
    return counts.groupBy(owner, "operator_type").agg(
        F.sum("operate_num").alias("operate_num"),
        F.max("last_click_at").alias("last_click_at"),
    )


def unapproved_clickers(suppliers: DataFrame, click_totals: DataFrame) -> DataFrame:
    """Return unapproved ``suppliers`` with their :func:`compute_click_totals`, which the feature table excludes."""
    unapproved_df = suppliers.where(~col("approved"))
    return unapproved_df.join(click_totals, "supplier_id").select(
        "supplier_id", "name", "state", "has_metrics", "operate_total"
    )


def click_type_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each registered supplier's click counts into one column per click type, plus a total."""
    tables = Tables(spark, input_dir)
    type_columns = [f"type{code}" for code in CLICK_TYPES]
    counts = aggregate_clicks_by_type(tables.clicks, tables.accounts)
    pivoted_df = (
        counts.withColumn("column", concat(lit("type"), "operator_type"))
        .groupBy("supplier_id")
        .agg(
            *(
                F.sum(when(col("column") == name, col("operate_num"))).alias(name)
                for name in type_columns
            )
        )
    )
    suppliers = with_approval(tables.registry, tables.metrics).select(
        "supplier_id", "approved"
    )
    supplier_clicks = suppliers.join(pivoted_df, "supplier_id", "left").fillna(
        0, type_columns
    )
    return supplier_clicks.withColumn("operate_total", row_total(type_columns))


def unapproved_supplier_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return suppliers that have membership page clicks but are excluded from all models as unapproved."""
    tables = Tables(spark, input_dir)
    return unapproved_clickers(
        with_approval(tables.registry, tables.metrics), compute_click_totals(tables)
    )
