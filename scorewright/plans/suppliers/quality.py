"""Data quality checks to run on the source tables before scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from scorewright.operators.joins import with_match_flag
from scorewright.operators.summaries import profile_columns
from scorewright.plans.suppliers.clicks import has_known_type
from scorewright.plans.suppliers.names import PAID, filter_name_lists
from scorewright.plans.suppliers.population import (
    ACCEPTED_STATE,
    INDICATORS,
    get_approved_suppliers,
    with_approval,
)
from scorewright.plans.suppliers.tenure import with_registration_times
from scorewright.sources.tables import Tables

PAYING_LEVEL = 3


def supplier_input_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the data type, missing values, zeros and range of each raw indicator for approved suppliers."""
    tables = Tables(spark, input_dir)
    return profile_columns(
        get_approved_suppliers(tables.registry, tables.metrics).select(*INDICATORS),
        zeros=count_if(col("value") == 0),
        min_value=F.min("value"),
        max_value=F.max("value"),
        mean_value=avg("value"),
    ).withColumnRenamed("column", "indicator")


def source_integrity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each check, count the source rows that sample building would silently drop or mislabel."""
    tables = Tables(spark, input_dir)
    audits = (_audit_registry, _audit_metrics, _audit_accounts, _audit_clicks)
    return reduce(DataFrame.union, (audit(tables) for audit in audits))


def _audit_registry(tables: Tables) -> DataFrame:
    registry = with_match_flag(
        tables.registry,
        filter_name_lists(tables.name_lists, PAID),
        ["name"],
        "id",
        "listed",
    )
    return _count_check_failures(
        with_registration_times(with_approval(registry, tables.metrics)).withColumn(
            "count", lit(1)
        ),
        no_metrics=(col("state") == ACCEPTED_STATE) & ~col("has_metrics"),
        no_valid_time=coalesce("approved_at", "created_at").isNull(),
        member_not_listed=(col("vip_level") == PAYING_LEVEL) & ~col("listed"),
    )


def _audit_metrics(tables: Tables) -> DataFrame:
    metric_counts = tables.metrics.select("supplier_id", lit(1).alias("count"))
    return _count_check_failures(
        _with_supplier_approval(metric_counts, tables),
        orphan_metrics=col("approved").isNull(),
    )


def _audit_accounts(tables: Tables) -> DataFrame:
    account_counts = tables.accounts.groupBy(
        col("company_id").alias("supplier_id")
    ).count()
    return _count_check_failures(
        _with_supplier_approval(account_counts, tables),
        orphan_account=col("approved").isNull(),
    )


def _audit_clicks(tables: Tables) -> DataFrame:
    """Audit clicks, pre-aggregating by account and then by supplier because either join key may be skewed."""
    account_clicks = tables.clicks.groupBy(
        "user_id", has_known_type().alias("known_type")
    ).count()
    supplier_clicks = (
        account_clicks.join(tables.accounts, col("user_id") == col("id"), "left")
        .groupBy(
            col("company_id").alias("supplier_id"),
            "known_type",
            col("id").isNull().alias("no_account"),
        )
        .agg(F.sum("count").alias("count"))
    )
    return _count_check_failures(
        _with_supplier_approval(supplier_clicks, tables),
        orphan_click=col("no_account"),
        bad_click_type=~col("known_type"),
        unapproved_click=~col("approved"),
    )


def _with_supplier_approval(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``approved``, which is null for a ``supplier_id`` that is not registered."""
    approval_df = with_approval(tables.registry, tables.metrics).select(
        "supplier_id", "approved"
    )
    return df.join(approval_df, "supplier_id", "left")


def _count_check_failures(df: DataFrame, **failure_conditions: Column) -> DataFrame:
    """Return checked and failed totals per check. Each input row represents ``count`` source rows."""
    results = [
        struct(
            lit(check_name).alias("check_name"),
            zeroifnull(F.sum("count")).alias("checked"),
            zeroifnull(F.sum(when(condition, col("count")))).alias("failed"),
        )
        for check_name, condition in failure_conditions.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
