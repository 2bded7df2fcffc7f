"""The supplier population to score and its raw indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

ACCEPTED_STATE = 2

INDICATORS = (
    "attach_count",
    "type",
    "fund",
    "service_level_average",
    "instock_service_average",
    "instock_product_average",
    "instock_deliverspeed_average",
    "iswin_count",
    "price_level_average",
    "tender_count",
    "semester_tender_count",
    "bidconcern_count",
    "semester_bidconcern_count",
    "login_days",
    "semester_login_days",
    "integrity_count",
    "contract_rate",
    "instock_honesty_average",
)

# The Yangtze delta sales region: Shanghai, Jiangsu, Zhejiang and Anhui.
DELTA_PROVINCES = ("上海市", "江苏省", "浙江省", "安徽省")


def get_registered_suppliers(registry: DataFrame) -> DataFrame:
    """Return the registry with ``id`` renamed to ``supplier_id``, the join key used by the other tables."""
    return registry.withColumnRenamed("id", "supplier_id")


def get_approved_suppliers(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return accepted suppliers that have metrics, with the columns of both tables."""
    return _get_accepted_suppliers(registry).join(metrics, "supplier_id")


def get_approved_entries(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return only the registry columns of :func:`get_approved_suppliers`, for plans that need no metrics."""
    return _get_accepted_suppliers(registry).join(metrics, "supplier_id", "left_semi")


def with_approval(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return all registered suppliers with ``has_metrics`` and ``approved`` flags."""
    metrics_flags = metrics.select("supplier_id", lit(True).alias("has_metrics"))
    flagged_df = (
        get_registered_suppliers(registry)
        .join(metrics_flags, "supplier_id", "left")
        .fillna(False, ["has_metrics"])
    )
    return flagged_df.withColumn(
        "approved", col("has_metrics") & col("state").eqNullSafe(ACCEPTED_STATE)
    )


def sales_region(
    province: Column, delta_provinces: Sequence[str] = DELTA_PROVINCES
) -> Column:
    """Return ``'delta'`` for an exact match in ``delta_provinces`` and ``'other'`` otherwise, including for null."""
    return when(province.isin(*delta_provinces), "delta").otherwise("other")


def _get_accepted_suppliers(registry: DataFrame) -> DataFrame:
    return get_registered_suppliers(registry).where(col("state") == ACCEPTED_STATE)
