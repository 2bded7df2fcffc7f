"""Streaming attribution of purchases to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, count

from scorewright.plans.campaigns.backtest import LOOKBACK_CAMPAIGNS
from scorewright.runtime import stash
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import Tables
from scorewright.streaming.feeds import FILES_PER_BATCH, Feed

_SCHEMA = "campaign int, name string, opened_at timestamp_ntz, reports bigint, credited_campaign int, fresh boolean"


def attribute_purchases(
    conversions: DataFrame, campaigns_by_name: DataFrame
) -> DataFrame:
    """Return one row per campaign and buyer, attributed to the first campaign in the lookback window to list them.

    ``campaigns_by_name`` has one row per ``name``, with the array of campaigns that listed it in ``listed``.
    """
    purchases = (
        conversions.where(col("name").isNotNull())
        .groupBy("campaign", "name")
        .agg(F.min("opened_at").alias("opened_at"), count("*").alias("reports"))
    )
    recent_campaigns = F.filter(
        "listed",
        lambda x: (col("campaign").cast("bigint") - x).between(0, LOOKBACK_CAMPAIGNS),
    )
    attributed = purchases.join(campaigns_by_name, "name", "left").withColumn(
        "credited_campaign", array_min(recent_campaigns)
    )
    return _add_fresh_flag(attributed).drop("listed")


def stream_conversion_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally attribute each reported purchase to the campaign that generated the lead."""
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    attributions = StoredTable(
        spark, output.path("attributions"), _SCHEMA, _merge_purchase_reports
    )
    campaigns_by_name = stash(
        tables.leads.groupBy("name").agg(collect_set("campaign").alias("listed"))
    )

    def process_batch(conversions: DataFrame, batch_name: str) -> None:
        attributions.upsert(
            attribute_purchases(conversions, campaigns_by_name), batch_name
        )

    Feed.open(
        tables, "campaign_conversions", output, landing_dir, files_per_batch
    ).catch_up(process_batch)
    return attributions.read()


def _merge_purchase_reports(versions: DataFrame) -> DataFrame:
    merged = versions.groupBy("campaign", "name").agg(
        F.min("opened_at").alias("opened_at"),
        F.sum("reports").alias("reports"),
        F.min("credited_campaign").alias("credited_campaign"),
    )
    return _add_fresh_flag(merged)


def _add_fresh_flag(purchases: DataFrame) -> DataFrame:
    """Add the ``fresh`` column, which is true unless the purchase is attributed to an earlier campaign."""
    return purchases.withColumn(
        "fresh", coalesce("credited_campaign", "campaign") == col("campaign")
    )
