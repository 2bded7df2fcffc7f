"""Evaluate stored lead probabilities against the purchases made in the same campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from scorewright.functions.probability import DECISION_THRESHOLD, log_odds, sigmoid
from scorewright.models.logistic import fit_maximum_likelihood
from scorewright.operators.joins import with_match_flag
from scorewright.operators.metrics import compute_binary_metrics
from scorewright.operators.ranking import with_rank
from scorewright.runtime import pin, create_small_df
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

# Leads between this probability and the decision threshold are worth a second attempt.
SECOND_CHANCE_THRESHOLD = 0.4


def with_purchase_label(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the lead matches a conversion on campaign and name, else 0."""
    flagged = with_match_flag(
        leads, conversions, ["campaign", "name"], "lead_id", "label"
    )
    return flagged.withColumn("label", col("label").cast("int"))


def get_evaluable_leads(tables: Tables) -> DataFrame:
    """Return the leads that have a name and a valid probability, with their purchase label."""
    valid_leads = tables.leads.where(
        col("name").isNotNull() & col("probability").between(0, 1)
    )
    return with_purchase_label(valid_leads, tables.conversions).select(
        "lead_id", "campaign", "label", "probability"
    )


def probability_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leads and conversions per campaign and band: likely, second-chance, unlikely or unscored."""
    tables = Tables(spark, input_dir)
    probability = col("probability")
    band_conditions = {
        "likely": probability >= DECISION_THRESHOLD,
        "second_chance": (probability >= SECOND_CHANCE_THRESHOLD)
        & (probability < DECISION_THRESHOLD),
        "unlikely": probability < SECOND_CHANCE_THRESHOLD,
        "unscored": probability.isNull(),
    }
    band_counts = [
        struct(
            lit(band).alias("band"),
            count_if(in_band).alias("leads"),
            count_if(in_band & (col("label") == 1)).alias("converted"),
        )
        for band, in_band in band_conditions.items()
    ]
    by_campaign = with_purchase_label(tables.leads, tables.conversions).groupBy(
        "campaign"
    )
    return by_campaign.agg(array(*band_counts).alias("bands")).select(
        "campaign", inline("bands")
    )


def lead_quality_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy, ROC AUC and log loss of each campaign's stored probabilities."""
    leads = get_evaluable_leads(Tables(spark, input_dir))
    return compute_binary_metrics(leads, ["campaign"]).withColumnRenamed(
        "row_count", "leads"
    )


def lead_gain_deciles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute conversions and cumulative gain per decile of each campaign's ranked list, to size future quotas."""
    leads = get_evaluable_leads(Tables(spark, input_dir))
    ranked = with_rank(
        leads, [desc("probability"), "lead_id"], ["campaign"], size="size"
    )
    deciles = ranked.groupBy(
        "campaign", expr("int(1 + 10 * (rank - 1) div size)").alias("decile")
    ).agg(
        count("*").alias("leads"),
        F.sum("label").alias("hits"),
        F.min("probability").alias("min_probability"),
    )
    campaign_window = Window.partitionBy("campaign")
    cumulative_hits = F.sum("hits").over(campaign_window.orderBy("decile"))
    total_hits = F.sum("hits").over(campaign_window)
    return deciles.withColumn(
        "cumulative_gain", try_divide(cumulative_hits, total_hits)
    )


def lead_probability_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the stored probabilities to the observed purchase rates using Platt scaling."""
    leads = pin(get_evaluable_leads(Tables(spark, input_dir))).withColumn(
        "stated", log_odds(col("probability"))
    )
    fit = fit_maximum_likelihood(leads, "label", ["stated"])
    calibration_params = create_small_df(
        spark,
        [(fit.coefficients["stated"], fit.intercept)],
        "slope double, intercept double",
    )
    Output(spark, output_dir).report("calibration", calibration_params)
    return leads.withColumn("calibrated", sigmoid(fit.log_odds())).drop("stated")
