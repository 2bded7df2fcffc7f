"""The conversion funnel from issued lead lists through calls to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from scorewright.functions.points import first_match
from scorewright.plans.campaigns.backtest import build_name_histories
from scorewright.plans.intent.labels import INTENTS, is_valid_call
from scorewright.sources.tables import Tables

INTENT_BY_OUTCOME = dict(
    zip(INTENTS, ("refused", "accepted", "undecided"), strict=True)
)
NOT_CALLED, NO_ANSWER = "not_called", "no_answer"


def campaign_call_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count listed names, calls, and buyers in the same or the next campaign, per campaign and call outcome.

    A name's outcome is its last stated intent in that campaign. Leads, calls and purchases are each aggregated to one
    row per name before the join, so a heavily repeated name causes no skew.
    """
    tables = Tables(spark, input_dir)
    listings = build_name_histories(tables).select(
        "name", "bought", explode("listed").alias("campaign")
    )
    calls = tables.calls.select(
        "campaign", "name", "called_at", "call_id", "intent"
    ).distinct()
    latest_intent = F.max(
        when(is_valid_call(), struct("called_at", "call_id", "intent"))
    )["intent"]
    call_summary = calls.groupBy("campaign", "name").agg(
        count("*").alias("calls"), latest_intent.alias("intent")
    )
    outcome_cases = (
        (col("intent") == intent, outcome)
        for intent, outcome in INTENT_BY_OUTCOME.items()
    )
    bought = array_contains("bought", col("campaign"))
    leads = listings.join(call_summary, ["campaign", "name"], "left").select(
        "campaign",
        "calls",
        first_match(
            [(col("calls").isNull(), NOT_CALLED), *outcome_cases], NO_ANSWER
        ).alias("outcome"),
        bought.alias("bought"),
        (~bought & array_contains("bought", col("campaign").cast("bigint") + 1)).alias(
            "bought_next"
        ),
    )
    outcome_aggregates = [
        struct(
            lit(outcome).alias("outcome"),
            count_if(has_outcome := col("outcome") == outcome).alias("leads"),
            zeroifnull(F.sum(when(has_outcome, col("calls")))).alias("calls"),
            *(
                count_if(has_outcome & col(flag)).alias(flag)
                for flag in ("bought", "bought_next")
            ),
        )
        for outcome in (NOT_CALLED, NO_ANSWER, *INTENT_BY_OUTCOME.values())
    ]
    # Padding rows have a null outcome and are not counted, but give a campaign with only null names its five rows.
    padded = leads.unionByName(
        tables.leads.select("campaign"), allowMissingColumns=True
    )
    funnel = (
        padded.groupBy("campaign")
        .agg(array(*outcome_aggregates).alias("steps"))
        .select("campaign", inline("steps"))
    )
    return funnel.withColumn(
        "purchase_rate", try_divide(col("bought") + col("bought_next"), "leads")
    )
