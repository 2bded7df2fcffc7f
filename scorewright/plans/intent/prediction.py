"""Predict whether a supplier will refuse, accept or stay undecided.

Queries with the same ``run_dir`` share one persisted training run: each trains only the required epochs that have
not been checkpointed yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from scorewright.functions.probability import assign_train_test_split
from scorewright.models.network_run import NetworkRun
from scorewright.models.perceptron import EPOCHS, EPOCHS_PER_FIT
from scorewright.models.training import PROBABILITIES_COL
from scorewright.operators.joins import lookup_join
from scorewright.operators.ranking import with_rank
from scorewright.operators.summaries import count_by_class
from scorewright.plans.campaigns.call_lists import (
    likely_buyers,
    region_counts,
    regional_sheets,
)
from scorewright.plans.intent.labels import ACCEPT_INTENT, INTENTS, get_latest_intents
from scorewright.plans.suppliers.features import build_profile_features
from scorewright.plans.suppliers.population import (
    INDICATORS,
    get_registered_suppliers,
    sales_region,
)
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.runtime import pin, run_together, stash
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

INPUT_COLUMNS = (*INDICATORS, "years")
UNLABELLED = "unlabelled"
HIDDEN_WIDTHS = (64, 128, 256, 64)
# Number of leads on the overall top call sheet, and on each regional sheet filled from the remainder.
TOP_LEADS, REGIONAL_LEADS = 50, 100


def build_intent_samples(
    tables: Tables, as_of: date = AS_OF, calls: DataFrame | None = None
) -> DataFrame:
    """Return each approved supplier with its features, nullable ``label`` (joined by name) and split (``side``).

    Labels come from ``calls`` if given, otherwise from all calls. The train/test split depends only on the supplier id.
    """
    intents = get_latest_intents(tables.calls if calls is None else calls).select(
        "name", col("intent").alias("label")
    )
    labels = lookup_join(
        get_registered_suppliers(tables.registry),
        intents,
        ["name"],
        "supplier_id",
        "inner",
    )
    split = when(col("label").isNull(), UNLABELLED).otherwise(
        assign_train_test_split("supplier_id")
    )
    suppliers = build_profile_features(tables, as_of).join(
        labels.select("supplier_id", "label"), "supplier_id", "left"
    )
    return stash(suppliers.withColumn("side", split))


def train_intent_run(
    samples: DataFrame,
    hidden: Sequence[int],
    run_dir: str | None,
    epochs: Sequence[int] | None = None,
) -> NetworkRun:
    """Train on the output of :func:`build_intent_samples`, checkpoint ``epochs`` in ``run_dir`` and return the run.

    By default every tenth epoch is checkpointed, which needs no extra training steps. Without a ``run_dir`` to resume
    from, the default is the final epoch only.
    """
    run = NetworkRun(Output(samples.sparkSession, run_dir))
    checkpoint_interval = EPOCHS_PER_FIT if run_dir else EPOCHS
    run.train(
        samples,
        "supplier_id",
        INPUT_COLUMNS,
        len(INTENTS),
        hidden,
        epochs or range(checkpoint_interval, EPOCHS + 1, checkpoint_interval),
    )
    return run


def confusion_matrix(run: NetworkRun) -> DataFrame:
    """Count the held-out suppliers of a completed run by label and predicted class."""
    return run.confusion(EPOCHS).withColumnRenamed("rows", "suppliers")


def publish_ranked_leads(
    predicted: DataFrame, output: Output, overall: int, per_region: int
) -> DataFrame:
    """Write unlabelled likely buyers as ranked leads and call sheets, and return all suppliers with any ranks."""
    derived_cols = [
        col(PROBABILITIES_COL)[ACCEPT_INTENT].alias("probability"),
        sales_region(col("province")).alias("region"),
    ]
    scored = stash(
        predicted.select(
            "supplier_id", "name", "province", "label", "side", *derived_cols
        )
    )
    unranked_leads = likely_buyers(
        scored.where(col("side") == UNLABELLED), inclusive=True
    )
    leads = with_rank(
        unranked_leads,
        [desc("probability"), "supplier_id"],
        rank="lead_rank",
        keep_order=True,
    )
    sheets = regional_sheets(leads, "supplier_id", overall, per_region)
    sorted_sheets = sheets.repartition("sheet").sortWithinPartitions(
        "sheet", "sheet_rank"
    )
    run_together(
        output.spark,
        [
            partial(output.csv, "leads", leads.drop("label", "side")),
            partial(
                output.csv,
                "sheets",
                sorted_sheets.select("sheet", "name", "province"),
                ["sheet"],
            ),
            partial(output.report, "regions", region_counts(leads, sheets)),
        ],
    )
    ranked = scored.join(
        leads.select("supplier_id", "lead_rank"), "supplier_id", "left"
    )
    return ranked.join(
        sheets.select("supplier_id", "sheet", "sheet_rank"), "supplier_id", "left"
    )


def intent_prediction_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
    run_dir: str | None = None,
) -> DataFrame:
    """Predict every approved supplier's intent, and export the unlabelled ones predicted to accept as leads."""
    samples = build_intent_samples(Tables(spark, input_dir, strict=True), as_of)
    output = Output(spark, output_dir)
    run = train_intent_run(samples, hidden, run_dir)
    predicted = run.network(EPOCHS).predict_many(samples)
    is_lead = ((col("predicted") == ACCEPT_INTENT) & col("label").isNull()).alias(
        "is_lead"
    )
    results = pin(
        predicted.select(
            "supplier_id", "name", "province", "label", "side", "predicted", is_lead
        )
    )
    test_metrics = (
        run.history()
        .where(col("epoch") == EPOCHS)
        .select("test_rows", "test_loss", "test_accuracy")
    )
    run_together(
        spark,
        [
            partial(output.report, "held_out", test_metrics),
            partial(
                output.report,
                "classes",
                count_by_class(results, "predicted", INTENTS, "suppliers"),
            ),
            partial(
                output.csv,
                "leads",
                results.where("is_lead").select("name", "province", "predicted"),
            ),
        ],
    )
    return results


def intent_confusion_matrix(
    spark: SparkSession,
    input_dir: str,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the intent network's confusion matrix on held-out suppliers."""
    return confusion_matrix(
        train_intent_run(
            build_intent_samples(Tables(spark, input_dir), as_of), hidden, run_dir
        )
    )


def intent_training_history(
    spark: SparkSession,
    input_dir: str,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the network's training loss, test loss and test accuracy for each epoch."""
    return train_intent_run(
        build_intent_samples(Tables(spark, input_dir), as_of),
        hidden,
        run_dir,
        range(1, EPOCHS + 1),
    ).history()


def ranked_intent_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overall: int = TOP_LEADS,
    per_region: int = REGIONAL_LEADS,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
    run_dir: str | None = None,
) -> DataFrame:
    """Predict each approved supplier's acceptance probability, and rank unlabelled likely buyers into call sheets.

    The top ``overall`` leads go on the ``top`` sheet. Of the rest, the top ``per_region`` in each region go on that
    region's sheet.
    """
    samples = build_intent_samples(Tables(spark, input_dir, strict=True), as_of)
    predicted = (
        train_intent_run(samples, hidden, run_dir).network(EPOCHS).predict_many(samples)
    )
    return publish_ranked_leads(
        predicted, Output(spark, output_dir), overall, per_region
    )
