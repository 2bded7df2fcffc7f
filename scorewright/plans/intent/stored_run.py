"""Train the intent network once with per-epoch checkpoints, and serve predictions and reports from the stored run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorewright.models.network_run import NetworkRun
from scorewright.models.perceptron import EPOCHS
from scorewright.models.training import PROBABILITIES_COL
from scorewright.plans.intent.prediction import (
    HIDDEN_WIDTHS,
    REGIONAL_LEADS,
    TOP_LEADS,
    confusion_matrix,
    train_intent_run,
    build_intent_samples,
    publish_ranked_leads,
)
from scorewright.plans.suppliers.features import build_profile_features
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.runtime import run_together, stash
from scorewright.sources.journal import fingerprint
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

_METADATA_COLUMNS = ("supplier_id", "name", "province", "label", "side")


def train_intent_network(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    epochs: int = EPOCHS,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train and checkpoint each epoch up to ``epochs`` that is missing from ``run_dir``; return the full history."""
    samples = build_intent_samples(Tables(spark, input_dir, strict=True), as_of)
    return train_intent_run(samples, hidden, run_dir, range(1, epochs + 1)).history()


def score_with_intent_run(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    epoch: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict every approved supplier's intent from the ``epoch`` checkpoint (default: latest). No calls are read."""
    network = NetworkRun(Output(spark, run_dir)).network(epoch)
    predicted = network.predict_many(
        build_profile_features(Tables(spark, input_dir, strict=True), as_of)
    )
    return predicted.select(
        "supplier_id", col(PROBABILITIES_COL).alias("probabilities"), "predicted"
    )


def intent_model_store_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stop_after: int = 20,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train the intent network in two phases, and publish its reports, leads and call sheets from the stored run.

    Training stops after epoch ``stop_after`` and then resumes from that checkpoint. Each supplier gets two sets of
    class probabilities: one from the trained network and one from the network reloaded from the run directory.
    """
    output = Output(spark, output_dir)
    train_intent_network(spark, input_dir, output.folder, stop_after, hidden, as_of)
    samples = build_intent_samples(Tables(spark, input_dir, strict=True), as_of)
    run = train_intent_run(samples, hidden, output.folder, range(1, EPOCHS + 1))
    predicted = stash(
        run.network(EPOCHS)
        .predict_many(samples)
        .select(*_METADATA_COLUMNS, PROBABILITIES_COL)
    )

    publish_tasks = [
        partial(output.report, "history", run.history()),
        partial(output.report, "confusion", confusion_matrix(run)),
        partial(publish_ranked_leads, predicted, output, TOP_LEADS, REGIONAL_LEADS),
    ]
    input_signature = [fingerprint(samples), list(run.epochs)]
    run.journal.refresh(
        "publications", input_signature, partial(run_together, spark, publish_tasks)
    )

    epochs_before_resume = [
        epoch
        for epoch, entry in run.epochs.items()
        if entry.run < run.epochs[EPOCHS].run
    ]
    reloaded = score_with_intent_run(spark, input_dir, output.folder, EPOCHS, as_of)
    return predicted.join(reloaded, "supplier_id").select(
        "supplier_id",
        "label",
        "side",
        lit(max(epochs_before_resume, default=0)).alias("resumed_after"),
        lit(len(run.epochs)).alias("epochs"),
        col(PROBABILITIES_COL).alias("probabilities"),
        reloaded["probabilities"].alias("reloaded_probabilities"),
        "predicted",
    )
