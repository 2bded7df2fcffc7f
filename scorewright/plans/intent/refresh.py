"""Warm-start a stored intent network on new call sheets instead of retraining it from scratch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, get, lit

from scorewright.functions.probability import log_loss
from scorewright.models.network_run import NetworkRun
from scorewright.models.perceptron import EPOCHS, EPOCHS_PER_FIT
from scorewright.models.training import PROBABILITIES_COL
from scorewright.plans.intent.labels import INTENTS
from scorewright.plans.intent.prediction import (
    HIDDEN_WIDTHS,
    INPUT_COLUMNS,
    train_intent_run,
    build_intent_samples,
)
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

_EARLIER_COLUMN_NAMES = {
    PROBABILITIES_COL: "earlier_probabilities",
    "predicted": "earlier_predicted",
}


def refresh_intent_network(
    spark: SparkSession,
    input_dir: str,
    earlier_run_dir: str,
    run_dir: str,
    epochs: int = EPOCHS_PER_FIT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fine-tune the latest network in ``earlier_run_dir`` for ``epochs`` epochs on the current tables, as a new run.

    Returns every approved supplier with the class probabilities and predicted class from both networks. The
    ``comparison`` report evaluates both on the same rows for model selection. The earlier run is not modified, and
    the new run is resumable.
    """
    earlier_run = NetworkRun(Output(spark, earlier_run_dir))
    run = NetworkRun(Output(spark, run_dir))
    base_network = earlier_run.network()
    samples = build_intent_samples(Tables(spark, input_dir, strict=True), as_of)
    checkpoint_epochs = {*range(EPOCHS_PER_FIT, epochs, EPOCHS_PER_FIT), epochs}
    run.train(
        samples,
        "supplier_id",
        INPUT_COLUMNS,
        len(INTENTS),
        earlier_run.layers[1:-1],
        checkpoint_epochs,
        base_network,
    )

    scored = run.network(epochs).predict_many(
        base_network.predict_many(samples).withColumnsRenamed(_EARLIER_COLUMN_NAMES)
    )
    columns = [
        "supplier_id",
        "label",
        "side",
        *_EARLIER_COLUMN_NAMES.values(),
        col(PROBABILITIES_COL).alias("probabilities"),
        "predicted",
    ]
    predictions = run.output.table("predictions", scored.select(columns))
    run.output.report("comparison", _compare_predictions(predictions))
    return predictions


def intent_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS_PER_FIT,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Measure the latest campaign's impact by training on earlier campaigns and then fine-tuning on all calls.

    The runs are stored as ``earlier`` and ``refreshed``. Returns the result of :func:`refresh_intent_network`.
    """
    tables = Tables(spark, input_dir, strict=True)
    output = Output(spark, output_dir)
    latest_campaign = lit(tables.calls.agg(F.max("campaign")).first()[0])
    earlier_samples = build_intent_samples(
        tables, as_of, tables.calls.where(col("campaign") < latest_campaign)
    )
    train_intent_run(earlier_samples, hidden, output.path("earlier"), [EPOCHS])
    return refresh_intent_network(
        spark,
        input_dir,
        output.path("earlier"),
        output.path("refreshed"),
        epochs,
        as_of,
    )


def _compare_predictions(predictions: DataFrame) -> DataFrame:
    """Count labelled suppliers and changed predictions per split, with each network's mean log loss and accuracy."""
    agg_exprs = [
        count("*").alias("suppliers"),
        count_if(expr("predicted != earlier_predicted")).alias("changed"),
    ]
    for prefix in ("earlier_", ""):
        agg_exprs += [
            avg(log_loss(get(f"{prefix}probabilities", "label"))).alias(
                f"{prefix}loss"
            ),
            avg((col(f"{prefix}predicted") == col("label")).cast("int")).alias(
                f"{prefix}accuracy"
            ),
        ]
    return predictions.where(col("label").isNotNull()).groupBy("side").agg(*agg_exprs)
