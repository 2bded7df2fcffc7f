"""Exact quality measures of probabilities against labels of 0 and 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from scorewright.functions.probability import DECISION_THRESHOLD, log_loss
from scorewright.operators.ranking import with_running_totals


def count_labels(rows: DataFrame, by: Sequence[str], label: str = "label") -> DataFrame:
    """The ``positives`` and ``negatives`` per combination of the columns in ``by``."""
    return rows.groupBy(*by).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )


def compute_binary_metrics(
    rows: DataFrame, group: Sequence[str], label: str = "label"
) -> DataFrame:
    """Per group: ``row_count``, ``positives``, and the ``accuracy``, ``roc_auc`` and ``log_loss`` of ``probability``.

    The AUC is the share of positive-negative pairs in the right order, ties counting half, and is null
    without both labels. No pair is formed: each distinct probability meets a running count of negatives.
    """
    positives = col("positives")
    negatives = col("negatives")
    probability = col("probability")
    tallies = count_labels(rows, [*group, "probability"], label)
    steps = with_running_totals(tallies, ["probability"], ["negatives"], group)
    size = F.sum(positives + negatives)
    correct = F.sum(
        when(probability > DECISION_THRESHOLD, positives).otherwise(negatives)
    )
    ordered_pairs = F.sum(positives * (col("running_negatives") - negatives / 2))
    loss = F.sum(
        positives * log_loss(probability) + negatives * log_loss(1 - probability)
    )
    return steps.groupBy(*group).agg(
        size.alias("row_count"),
        F.sum(positives).alias("positives"),
        try_divide(correct, size).alias("accuracy"),
        try_divide(
            ordered_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        try_divide(loss, size).alias("log_loss"),
    )
