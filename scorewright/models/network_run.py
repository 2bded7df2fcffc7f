"""Checkpointed perceptron training runs that can be stopped, resumed, reported on and reused without retraining."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, when, zeroifnull

from scorewright.functions.probability import TEST, TRAIN, log_loss
from scorewright.models.perceptron import (
    EPOCHS_PER_FIT,
    Perceptron,
    Trainer,
    build_mllib_model,
    predict_in_batches,
)
from scorewright.models.training import PROBABILITIES_COL, FEATURES_COL
from scorewright.operators.scaling import Standardizer
from scorewright.operators.summaries import (
    group_by_all_combinations,
    sort_single_partition,
)
from scorewright.runtime import pin, run_together, create_small_df
from scorewright.sources.journal import Journal, JournalEntry, fingerprint
from scorewright.sources.outputs import Output

_CONFUSION_MATRIX_SCHEMA = (
    "epoch int, side string, label int, predicted int, rows bigint, loss double"
)


class NetworkRun:
    """A training run stored in ``output``: its inputs and their moments, plus a model and metrics per checkpoint.

    An epoch counts as checkpointed only once it has a journal entry. The entry holds the row count and loss by split,
    label and predicted class, so the history and the confusion matrix can be computed without reading the data.
    """

    def __init__(self, output: Output) -> None:
        self.output = output
        self.journal = Journal(output)
        self._models: dict[int, MultilayerPerceptronClassificationModel | None] = {}

    @property
    def epochs(self) -> dict[int, JournalEntry]:
        """The journal entries of the checkpointed epochs, in epoch order."""
        return dict(
            sorted(
                (entry.task["epoch"], entry) for entry in self.journal.having("epoch")
            )
        )

    @property
    def layers(self) -> list[int]:
        """The layer sizes of the network, from input to output."""
        (config_entry,) = self.journal.having("layers")
        return config_entry.task["layers"]

    def train(
        self,
        samples_df: DataFrame,
        key: str,
        input_cols: Sequence[str],
        num_classes: int,
        hidden_widths: Sequence[int],
        epochs: Collection[int],
        parent: Perceptron | None = None,
    ) -> None:
        """Train the network and checkpoint each of ``epochs`` that is not stored yet, as soon as it completes.

        ``samples_df`` is read several times. All rows are used to standardise ``input_cols``; those whose ``side`` is
        ``'train'`` are fitted, and all with a ``label`` are evaluated. Resuming a run with different data or layers
        raises an error. An epoch's model does not depend on which other epochs are stored or on where a run stops.

        With a ``parent``, a network trained on earlier data, the run warm-starts from its weights and reuses its
        scaling. It then needs few epochs, and its test metrics are valid as long as the parent trained on no test row.
        """
        df = samples_df.select(key, "label", "side", *input_cols)
        layers = [len(input_cols), *hidden_widths, num_classes]
        config = {"inputs": list(input_cols), "layers": layers, "rows": fingerprint(df)}
        if warm_start := parent is not None and parent.model is not None:
            config["parent"] = _compute_parent_digest(parent, input_cols, layers)
        if any(entry.task != config for entry in self.journal.having("layers")):
            raise ValueError(
                f"{self.output.folder} holds a run from another start, on other rows or with other layers"
            )
        self.journal.once(
            config,
            lambda: (
                parent.standardizer if warm_start else Standardizer.fit(df, input_cols)
            ).moments,
        )
        if not (missing_epochs := set(epochs) - set(self.epochs)):
            return

        untrained, labelled_df = self._network(None), df.where(col("label").isNotNull())
        trainer = Trainer.prepare(
            untrained.with_inputs(df.where(col("side") == TRAIN)), key, layers
        )
        if trainer.tasks:
            holdout_df = untrained.with_inputs(
                labelled_df.where(~col("side").eqNullSafe(TRAIN))
            )
            scaled_df = holdout_df.select(
                "side", "label", vector_to_array(FEATURES_COL).alias(FEATURES_COL)
            )
            labelled_df = pin(scaled_df.repartition(trainer.tasks))

        def save_checkpoint(
            start_epoch: int, step: int, weights: np.ndarray | None
        ) -> None:
            if (epoch := start_epoch + step) in missing_epochs:
                self.journal.once(
                    {"epoch": epoch},
                    partial(self._store, epoch, weights, trainer, labelled_df),
                )

        required_epochs = missing_epochs | set(
            range(EPOCHS_PER_FIT, max(missing_epochs), EPOCHS_PER_FIT)
        ) - set(self.epochs)
        for start_epoch in range(0, max(missing_epochs), EPOCHS_PER_FIT):
            if end_epoch := max(
                (
                    epoch
                    for epoch in required_epochs
                    if start_epoch < epoch <= start_epoch + EPOCHS_PER_FIT
                ),
                default=0,
            ):
                model = (
                    self._model(start_epoch) if start_epoch else parent and parent.model
                )
                self._models[end_epoch] = trainer.fit(
                    model.weights if model else None,
                    end_epoch - start_epoch,
                    partial(save_checkpoint, start_epoch),
                )

    def network(self, epoch: int | None = None) -> Perceptron:
        """Return the network at a checkpointed epoch, by default the latest."""
        return self._network(self._model(self._chosen(epoch)))

    def history(self) -> DataFrame:
        """Return the row count and mean loss of each split, and the test accuracy, per checkpointed epoch."""
        row_count = col("rows")
        is_test = col("side") == TEST

        def sum_for_split(value: Column, split: str) -> Column:
            return F.sum(when(col("side") == split, value))

        correct_count = F.sum(
            when(is_test, row_count * (col("label") == col("predicted")).cast("int"))
        )
        history_df = group_by_all_combinations(
            self._cells(self.epochs), epoch=list(self.epochs)
        ).agg(
            zeroifnull(F.sum(row_count)).alias("labelled_rows"),
            *(
                zeroifnull(sum_for_split(row_count, split)).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ),
            *(
                (
                    sum_for_split(col("loss"), split) / sum_for_split(row_count, split)
                ).alias(f"{split}_loss")
                for split in (TRAIN, TEST)
            ),
            (correct_count / sum_for_split(row_count, TEST)).alias("test_accuracy"),
        )
        return sort_single_partition(history_df, "epoch")

    def confusion(self, epoch: int | None = None) -> DataFrame:
        """Return the test confusion matrix: ``rows`` and ``mean_log_loss`` per ``label`` and ``predicted`` class."""
        test_df = self._cells([self._chosen(epoch)]).where(col("side") == TEST)
        num_classes = self._network(None).classes
        confusion_df = group_by_all_combinations(
            test_df, label=range(num_classes), predicted=range(num_classes)
        ).agg(
            zeroifnull(F.sum("rows")).alias("rows"),
            (F.sum("loss") / F.sum("rows")).alias("mean_log_loss"),
        )
        return sort_single_partition(confusion_df, "label", "predicted")

    def _chosen(self, epoch: int | None) -> int:
        if (resolved_epoch := epoch or max(self.epochs, default=1)) not in self.epochs:
            raise ValueError(
                f"{self.output.folder} holds no network of epoch {resolved_epoch}"
            )
        return resolved_epoch

    def _cells(self, epochs: Collection[int]) -> DataFrame:
        entries = self.epochs
        cells = [
            (epoch, *cell)
            for epoch in epochs
            for cell in entries[epoch].result["cells"]
        ]
        return create_small_df(self.output.spark, cells, _CONFUSION_MATRIX_SCHEMA)

    def _network(
        self, model: MultilayerPerceptronClassificationModel | None
    ) -> Perceptron:
        ((config, moments, _),) = self.journal.having("layers")
        return Perceptron(
            Standardizer({name: moments[name] for name in config["inputs"]}),
            config["layers"][-1],
            model,
        )

    def _model(self, epoch: int) -> MultilayerPerceptronClassificationModel | None:
        if epoch not in self._models:
            name = self.epochs[epoch].result["weights"]
            self._models[epoch] = name and MultilayerPerceptronClassificationModel.load(
                self.output.path(name)
            )
        return self._models[epoch]

    def _store(
        self,
        epoch: int,
        weights: np.ndarray | None,
        trainer: Trainer,
        labelled_df: DataFrame,
    ) -> dict:
        """Save and evaluate an epoch's model. ``labelled_df`` excludes the rows that ``trainer`` already evaluated."""
        if weights is None:
            return {
                "weights": None,
                "cells": _collect_confusion_matrix(
                    self._network(None).predict(labelled_df)
                ),
            }
        spark = self.output.spark
        name = f"epochs/{epoch}"
        layers = self.layers
        _, cells = run_together(
            spark,
            [
                lambda: self.output.model(
                    name, build_mllib_model(spark, layers, weights)
                ),
                lambda: _collect_confusion_matrix(
                    predict_in_batches(labelled_df, layers, weights)
                ),
            ],
        )
        return {
            "weights": name,
            "cells": [(TRAIN, *cell) for cell in trainer.tallies(weights)] + cells,
        }


def _collect_confusion_matrix(predictions_df: DataFrame) -> list[tuple]:
    grouped = predictions_df.groupBy("side", "label", "predicted")
    return grouped.agg(
        count("*"), F.sum(log_loss(get(PROBABILITIES_COL, "label")))
    ).collect()


def _compute_parent_digest(
    parent: Perceptron, input_cols: Sequence[str], layers: list[int]
) -> str:
    """Hash the weights and scaling of ``parent``. Raise ``ValueError`` if its inputs or layers differ from the run's."""
    moments = parent.standardizer.moments
    if list(moments) != list(input_cols) or parent.model.getLayers() != layers:
        raise ValueError(
            f"a network of the layers {parent.model.getLayers()} on {list(moments)} cannot start this run"
        )
    return hashlib.sha256(
        parent.model.weights.toArray().tobytes() + json.dumps(moments).encode()
    ).hexdigest()
