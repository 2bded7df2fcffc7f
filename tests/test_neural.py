"""Test neural network gradients against finite differences, and trained models on holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scorewright.models.neural import parallel
from scorewright.models.neural.network import Network
from scorewright.models.perceptron import Perceptron, Trainer
from scorewright.operators.scaling import Standardizer
from tests.brute_force import predict_logistic_proba, roc_auc
from tests.support import get_physical_plan


def numeric_gradient(loss, point: np.ndarray, step: float = 1e-6) -> np.ndarray:
    deltas = np.eye(point.size).reshape(-1, *point.shape) * step
    return np.reshape(
        [(loss(point + delta) - loss(point - delta)) / (2 * step) for delta in deltas],
        point.shape,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network([3, 5, 4, 2])
    weights, inputs, output_grad = (
        rng.normal(size=shape) for shape in (network.size, (6, 3), (6, 2))
    )

    def loss(weights: np.ndarray, inputs: np.ndarray) -> float:
        return (network.forward(weights, inputs)[-1] * output_grad).sum()

    weight_grad, input_grad = network.backward(
        weights, network.forward(weights, inputs), output_grad
    )
    assert weight_grad == pytest.approx(
        numeric_gradient(lambda w: loss(w, inputs), weights), abs=1e-5
    )
    assert input_grad == pytest.approx(
        numeric_gradient(lambda x: loss(weights, x), inputs), abs=1e-5
    )


def test_tree_aggregation_sums_all_shards(spark, monkeypatch):
    monkeypatch.setattr(parallel, "FAN_IN", 2)
    shards = parallel.Shards.of(
        spark.range(50_000).selectExpr("id", "1 AS one", "id % 2 AS odd"),
        "id",
        ["one", "odd"],
    )
    assert shards.count > 4
    assert shards.sum(
        lambda blocks: np.vstack(list(blocks)).sum(axis=0, dtype=float)
    ).tolist() == [50_000, 25_000]


@pytest.mark.parametrize("size", [100, 30_000])
def test_epoch_uses_each_row_once_with_configured_batch_size(spark, size):
    schedule = parallel.TrainingSchedule(1, 32, 0.1)
    shards = parallel.Shards.of(spark.range(size), "id", ["id"])

    def compute_batch_stats(blocks) -> np.ndarray:
        batches = schedule.batches(blocks, np.random.default_rng(0))
        id_counts = np.bincount(
            np.concatenate(batches)[:, 0].astype(int), minlength=size
        )
        return np.append(
            id_counts, sum(len(batch) != 32 for batch in batches[:-1])
        ).astype(float)

    assert shards.sum(compute_batch_stats).tolist() == [1] * size + [0]


def test_classifier_learns_nonlinear_boundary_regardless_of_row_order(spark):
    points = pd.DataFrame(
        np.random.default_rng(1).normal(size=(3000, 2)), columns=["x", "y"]
    ).reset_index()
    points["label"] = (points.x * points.y > 0).astype(int)
    train_df = spark.createDataFrame(points[:2400])
    holdout_df = spark.createDataFrame(points[2400:])
    identity_scaler = Standardizer({"x": (0.0, 1.0), "y": (0.0, 1.0)})

    def fit(df) -> Perceptron:
        trainer = Trainer.prepare(
            Perceptron(identity_scaler, 2, None).with_inputs(df),
            "index",
            [2, 16, 16, 2],
        )
        model = None
        for steps in (10, 10, 4):
            model = trainer.fit(model and model.weights, steps)
        return Perceptron(identity_scaler, 2, model)

    network = fit(train_df)
    predictions = network.predict(holdout_df)
    assert predictions.selectExpr("avg(int(predicted = label))").first()[0] > 0.9
    assert not any(
        operator in get_physical_plan(predictions)
        for operator in ("EvalPython", "MapInArrow")
    )
    assert (
        fit(train_df.orderBy("x").repartition(3)).model.weights == network.model.weights
    )
