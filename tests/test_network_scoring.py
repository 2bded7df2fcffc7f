"""Test that batch inference returns the same probabilities as MLlib's row-by-row scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from scorewright.models.perceptron import Perceptron, build_mllib_model
from scorewright.operators.scaling import Standardizer
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def network(spark) -> Perceptron:
    model = build_mllib_model(
        spark, [2, 16, 3], np.random.default_rng(7).normal(size=3 * 16 + 17 * 3)
    )
    return Perceptron(
        Standardizer({"signal": (0.5, 2.0), "noise": (-1.0, 0.5)}), 3, model
    )


def test_batch_inference_matches_mllib_probabilities(spark, toy_rows, network):
    df = spark.createDataFrame(toy_rows)
    batch_df = network.predict_many(df)
    mllib_df = network.model.transform(network.with_inputs(df))
    assert "ArrowEvalPython" in get_physical_plan(batch_df)
    assert batch_df.columns == [*df.columns, "chances", "predicted"]
    expected = np.array(
        [
            row[0]
            for row in mllib_df.sort("id").select(vector_to_array("chances")).collect()
        ]
    )
    actual = batch_df.toPandas().sort_values("id")
    assert np.stack(actual.chances) == pytest.approx(expected, abs=1e-12)
    assert actual.predicted.tolist() == expected.argmax(axis=1).tolist()


def test_identical_inputs_get_identical_probabilities_at_any_batch_position(
    spark, network
):
    df = spark.range(257, numPartitions=2).selectExpr(
        "id", "0.3d AS signal", "-1.7d AS noise"
    )
    assert network.predict_many(df).select("chances").distinct().count() == 1
    assert network.predict_many(df.where("id < 0")).collect() == []
