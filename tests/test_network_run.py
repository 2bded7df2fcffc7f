"""Tests for checkpointed training runs: interruption, resumption, reloading and serving intent queries."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from scorewright.models.network_run import NetworkRun
from scorewright.models.perceptron import Trainer
from scorewright.plans.intent import prediction, stored_run
from scorewright.runtime import stash
from scorewright.sources.outputs import Output
from tests.support import (
    ALL_SCHEMAS,
    assert_rows,
    read_csv_rows,
    get_file_mtimes,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def samples(spark, toy_rows):
    return stash(
        spark.createDataFrame(
            toy_rows.assign(side=np.where(toy_rows.id % 4, "train", "test"))
        ).coalesce(1)
    )


def trained(samples, run_dir, epochs, hidden=(3,)) -> NetworkRun:
    run = NetworkRun(Output(samples.sparkSession, str(run_dir)))
    run.train(samples, "id", ["signal", "noise"], 2, hidden, epochs)
    return run


def test_resume_retrains_only_corrupt_epoch_and_matches_uninterrupted_run(
    samples, tmp_path
):
    run_dir = tmp_path / "resumed"
    trained(samples, run_dir, [9, 10, 11, 12])
    # Deliberately corrupt epoch 12 to simulate a crash while writing its checkpoint.
    (entry_path,) = (
        path
        for path in run_dir.glob("journal/*.json")
        if "epochs/12" in path.read_text()
    )
    for path in (entry_path, *run_dir.glob("epochs/12/data/*.parquet")):
        path.write_text("{")
    intact_mtimes = {
        epoch: get_file_mtimes(run_dir / f"epochs/{epoch}") for epoch in (9, 10, 11)
    }

    resumed = trained(samples, run_dir, range(9, 14))
    uninterrupted = trained(samples, tmp_path / "unbroken", [13])
    assert {epoch: entry.run for epoch, entry in resumed.epochs.items()} == {
        9: 1,
        10: 1,
        11: 1,
        12: 2,
        13: 2,
    }
    assert intact_mtimes == {
        epoch: get_file_mtimes(run_dir / f"epochs/{epoch}") for epoch in intact_mtimes
    }
    assert resumed.network().model.weights.toArray() == pytest.approx(
        uninterrupted.network().model.weights.toArray()
    )

    reloaded = NetworkRun(resumed.output)
    expected = []
    for epoch in range(9, 14):
        rows = reloaded.network(epoch).predict(samples).toPandas()
        losses = -np.log(np.stack(rows.chances)[rows.index, rows.label])
        is_test = rows.side == "test"
        accuracy = (rows.predicted == rows.label)[is_test].mean()
        expected.append(
            (
                epoch,
                400,
                300,
                100,
                losses[~is_test].mean(),
                losses[is_test].mean(),
                accuracy,
            )
        )
    assert_rows(reloaded.history(), expected)


def test_loading_empty_run_or_resuming_mismatched_run_raises(spark, samples, tmp_path):
    with pytest.raises(ValueError, match="no network"):
        NetworkRun(Output(spark, str(tmp_path))).network()
    trained(samples, tmp_path, [])
    for df, hidden in [(samples.where("id > 0"), [3]), (samples, [4])]:
        with pytest.raises(ValueError, match="other rows or with other layers"):
            trained(df, tmp_path, [1], hidden)


def test_stored_run_serves_all_intent_queries_without_retraining(
    spark, sample_dir, tmp_path, monkeypatch
):
    run_dir, hidden = tmp_path / "run", [8]
    result = stored_run.intent_model_store_job(
        spark, sample_dir, str(run_dir), hidden=hidden
    )
    rows = result.toPandas()
    mtimes_before = get_file_mtimes(run_dir)
    probs = np.stack(rows.reloaded_probabilities)
    holdout = rows[rows.side == "test"]
    assert set(zip(rows.resumed_after, rows.epochs, strict=True)) == {(20, 50)}
    assert np.abs(np.stack(rows.probabilities) - probs).max() < 1e-12
    assert rows.predicted.tolist() == probs.argmax(axis=1).tolist()
    assert (holdout.predicted == holdout.label).mean() > holdout.label.value_counts(
        normalize=True
    ).max() + 0.15
    assert (
        len(read_csv_rows(run_dir / "reports/history")) == 50
        and len(read_csv_rows(run_dir / "sheets/sheet=top")) == 50
    )
    assert (
        len(read_csv_rows(run_dir / "leads"))
        == (rows.label.isna() & (probs[:, 1] >= 0.5)).sum()
    )

    monkeypatch.setattr(
        Trainer, "fit", Mock(side_effect=AssertionError("trained again"))
    )
    run_kwargs = {"hidden": hidden, "run_dir": str(run_dir)}
    expected = collect_sorted_rows(result.select("supplier_id", "predicted"))
    predictions = prediction.intent_prediction_job(spark, sample_dir, **run_kwargs)
    assert (
        collect_sorted_rows(predictions.select("supplier_id", "predicted")) == expected
    )
    ranked = prediction.ranked_intent_leads(spark, sample_dir, **run_kwargs).select(
        "supplier_id", "probability"
    )
    assert_rows(ranked, list(zip(rows.supplier_id, probs[:, 1], strict=True)))
    cells = collect_sorted_rows(
        prediction.intent_confusion_matrix(spark, sample_dir, **run_kwargs)
    )
    assert {cell[:2]: cell[2] for cell in cells if cell[2]} == holdout.value_counts(
        ["label", "predicted"]
    ).to_dict()
    assert (
        prediction.intent_training_history(spark, sample_dir, **run_kwargs).count()
        == 50
    )
    assert collect_sorted_rows(
        stored_run.intent_model_store_job(
            spark, sample_dir, str(run_dir), hidden=hidden
        )
    ) == collect_sorted_rows(result)
    assert get_file_mtimes(run_dir) == mtimes_before

    tables = {
        table: read_rows(sample_dir, table)
        for table in ALL_SCHEMAS
        if table.startswith("supplier_")
    }
    unlabelled = stored_run.score_with_intent_run(
        spark, write_tables(tmp_path / "in", **tables), str(run_dir)
    )
    assert collect_sorted_rows(unlabelled.drop("probabilities")) == expected
