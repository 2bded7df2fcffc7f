"""Tests for warm-starting a training run from an existing network instead of random weights."""

from __future__ import annotations

import numpy as np
import pytest

from scorewright.models.network_run import NetworkRun
from scorewright.plans.intent.refresh import intent_refresh_job
from scorewright.runtime import stash
from scorewright.sources.outputs import Output
from tests.support import read_csv_rows, get_file_mtimes


@pytest.fixture(scope="module")
def samples(spark, toy_rows):
    return stash(
        spark.createDataFrame(
            toy_rows.assign(side=np.where(toy_rows.id % 4, "train", "test"))
        ).coalesce(1)
    )


def trained(
    samples, run_dir, epochs, parent=None, hidden=(3,), inputs=("signal", "noise")
) -> NetworkRun:
    run = NetworkRun(Output(samples.sparkSession, str(run_dir)))
    run.train(samples, "id", inputs, 2, hidden, epochs, parent)
    return run


@pytest.fixture(scope="module")
def earlier(samples, tmp_path_factory) -> NetworkRun:
    """Return a 20-epoch training run reloaded from disk."""
    return NetworkRun(
        trained(samples, tmp_path_factory.mktemp("earlier"), [10, 20]).output
    )


def test_warm_start_on_same_data_matches_continued_training(samples, earlier, tmp_path):
    mtimes_before = get_file_mtimes(earlier.output.folder)
    child_run = trained(samples, tmp_path, [10], earlier.network(10))
    assert child_run.network().model.weights.toArray() == pytest.approx(
        earlier.network(20).model.weights.toArray()
    )
    assert get_file_mtimes(earlier.output.folder) == mtimes_before


def test_warm_start_reuses_parent_standardizer(samples, earlier, tmp_path):
    child_run = trained(
        samples.withColumn("signal", samples.signal + 5),
        tmp_path,
        [1],
        earlier.network(),
    )
    assert child_run.network().standardizer == earlier.network().standardizer


def test_warm_start_rejects_incompatible_or_changed_parent(samples, earlier, tmp_path):
    for incompatible_kwargs in ({"hidden": [4]}, {"inputs": ["noise", "signal"]}):
        with pytest.raises(ValueError, match="cannot start"):
            trained(samples, tmp_path, [], earlier.network(), **incompatible_kwargs)
    for _ in range(2):
        trained(samples, tmp_path, [], NetworkRun(earlier.output).network(10))
    for other_parent in (None, earlier.network(20)):
        with pytest.raises(ValueError, match="another start"):
            trained(samples, tmp_path, [], other_parent)


def test_warm_start_from_untrained_parent_matches_cold_start(
    samples, earlier, tmp_path
):
    untrained = trained(samples.limit(0), tmp_path / "empty", [1]).network()
    child_run = trained(samples, tmp_path / "child", [10], untrained)
    assert child_run.network().model.weights.toArray() == pytest.approx(
        earlier.network(10).model.weights.toArray()
    )


def test_refresh_job_evaluates_both_networks_on_same_rows(spark, sample_dir, tmp_path):
    rows = intent_refresh_job(spark, sample_dir, str(tmp_path), hidden=[8]).toPandas()
    report = {
        row.pop("side"): row
        for row in read_csv_rows(tmp_path / "refreshed/reports/comparison")
    }
    assert rows.supplier_id.is_unique and set(report) == {"train", "test"}
    for split, metrics in report.items():
        split_rows = rows[rows.side == split]
        expected = [
            len(split_rows),
            (split_rows.predicted != split_rows.earlier_predicted).sum(),
        ]
        for prefix in ("earlier_", ""):
            probs = np.stack(split_rows[f"{prefix}probabilities"])
            labels = split_rows.label.astype(int)
            expected += [
                -np.log(probs[range(len(split_rows)), labels]).mean(),
                (probs.argmax(axis=1) == labels).mean(),
            ]
        assert list(map(float, metrics.values())) == pytest.approx(expected)
    assert float(report["train"]["loss"]) < float(report["train"]["earlier_loss"])
    assert (
        float(report["test"]["accuracy"])
        > rows[rows.side == "test"].label.value_counts(normalize=True).max() + 0.15
    )

    (parent_metrics,) = (
        NetworkRun(Output(spark, str(tmp_path / "earlier"))).history().collect()
    )
    assert 0 < parent_metrics.labelled_rows < rows.label.count()
