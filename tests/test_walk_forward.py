"""Test walk-forward campaign backtesting against a Newton's method reference fit and brute-force metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scorewright.plans.campaigns.snapshots import SNAPSHOT_FEATURES, read_snapshots
from scorewright.plans.campaigns.walk_forward import (
    LIST_SIZE,
    WalkForward,
    snapshot_backtest_job,
)
from scorewright.sources.outputs import Output
from tests.brute_force import predict_logistic_proba, fit_logistic_regression, roc_auc
from tests.support import assert_rows, read_csv_rows, collect_sorted_rows


def log_transform_features(pdf: pd.DataFrame) -> np.ndarray:
    return np.log1p(pdf[list(SNAPSHOT_FEATURES)].to_numpy(float))


def mean_log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.fixture(scope="module")
def turning() -> pd.DataFrame:
    """Return five campaigns with concept drift: no buyers in 1, mostly high-click in 2-3, mostly low-click in 4-5."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "campaign": np.repeat(np.arange(1, 6, dtype=np.int32), 300),
            "supplier_id": range(1500),
        }
    )
    pdf = pdf.assign(
        **{feature: rng.integers(0, 4, len(pdf)) for feature in SNAPSHOT_FEATURES}
    )
    is_likely_buyer = (pdf.operate_total > 1) == (pdf.campaign < 4)
    return pdf.assign(
        label=(
            (rng.random(len(pdf)) < np.where(is_likely_buyer, 0.7, 0.1))
            & (pdf.campaign > 1)
        ).astype(int)
    )


def test_backtest_job_matches_reference_implementation(spark, sample_dir, tmp_path):
    results = (
        snapshot_backtest_job(spark, sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("campaign")
    )
    snapshots = read_snapshots(Output(spark, str(tmp_path))).toPandas()
    predictions = pd.read_parquet(tmp_path / "ratings").merge(snapshots)
    assert results.campaign.tolist() == list(range(2, 9))
    for result in results.itertuples():
        train = snapshots[snapshots.campaign < result.campaign]
        scored = predictions[predictions.campaign == result.campaign]
        probabilities = predict_logistic_proba(
            fit_logistic_regression(
                log_transform_features(train), train.label.to_numpy()
            ),
            log_transform_features(scored),
        )
        hits = (
            scored.sort_values(["probability", "supplier_id"], ascending=[False, True])
            .label[:LIST_SIZE]
            .sum()
        )
        assert scored.probability.to_numpy() == pytest.approx(probabilities, abs=1e-5)
        assert (result.training_rows, result.training_buyers) == (
            len(train),
            train.label.sum(),
        )
        assert (result.suppliers, result.buyers) == (
            (snapshots.campaign == result.campaign).sum(),
            scored.label.sum(),
        )
        assert (result.listed, result.hits) == (LIST_SIZE, hits)
        assert result.lift == pytest.approx(hits / LIST_SIZE / scored.label.mean())
        assert result.roc_auc == pytest.approx(
            roc_auc(scored.label, scored.probability)
        )
        assert result.log_loss == pytest.approx(
            mean_log_loss(scored.label, scored.probability)
        )
        assert result.base_log_loss == pytest.approx(
            mean_log_loss(scored.label, train.label.mean())
        )
    assert len(read_csv_rows(tmp_path / "reports/coefficients")) == 7 * (
        1 + len(SNAPSHOT_FEATURES)
    )


def test_no_label_leakage_from_current_or_later_campaigns(spark, turning):
    def score_third_campaign(pdf: pd.DataFrame):
        snapshots_df = spark.createDataFrame(pdf)
        return (
            WalkForward.fit(snapshots_df)
            .rate(snapshots_df)
            .where("campaign = 3")
            .drop("label")
        )

    expected = collect_sorted_rows(score_third_campaign(turning[turning.campaign < 4]))
    flipped = turning.assign(
        label=turning.label.where(turning.campaign < 3, 1 - turning.label)
    )
    assert len(expected) == 300
    assert_rows(score_third_campaign(flipped), expected)


def test_short_training_window_recovers_from_drift_sooner(spark, turning):
    snapshots_df = spark.createDataFrame(turning)
    auc_by_window = {}
    for window in (None, 1):
        backtest = WalkForward.fit(snapshots_df, window)
        auc_by_window[window] = dict(
            collect_sorted_rows(
                backtest.quality(backtest.rate(snapshots_df)).select(
                    "campaign", "roc_auc"
                )
            )
        )
        assert (
            list(auc_by_window[window]) == [3, 4, 5]
            and auc_by_window[window][4] < 0.3 < 0.7 < auc_by_window[window][3]
        )
    assert auc_by_window[None][5] < 0.4 < 0.7 < auc_by_window[1][5]
    with pytest.raises(ValueError, match="at least one campaign"):
        WalkForward.fit(snapshots_df, 0)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert snapshot_backtest_job(spark, empty_dir, campaigns=[1, 2]).collect() == []
