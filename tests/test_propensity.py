"""Test the propensity models against exact optima where available, otherwise by holdout metrics and round trips."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from scorewright.models.logistic import LogisticSettings
from scorewright.models.training import shard_count
from scorewright.plain_sql import load_statement
from scorewright.plans.propensity import inspection
from tests.brute_force import predict_logistic_proba, fit_logistic_regression, roc_auc
from tests.support import (
    ALL_SCHEMAS,
    assert_rows,
    read_csv_rows,
    read_rows,
    run_sql_to_pandas,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def samples(sample_dir) -> pd.DataFrame:
    return run_sql_to_pandas(load_statement("sample_build_job"), sample_dir).set_index(
        "supplier_id"
    )


@pytest.fixture(scope="module")
def due_ids(sample_dir) -> set[int]:
    return set(
        run_sql_to_pandas(
            load_statement("contact_window_candidates"), sample_dir
        ).supplier_id
    )


def balanced_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy()


def test_c_is_inverse_regularization_strength_for_summed_loss(toy, toy_rows):
    model = LogisticSettings("l2", c=0.05, tolerance=1e-10).fit(toy.rows)
    features = toy_rows[["signal", "noise"]]
    labels = toy_rows.label
    optimum = fit_logistic_regression(
        features, labels, balanced_weights(labels), ridge=20
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(optimum, abs=1e-5)


def test_l1_penalty_zeroes_noise_coefficient(toy):
    signal, noise = LogisticSettings("l1", c=0.05).fit(toy.rows).coefficients.toArray()
    assert signal > 0 and noise == 0


def test_shard_count_scales_with_rows_then_bytes():
    assert [shard_count(size, width=20) for size in (0, 8_000, 800_000)] == [1, 1, 80]
    assert [
        shard_count(*shape) for shape in [(2**26, 20), (2**32, 20), (2**26, 52)]
    ] == [2**10, 2**16, 2**11]


def test_feature_importance_includes_clicks_and_logins(spark, sample_dir):
    importances = (
        inspection.tree_feature_importance(spark, sample_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert (
        importances.importance.is_monotonic_increasing
        and importances.importance.min() > 0
    )
    assert "operate_total" in set(importances.feature) and {
        "login_days",
        "semester_login_days",
    } & set(importances.feature)


def test_all_three_models_exceed_holdout_auc_threshold(spark, sample_dir, tmp_path):
    predictions = inspection.propensity_holdout_comparison(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    report = {
        (row["model"], row["side"]): float(row["roc_auc"])
        for row in read_csv_rows(tmp_path / "reports/quality")
    }
    holdout = predictions[predictions.side == "test"]
    assert len(report) == 9
    for model in ("p_logistic", "p_trees", "p_stacked"):
        assert (
            0.8
            < report[model, "test"]
            == pytest.approx(roc_auc(holdout.label, holdout[model]))
        )


def test_labels_outside_training_split_do_not_leak_into_predictions(
    spark, small_dir, tmp_path
):
    baseline_df = inspection.propensity_holdout_comparison(spark, small_dir)
    tables = {table: read_rows(small_dir, table) for table in ALL_SCHEMAS}
    train_ids = {
        supplier_id
        for (supplier_id,) in collect_sorted_rows(
            baseline_df.where("side = 'train'").select("supplier_id")
        )
    }
    train_names = {
        supplier["name"]
        for supplier in tables["supplier_registry"]
        if supplier["id"] in train_ids
    }
    for row in tables["name_lists"]:
        if row["name"] not in train_names:
            row["list_name"] = {"paid": "refused", "refused": "paid"}.get(
                row["list_name"], row["list_name"]
            )

    flipped_df = inspection.propensity_holdout_comparison(
        spark, write_tables(tmp_path, **tables)
    )
    assert collect_sorted_rows(
        flipped_df.select("supplier_id", "label")
    ) != collect_sorted_rows(baseline_df.select("supplier_id", "label"))
    assert_rows(
        flipped_df.drop("label"), collect_sorted_rows(baseline_df.drop("label"))
    )
