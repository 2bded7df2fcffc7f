"""Test binning, the scorecard and applicant ingestion against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from scorewright.models.binning import Binning
from scorewright.models.scorecard import PointScale, Scorecard
from scorewright.plain_sql import load_statement
from scorewright.plans.credit import bins, ingest, scoring
from scorewright.plans.credit.bins import NUMERIC_PREDICTORS, TEXT_PREDICTORS
from scorewright.runtime import create_small_df
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_rows,
    read_csv_rows,
    read_rows,
    run_sql_to_pandas,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    if request.param == "odd_dir":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def borrowers(folder) -> pd.DataFrame:
    return run_sql_to_pandas(load_statement("complete_borrowers"), folder)


@pytest.fixture
def plain(borrowers) -> brute_force.PlainScorecard:
    return brute_force.PlainScorecard(borrowers, NUMERIC_PREDICTORS, TEXT_PREDICTORS)


def make_similar_borrowers(targets: list[int], **overrides: list) -> list[dict]:
    defaults = dict.fromkeys(NUMERIC_PREDICTORS, 1) | dict.fromkeys(
        TEXT_PREDICTORS, "same"
    )
    columns = {"row_id": range(len(targets)), "target": targets, **overrides}
    return [
        defaults | dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]


def test_woe_and_iv_match_hand_calculation(spark):
    rows = [(1, 1)] + [(1, 0)] * 4 + [(2, 1)] * 3 + [(2, 0)] * 2
    binning = Binning.fit(create_small_df(spark, rows, "x int, y int"), "y", ["x"])
    assert [bin_.woe for bin_ in binning.bins["x"]] == pytest.approx(
        [-0.980829, 0.810930], abs=1e-6
    )
    assert binning.information_value("x") == pytest.approx(0.746566, abs=1e-6)


def test_default_scale_is_600_points_at_50_to_1_odds_with_pdo_20():
    anchored = PointScale.anchored(600, at_odds=50, points_to_double=20)
    default = PointScale()
    assert (anchored.offset, anchored.factor) == pytest.approx(
        (default.offset, default.factor), abs=1e-3
    )


def test_numeric_bins(spark, folder, plain):
    expected = [
        (name, number, *bin_)
        for name, ref_bins in plain.bins.items()
        for number, bin_ in enumerate(ref_bins, 1)
    ]
    assert_rows(bins.woe_numeric_bins(spark, folder), expected)


def test_selection_by_information_value(spark, folder, plain):
    ranking = enumerate(
        sorted(plain.iv, key=lambda name: (-plain.iv[name], name)), start=1
    )
    expected = [
        (name, plain.iv[name], name in plain.kept, rank) for rank, name in ranking
    ]
    assert_rows(bins.information_value_selection(spark, folder).drop("bins"), expected)
    assert "guarantees" not in plain.kept


def test_nulls_and_unseen_categories_get_zero_woe(spark, folder, plain):
    all_borrowers = run_sql_to_pandas("FROM credit_borrowers", folder)
    expected = plain.woe(all_borrowers).set_index(all_borrowers.row_id)
    assert_rows(
        bins.woe_transform(spark, folder).drop("target"), list(expected.itertuples())
    )


def test_approximate_cut_points_are_close_to_exact_percentiles(
    spark, folder, borrowers
):
    estimates = collect_sorted_rows(bins.approx_credit_cut_points(spark, folder))
    assert len(estimates) == 99 * len(NUMERIC_PREDICTORS)
    for predictor, percent, row_count, value in estimates:
        assert row_count == len(borrowers)
        assert brute_force.is_near_percentile(
            borrowers[predictor].to_numpy(), percent, value
        )


def test_scorecard_job_computes_and_writes_maximum_likelihood_points(
    spark, folder, borrowers, plain, tmp_path
):
    points = scoring.credit_scorecard_job(spark, folder, str(tmp_path))
    expected = zip(
        borrowers.row_id, borrowers.target, plain.points(borrowers), strict=True
    )
    assert_rows(points, list(expected), tolerance=1e-3)

    assert len(read_csv_rows(tmp_path / "points")) == len(borrowers)
    assert list(read_csv_rows(tmp_path / "evidence")[0]) == ["row_id", *plain.kept]
    reported_iv = {
        row["predictor"]: float(row["predictor_iv"])
        for row in read_csv_rows(tmp_path / "bins")
    }
    assert reported_iv == pytest.approx(plain.iv)
    assert len(read_csv_rows(tmp_path / "reports/loss")) > 1


def test_points_table_contains_fitted_coefficients(spark, folder, plain):
    table = scoring.scorecard_points_table(spark, folder).toPandas()
    coefficients = dict(zip(["intercept", *plain.kept], plain.solution, strict=True))
    assert table.groupby("predictor").coefficient.first().to_dict() == pytest.approx(
        coefficients, abs=1e-4
    )
    offset = np.where(table.predictor == "intercept", 487.122, 0)
    assert table.points.to_numpy() == pytest.approx(
        offset - 28.8539 * table.coefficient * table.woe.fillna(1)
    )


def test_training_loss_converges_to_minimum(spark, folder, borrowers, plain):
    probabilities = brute_force.predict_logistic_proba(
        plain.solution, plain.woe(borrowers)[plain.kept]
    )
    min_loss = -np.log(
        np.where(borrowers.target == 1, probabilities, 1 - probabilities)
    ).mean()
    history = scoring.scorecard_training_history(spark, folder).toPandas()
    assert history.iteration.tolist() == list(range(len(history)))
    assert (
        history.loss.iloc[0]
        > history.loss.iloc[-1]
        == pytest.approx(min_loss, abs=1e-9)
    )
    assert set(zip(history.borrowers, history.predictors, strict=True)) == {
        (len(borrowers), len(plain.kept))
    }


def test_holdout_scorecard_is_fitted_on_training_split_only(
    spark, folder, borrowers, tmp_path
):
    scored = scoring.scorecard_holdout_bands(spark, folder, str(tmp_path)).toPandas()
    rows = borrowers.merge(scored, on=["row_id", "target"])
    reference = brute_force.PlainScorecard(
        rows[rows.side == "train"], NUMERIC_PREDICTORS, TEXT_PREDICTORS
    )
    assert len(rows) == len(borrowers)
    assert rows.points.tolist() == pytest.approx(reference.points(rows), abs=1e-3)
    assert (rows.band == rows.points // 20 * 20).all()

    holdout = rows[rows.side == "test"]
    reported_auc = {
        row["side"]: float(row["roc_auc"])
        for row in read_csv_rows(tmp_path / "reports/quality")
    }
    assert reported_auc["test"] == pytest.approx(
        brute_force.roc_auc(holdout.target, -holdout.points)
    )
    assert sum(
        int(band["borrowers"]) for band in read_csv_rows(tmp_path / "reports/bands")
    ) == len(rows)


def test_low_points_predict_default_on_holdout(spark, sample_dir):
    holdout = (
        scoring.scorecard_holdout_bands(spark, sample_dir)
        .where("side = 'test'")
        .toPandas()
    )
    assert brute_force.roc_auc(holdout.target, -holdout.points) > 0.6


def test_single_class_target_gives_empty_scorecard_and_zero_woe(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, credit_borrowers=make_similar_borrowers([0] * 30, age=range(30))
    )
    queries = (
        bins.woe_numeric_bins,
        bins.woe_categorical_bins,
        bins.information_value_selection,
        scoring.credit_scorecard_job,
        scoring.scorecard_points_table,
        scoring.scorecard_training_history,
    )
    assert all(query(spark, input_dir).isEmpty() for query in queries)
    assert set(
        collect_sorted_rows(bins.woe_transform(spark, input_dir).drop("row_id"))
    ) == {(0, *[0.0] * 10)}


def test_all_borrowers_get_base_points_without_informative_predictors(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, credit_borrowers=make_similar_borrowers([1] + [0] * 50)
    )
    points = scoring.credit_scorecard_job(spark, input_dir).select("points").distinct()
    assert_rows(points, [(599.999121,)], tolerance=1e-6)


def test_perfect_separation_still_gives_finite_points(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        credit_borrowers=make_similar_borrowers([1] * 10 + [0] * 30, age=range(40)),
    )
    points = dict(
        collect_sorted_rows(
            scoring.credit_scorecard_job(spark, input_dir)
            .groupBy("target")
            .avg("points")
        )
    )
    assert -math.inf < points[1] < points[0] < math.inf


def test_scorecard_save_load_roundtrip_preserves_scores(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    fitted = scoring.fit_scorecard(bins.complete_borrowers(tables))
    assert not Scorecard.is_saved(spark, str(tmp_path))
    fitted.save(str(tmp_path))
    loaded = Scorecard.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        loaded.score(tables.borrowers, "row_id")
    ) == collect_sorted_rows(fitted.score(tables.borrowers, "row_id"))


def test_lines_are_parsed_strictly(spark, folder):
    lines = read_rows(folder, "credit_file_lines")
    parsed = [(line, brute_force.parse_applicant(line["raw_line"])) for line in lines]
    expected = [
        (line["line_id"], line["file_name"], *fields)
        for line, fields in parsed
        if fields
    ]
    assert {row[2] for row in expected} == {"ok", "bad_shape", "bad_id", "bad_value"}
    assert_rows(ingest.credit_file_ingest(spark, folder), expected, tolerance=0)


def test_rerun_ingests_only_new_lines(spark, odd_dir, tmp_path):
    lines = read_rows(odd_dir, "credit_file_lines")
    output_dir = str(tmp_path / "out")
    for run, batch in enumerate([lines[:400], lines[:400], lines[200:]]):
        ingested = ingest.credit_file_ingest(
            spark,
            write_tables(tmp_path / str(run), credit_file_lines=batch),
            output_dir,
        )
    assert collect_sorted_rows(ingested) == collect_sorted_rows(
        ingest.credit_file_ingest(spark, odd_dir)
    )

    errors = dict(
        collect_sorted_rows(
            ingested.where("status != 'ok'").select("line_id", "status")
        )
    )
    quarantined = ingest.quarantine_table(Output(spark, output_dir)).read()
    assert_rows(
        quarantined,
        [
            (*line.values(), errors[line["line_id"]])
            for line in lines
            if line["line_id"] in errors
        ],
    )


def test_stability_report_matches_reference_bin_counts_and_psi(
    spark, folder, borrowers, plain
):
    parsed = (
        brute_force.parse_applicant(line["raw_line"])
        for line in read_rows(folder, "credit_file_lines")
    )
    complete_rows = [
        fields[3:]
        for fields in parsed
        if fields and fields[0] == "ok" and None not in fields[3:]
    ]
    applicants = pd.DataFrame(complete_rows, columns=bins.PREDICTORS)

    def assign_bins(rows: pd.DataFrame, name: str) -> list[int]:
        if name == "points":
            return [math.floor(points / 20) for points in plain.points(rows)]
        if name in NUMERIC_PREDICTORS:
            return (
                1
                + np.searchsorted(
                    [high for _, high, *_ in plain.bins[name][:-1]], rows[name]
                )
            ).tolist()
        counts = Counter(borrowers[name])
        frequent = sorted(
            value for value, count in counts.items() if 20 * count >= len(borrowers)
        )
        return [
            (
                frequent.index(value) + 1
                if value in frequent
                else 0 if value in counts else -1
            )
            for value in rows[name]
        ]

    expected = []
    for name in (*bins.PREDICTORS, "points"):
        baseline, current = Counter(assign_bins(borrowers, name)), Counter(
            assign_bins(applicants, name)
        )
        psi = {}
        for key in baseline | current:
            current_share = max(current[key], 0.5) / len(applicants)
            baseline_share = max(baseline[key], 0.5) / len(borrowers)
            psi[key] = (current_share - baseline_share) * math.log(
                current_share / baseline_share
            )
        expected += [
            (name, key, baseline[key], current[key], psi[key], sum(psi.values()))
            for key in psi
        ]
    assert_rows(scoring.scorecard_stability_job(spark, folder), expected)


@pytest.mark.parametrize("only", ["credit_borrowers", "credit_file_lines"])
def test_stability_report_is_empty_when_either_population_is_missing(
    spark, odd_dir, tmp_path, only
):
    assert scoring.scorecard_stability_job(
        spark, write_tables(tmp_path, **{only: read_rows(odd_dir, only)})
    ).isEmpty()
