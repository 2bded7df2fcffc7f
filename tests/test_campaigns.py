"""Tests for campaign quotas, call sheets, the archive and backtest reports."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scorewright.plain_sql import expand_subqueries, load_statement
from scorewright.plans.campaigns import archive, backtest, buyers, loop, quality
from scorewright.sources import folders
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables
from tests.brute_force import predict_logistic_proba, fit_logistic_regression
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    get_file_mtimes,
    read_rows,
    run_sql_to_pandas,
    collect_sorted_rows,
    write_tables,
)


def test_overwriting_one_campaign_preserves_other_partitions(spark, odd_dir, tmp_path):
    output = Output(spark, str(tmp_path))
    leads = Tables(spark, odd_dir).leads
    archive.archive_campaigns(leads, output)
    mtimes_before = get_file_mtimes(tmp_path / "campaigns/campaign=1")
    assert list(read_csv_rows(tmp_path / "campaigns/campaign=1")[0]) == [
        "lead_id",
        "name",
        "province",
        "probability",
    ]

    archive.archive_campaigns(
        leads.where("campaign = 2").withColumn("name", lit("redone")), output
    )
    assert get_file_mtimes(tmp_path / "campaigns/campaign=1") == mtimes_before
    assert set(
        collect_sorted_rows(
            archive.read_campaigns(output, [2]).select("campaign", "name")
        )
    ) == {(2, "redone")}
    assert archive.read_campaigns(output).count() == leads.count()


def test_lead_history_merge_is_idempotent_order_independent_and_resumable(
    spark, odd_dir, tmp_path, monkeypatch
):
    output = Output(spark, str(tmp_path))
    leads = Tables(spark, odd_dir).leads
    for campaign in (7, 2, 7):
        archive.LeadHistory(output).merge(leads.where(col("campaign") == campaign))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "publish_text", Mock(side_effect=OSError("stopped")))
        archive.lead_history_merge(spark, odd_dir, str(tmp_path))

    history = archive.lead_history_merge(spark, odd_dir, str(tmp_path))
    assert_matches_sql(history, load_statement("lead_history_merge"), odd_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    archive.lead_history_merge(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_backtest_detail_reports_reconcile_with_counts(spark, odd_dir, tmp_path):
    counts = backtest.campaign_backtest_job(spark, odd_dir, str(tmp_path)).collect()
    unmatched_counts = Counter(
        int(row["campaign"])
        for row in read_csv_rows(tmp_path / "reports/unfound_names")
    )
    hit_counts = Counter(
        (int(row["campaign"]), int(row["campaigns_later"]), row["cohort"])
        for row in read_csv_rows(tmp_path / "reports/hit_names")
    )
    assert hit_counts and unmatched_counts
    for row in counts:
        assert (
            row.fresh - row.found_new - row.found_established
            == row.unfound
            == unmatched_counts[row.campaign]
        )
        for cohort in ("new", "established"):
            assert row[f"hits_{cohort}"] == hit_counts[row.campaign, 0, cohort]
            assert row[f"next_hits_{cohort}"] == hit_counts[row.campaign, 1, cohort]


def test_prediction_review_writes_hits_and_misses_separately(spark, odd_dir, tmp_path):
    members = buyers.prediction_review_job(spark, odd_dir, str(tmp_path)).toPandas()
    is_hit = members.outcome == "hit"
    expected = {
        "hits": is_hit,
        "misses": ~is_hit,
        "reports/unregistered_misses": ~is_hit & ~members.registered,
    }
    for subdir, mask in expected.items():
        assert (
            sorted(row["name"] for row in read_csv_rows(tmp_path / subdir))
            == sorted(members.name[mask])
            != []
        )
    assert {"outcome": "hit", "members": str(is_hit.sum())} in read_csv_rows(
        tmp_path / "reports/outcomes"
    )


def test_conversion_age_distribution_writes_one_row_per_day(spark, odd_dir, tmp_path):
    buyers.conversion_age_distribution(spark, odd_dir, str(tmp_path))
    assert [
        int(row["age_days"]) for row in read_csv_rows(tmp_path / "conversion_ages")
    ] == list(range(92))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_calibration_matches_maximum_likelihood_fit(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    leads = run_sql_to_pandas(
        expand_subqueries(
            "FROM {labelled_leads} WHERE name IS NOT NULL AND probability BETWEEN 0 AND 1"
        ),
        input_dir,
    )
    clipped = leads[["probability"]].clip(1e-6, 1 - 1e-6)
    logits = np.log(clipped / (1 - clipped))
    coefficients = fit_logistic_regression(logits, leads.label)

    calibrated = quality.lead_probability_calibration(spark, input_dir, str(tmp_path))
    expected = leads.assign(calibrated=predict_logistic_proba(coefficients, logits))[
        calibrated.columns
    ]
    assert_rows(calibrated, list(expected.itertuples(index=False)), tolerance=1e-6)
    (curve,) = read_csv_rows(tmp_path / "reports/calibration")
    assert [float(curve["intercept"]), float(curve["slope"])] == pytest.approx(
        coefficients, abs=1e-5
    )


@pytest.mark.parametrize("bought", [[], ["high"], ["low", "high"]])
def test_calibration_returns_valid_probabilities_when_likelihood_has_no_maximum(
    spark, tmp_path, bought
):
    predictions = enumerate([("low", 0.2), ("high", 0.9)])
    leads = [
        {"lead_id": n, "campaign": 1, "name": name, "probability": prob}
        for n, (name, prob) in predictions
    ]
    conversions = [{"campaign": 1, "name": name} for name in bought]
    input_dir = write_tables(
        tmp_path, campaign_leads=leads, campaign_conversions=conversions
    )
    assert (
        quality.lead_probability_calibration(spark, input_dir)
        .where("calibrated BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_issued_list_is_archived_and_backtested_against_later_purchases(
    spark, small_dir, tmp_path
):
    archive_dir = tmp_path / "archive"
    archived_count = archive.campaign_archive_roundtrip(
        spark, small_dir, str(archive_dir)
    ).count()
    mtimes_before = get_file_mtimes(archive_dir / "campaigns")
    for _ in range(2):
        leads = loop.issued_list_backtest_job(
            spark, small_dir, str(archive_dir), campaign=20
        ).toPandas()
    issued = leads[leads.campaign == 20].sort_values("lead_id")
    assert (
        len(leads) - len(issued) == archived_count
        and mtimes_before.items() <= get_file_mtimes(archive_dir / "campaigns").items()
    )
    assert (issued.lead_id - leads[leads.campaign < 20].lead_id.max()).tolist() == list(
        range(1, len(issued) + 1)
    )

    current_buyer, next_buyer, late_buyer = issued[issued.cohort == "established"].name[
        :3
    ]
    purchases = [
        (20, current_buyer),
        (20, current_buyer),
        (20, "never listed"),
        (20, None),
        (21, next_buyer),
        (22, late_buyer),
    ]
    supplier_tables = {
        table: read_rows(small_dir, table)
        for table in ("supplier_registry", "supplier_metrics")
    }
    conversions = [{"campaign": campaign, "name": name} for campaign, name in purchases]
    no_leads_dir = write_tables(
        tmp_path / "in", campaign_conversions=conversions, **supplier_tables
    )
    hits = loop.backtest_archive(spark, no_leads_dir, str(archive_dir)).where(
        "hit OR next_hit"
    )
    expected = [(20, current_buyer, True, False), (20, next_buyer, False, True)]
    assert_rows(hits.select("campaign", "name", "hit", "next_hit"), expected)
    counts = backtest.read_backtest(Output(spark, str(archive_dir))).where(
        "campaign = 20"
    )
    assert_rows(counts, [(20, 2, 2, 1, 0, 1, 0, 1, 0, 1)])

    archive.overwrite_campaign_archive(
        Tables(spark, no_leads_dir).leads, 20, Output(spark, str(archive_dir))
    )
    assert (
        archive.read_campaigns(Output(spark, str(archive_dir))).count()
        == archived_count
    )
