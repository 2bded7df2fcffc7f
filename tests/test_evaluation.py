"""Test supplier scores and segments against hand-calculated cases, and check the evaluation job outputs."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from scorewright.plans.evaluation import cohorts, segments
from scorewright.plans.evaluation.scores import composite_score
from scorewright.plans.suppliers.population import INDICATORS
from scorewright.runtime import create_small_df
from tests.brute_force import is_near_percentile
from tests.support import assert_rows, read_csv_rows, collect_sorted_rows, write_tables


def make_supplier_metrics(supplier_id: int, fraction: float) -> dict:
    """Build a row in which each metric earns ``fraction`` of its maximum points.

    Assumes the population includes suppliers with fractions 0 and 1.
    """
    max_counts = dict.fromkeys(INDICATORS, 10) | {
        "attach_count": 20,
        "integrity_count": 50,
    }
    rates = {name: 5 * fraction for name in INDICATORS if name.endswith("_average")} | {
        "contract_rate": fraction
    }
    return (
        {name: int(count * fraction) for name, count in max_counts.items()}
        | rates
        | {"supplier_id": supplier_id}
    )


THREE_SUPPLIERS = {
    "supplier_registry": [
        {"id": 1, "state": 2, "type": 3, "fund": 0},
        {"id": 2, "state": 2, "type": 2, "fund": 5000},
        {"id": 3, "state": 2, "type": 1, "fund": 600_000},
        {"id": 4, "state": 3, "type": 1, "fund": 600_000},
    ],
    "supplier_metrics": [
        make_supplier_metrics(1, 0),
        make_supplier_metrics(2, 0.5),
        make_supplier_metrics(3, 1),
        make_supplier_metrics(4, 90),
    ],
}


def test_scores_match_hand_calculation_and_exclude_rejected_suppliers(spark, tmp_path):
    scores = composite_score(spark, write_tables(tmp_path, **THREE_SUPPLIERS)).select(
        "supplier_id", "total", "score"
    )
    assert_rows(
        scores,
        [(1, 0.857143, 0.0), (2, 48.285714, 47.838617), (3, 100.0, 100.0)],
        tolerance=1e-6,
    )


def test_activeness_compares_last_half_year_with_half_year_average(spark):
    count_fields = "tender_count int, semester_tender_count int, login_days int, semester_login_days int"
    schema = f"id int, years double, {count_fields}"
    cases = [
        (1, 2.0, 40, 5, 100, 25),
        (2, 2.0, 0, None, 0, 3),
        (3, 0.0, 4, 4, 9, 9),
        (4, 1.0, 4, None, 9, 9),
    ]
    result_df = segments.with_activeness(create_small_df(spark, cases, schema)).select(
        "id", "activeness"
    )
    assert collect_sorted_rows(result_df) == [(1, 0.65), (2, 0.0), (3, 0.0), (4, None)]


def test_value_at_threshold_falls_in_lower_segment(spark):
    cases = [
        (0.5, None, None),
        (0.6, None, 1),
        (0.6, 20, 1),
        (0.6, 21, 0.1),
        (0.6, 21, 0.4),
        (0.6, 21, 0.5),
    ]
    df = create_small_df(spark, cases, "years double, score double, activeness double")
    assert [
        segment for (segment,) in df.select(segments.lifecycle_segment()).collect()
    ] == list(segments.SEGMENTS)


def test_evaluation_job_writes_scores_and_distributions(spark, small_dir, tmp_path):
    segments.supplier_evaluation_job(spark, small_dir, str(tmp_path))
    evaluated = segments.supplier_evaluation_job(
        spark, small_dir, str(tmp_path)
    ).toPandas()

    assert len(read_csv_rows(tmp_path / "scores")) == len(evaluated)
    residual = [
        float(row["score"]) for row in read_csv_rows(tmp_path / "residual_scores")
    ]
    assert (len(residual), min(residual), max(residual)) == (
        (evaluated.score <= 40).sum(),
        0,
        100,
    )
    bands = read_csv_rows(tmp_path / "reports/histograms")
    assert len(bands) == 20
    assert sum(
        int(band["suppliers"]) for band in bands
    ) == evaluated.score.count() + len(residual)
    reported = Counter(
        {
            row["segment"]: int(row["suppliers"])
            for row in read_csv_rows(tmp_path / "reports/segments")
        }
    )
    assert reported == Counter(evaluated.segment)


def test_member_sheet_accepts_any_number_of_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **THREE_SUPPLIERS)
    output_dir = tmp_path / "out"
    id_columns = {f"column_{number}": [number, None] for number in range(2, 8)}
    pq.write_table(
        pa.table({"line_no": [1, 2], **id_columns, "repeat": [2, 2]}),
        f"{input_dir}/member_id_sheet.parquet",
    )

    members = cohorts.member_cohort_job(spark, input_dir, str(output_dir)).select(
        "supplier_id", "score", "segment_size"
    )
    assert_rows(
        members,
        [
            (2, 47.838617, 2),
            (3, 100.0, 2),
            *((number, None, 4) for number in range(4, 8)),
        ],
        1e-6,
    )
    assert sorted(
        row["supplier_id"]
        for row in read_csv_rows(output_dir / "reports/ids_not_found")
    ) == ["4", "5", "6", "7"]
    assert {"segment": "not_found", "segment_size": "4"} in read_csv_rows(
        output_dir / "reports/segments"
    )


def test_unmatched_tender_winners_are_reported(spark, odd_dir, tmp_path):
    counts = (
        cohorts.tender_winner_segments(spark, odd_dir, str(tmp_path))
        .where("segment = 'not_found'")
        .first()
    )
    assert (
        len(read_csv_rows(tmp_path / "reports/winners_not_found")) == counts.winners > 0
    )
