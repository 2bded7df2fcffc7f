"""Test that each streaming job matches its batch result regardless of delivery order, batching or restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from scorewright.plain_sql import load_statement
from scorewright.plans.credit.bins import NUMERIC_PREDICTORS, TEXT_PREDICTORS
from scorewright.plans.credit.ingest import FIELDS, quarantine_table
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.streaming.applicants import stream_credit_scoring
from scorewright.streaming.bids import stream_tender_counters
from scorewright.streaming.clicks import stream_click_counts, stream_daily_clicks
from scorewright.streaming.conversions import stream_conversion_attribution
from tests.brute_force import PlainScorecard, parse_applicant
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    run_sql_to_pandas,
    write_rows,
    write_tables,
)

SOURCES = {
    stream_click_counts: "operator_log",
    stream_daily_clicks: "operator_log",
    stream_tender_counters: "bid_tenders",
    stream_conversion_attribution: "campaign_conversions",
}


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a shuffled table in three files to a job that crashes once and restarts.

    The crash is the worst case: the second micro-batch is written but not yet committed to Spark's checkpoint.
    The last file arrives after the crash, with a modification time decades in the past.
    """

    def run(job, table: str):
        rows = read_rows(odd_dir, table)
        landing_dir = tmp_path / "landing"
        static_dir = write_tables(
            tmp_path / "in", **generate_edge_case_tables() | {table: []}
        )
        random.Random(6).shuffle(rows)
        options = {
            "output_dir": str(tmp_path / "out"),
            "landing_dir": str(landing_dir),
            "files_per_batch": 1,
        }
        for part in (0, 1):
            write_rows(landing_dir / f"{part}.parquet", table, rows[part::3])

        def upsert_then_crash(
            stored_table: StoredTable,
            changes,
            batch: str,
            original_upsert=StoredTable.upsert,
        ) -> None:
            original_upsert(stored_table, changes, batch)
            if batch == "batch-1":
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "upsert", upsert_then_crash)
            job(spark, static_dir, **options)

        write_rows(landing_dir / "2.parquet", table, rows[2::3])
        os.utime(landing_dir / "2.parquet", (1, 1))
        return job(spark, static_dir, **options)

    return run


@pytest.mark.parametrize("job", SOURCES)
def test_rows_are_counted_exactly_once_after_crash(odd_dir, run_with_a_crash, job):
    assert_matches_sql(
        run_with_a_crash(job, SOURCES[job]), load_statement(job.__name__), odd_dir
    )


def test_each_applicant_line_is_scored_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, run_with_a_crash
):
    scores_df = run_with_a_crash(stream_credit_scoring, "credit_file_lines")

    parsed = {
        line["line_id"]: parse_applicant(line["raw_line"])
        for line in read_rows(odd_dir, "credit_file_lines")
    }
    records = {line_id: fields for line_id, fields in parsed.items() if fields}
    lines = pd.DataFrame(
        records.values(), index=records, columns=["status", *FIELDS], dtype=object
    )
    valid = lines[lines.status == "ok"]
    invalid = lines[lines.status != "ok"]
    reference = PlainScorecard(
        run_sql_to_pandas(load_statement("complete_borrowers"), odd_dir),
        NUMERIC_PREDICTORS,
        TEXT_PREDICTORS,
    )
    assert_rows(
        scores_df,
        list(zip(valid.index, valid.row_id, reference.points(valid), strict=True)),
        tolerance=1e-3,
    )
    quarantined_df = quarantine_table(Output(spark, str(tmp_path / "out"))).read()
    assert_rows(
        quarantined_df.select("line_id", "status"), list(invalid.status.items())
    )


def test_stream_resumes_from_landing_dir_after_backfill(spark, odd_dir, tmp_path):
    bids = read_rows(odd_dir, "bid_tenders")
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_rows(tmp_path / "in/bid_tenders.parquet", "bid_tenders", bids[:500])
    write_rows(tmp_path / "landing/new.parquet", "bid_tenders", bids[500:])
    stream_tender_counters(spark, input_dir, output_dir)
    counters_df = stream_tender_counters(
        spark, input_dir, output_dir, landing_dir=str(tmp_path / "landing")
    )
    assert_matches_sql(counters_df, load_statement("stream_tender_counters"), odd_dir)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    bids = read_rows(odd_dir, "bid_tenders")
    for part in range(7):
        write_rows(
            tmp_path / f"in/bid_tenders.parquet/{part}.parquet",
            "bid_tenders",
            bids[part::7],
        )
    for _ in range(2):
        counters_df = stream_tender_counters(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=3
        )
        assert_matches_sql(
            counters_df, load_statement("stream_tender_counters"), odd_dir
        )
        assert len(list((tmp_path / "out/progress/commits").glob("[0-9]"))) == 3


def test_incremental_runs_match_batch_result(spark, odd_dir, tmp_path):
    bids = read_rows(odd_dir, "bid_tenders")
    delivered_bids = []
    for part in range(3):
        write_rows(
            tmp_path / f"in/bid_tenders.parquet/{part}.parquet",
            "bid_tenders",
            bids[part::3],
        )
        delivered_bids += bids[part::3]
        counters_df = stream_tender_counters(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        batch_input_dir = write_tables(
            tmp_path / f"whole-{part}", bid_tenders=delivered_bids
        )
        assert_matches_sql(
            counters_df, load_statement("stream_tender_counters"), batch_input_dir
        )


def test_deduplicates_clicks_and_accounts_across_backfill_and_landing_dir(
    spark, tmp_path
):
    click = {
        "log_id": 1,
        "user_id": 5,
        "operator_type": 2,
        "operate_time": datetime(2019, 7, 1, 9),
    }
    write_rows(tmp_path / "in/operator_log.parquet", "operator_log", [click])
    write_rows(
        tmp_path / "landing/new.parquet", "operator_log", [click, click | {"log_id": 2}]
    )
    for landing_dir, expected_clicks in [
        (None, 1),
        (str(tmp_path / "landing"), 2),
        (None, 2),
    ]:
        daily_df = stream_daily_clicks(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), landing_dir
        )
        assert_rows(
            daily_df, [(click["operate_time"].date(), 2, expected_clicks, 0, 1)]
        )


def test_streams_csv_table_and_raises_on_missing_table(spark, tmp_path):
    (tmp_path / "bid_tenders.csv").write_text(
        "tender_id,supplier_id,tendertime,iswin\n1,7,NA,1\n2,7,,0\n"
    )
    assert_rows(stream_tender_counters(spark, str(tmp_path)), [(7, 2, 1, 0, None)])
    with pytest.raises(FileNotFoundError, match="operator_log"):
        stream_daily_clicks(spark, str(tmp_path))
