"""Test campaign snapshots against hand-computed rows. All names are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from scorewright.plans.campaigns.snapshots import campaign_snapshot_job
from tests.support import assert_rows, get_file_mtimes, write_tables

START = datetime(2019, 7, 1)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)
CALENDAR = {"first_start": date(2019, 7, 1), "campaign_days": 7}


def tables() -> dict[str, list[dict]]:
    signup_offsets = {
        "never": -365,
        "on the first day": -1,
        "member": -9,
        "listed but dated": -1,
        "at the start": 0,
    }
    suppliers = [
        {
            "id": supplier_id,
            "name": name,
            "state": 2,
            "createtime": str(START + timedelta(days=days)),
        }
        for supplier_id, (name, days) in enumerate(signup_offsets.items(), start=1)
    ]
    lookback_start = START - timedelta(days=183)
    purchase_times = [START + WEEK, START, None]
    bids = [(lookback_start - TICK, 1), (lookback_start, None), (START, 1), (None, 1)]
    return {
        "supplier_registry": suppliers,
        "supplier_metrics": [{"supplier_id": supplier["id"]} for supplier in suppliers],
        "user_accounts": [{"id": 10, "company_id": 1}],
        "operator_log": [
            {
                "log_id": 1,
                "user_id": 10,
                "operator_type": operator_type,
                "operate_time": time,
            }
            for operator_type, time in [
                (1, START - TICK),
                (1, START - TICK),
                (77, START - TICK),
                (2, START),
                (2, None),
            ]
        ],
        "bid_tenders": [
            {"supplier_id": 1, "tendertime": time, "iswin": won} for time, won in bids
        ],
        "name_lists": [
            {"list_name": "paid", "name": name}
            for name in ("member", "listed but dated", "Never")
        ],
        "campaign_conversions": [
            *(
                {"campaign": 9, "name": "on the first day", "opened_at": time}
                for time in purchase_times
            ),
            {"campaign": 1, "name": "listed but dated", "opened_at": START + WEEK},
            {"campaign": 1, "name": "never"},
        ],
    }


FIRST_CAMPAIGN_ROWS = [
    (1, 1, 0, 1.0, 2, 2, 1, 1),
    (1, 2, 1, 1 / 365, 0, 0, 0, 0),
    (1, 4, 0, 1 / 365, 0, 0, 0, 0),
]
SECOND_CAMPAIGN_ROWS = [
    (2, 1, 0, 372 / 365, 3, 3, 2, 1),
    (2, 4, 1, 8 / 365, 0, 0, 0, 0),
    (2, 5, 0, 7 / 365, 0, 0, 0, 0),
]


def test_snapshots_are_point_in_time_and_rerun_overwrites_only_requested_partition(
    spark, tmp_path, empty_dir
):
    input_dir = write_tables(tmp_path / "in", **tables())
    output_dir = tmp_path / "out"
    assert_rows(
        campaign_snapshot_job(spark, input_dir, str(output_dir), [1, 2], **CALENDAR),
        FIRST_CAMPAIGN_ROWS + SECOND_CAMPAIGN_ROWS,
    )

    original_mtimes = get_file_mtimes(output_dir / "snapshots/campaign=1")
    assert_rows(
        campaign_snapshot_job(spark, empty_dir, str(output_dir), [2], **CALENDAR),
        FIRST_CAMPAIGN_ROWS,
    )
    assert_rows(
        campaign_snapshot_job(spark, input_dir, str(output_dir), [2], **CALENDAR),
        FIRST_CAMPAIGN_ROWS + SECOND_CAMPAIGN_ROWS,
    )
    assert get_file_mtimes(output_dir / "snapshots/campaign=1") == original_mtimes
