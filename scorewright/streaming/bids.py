"""Streaming aggregation of the bid counters used in the supplier score."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorewright.functions.times import timestamp_literal
from scorewright.plans.suppliers.bidding import is_win
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import Tables
from scorewright.streaming.feeds import FILES_PER_BATCH, Feed

SEMESTER_START = date(2019, 7, 1)

_COUNTERS = ("tender_count", "iswin_count", "semester_tender_count")
_SCHEMA = """
    supplier_id bigint, tender_count bigint, iswin_count bigint, semester_tender_count bigint,
    last_tender_at timestamp_ntz"""


def count_bids(
    bids: DataFrame, semester_start: date = SEMESTER_START, as_of: date = AS_OF
) -> DataFrame:
    """Return each supplier's bid count, win count, bid count in ``[semester_start, as_of)`` and latest bid time."""
    bid_time = col("tendertime")
    in_semester = (
        bid_time.isNotNull()
        & (bid_time >= timestamp_literal(semester_start))
        & (bid_time < timestamp_literal(as_of))
    )
    increments = bids.where(col("supplier_id").isNotNull()).select(
        "supplier_id",
        lit(1).alias("tender_count"),
        is_win().cast("int").alias("iswin_count"),
        in_semester.cast("int").alias("semester_tender_count"),
        bid_time.alias("last_tender_at"),
    )
    return _sum_counters(increments)


def stream_tender_counters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    semester_start: date = SEMESTER_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Incrementally update each supplier's lifetime and semester bid counters. Use one ``output_dir`` per semester."""
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    counters = StoredTable(
        spark, output.path("tender_counters"), _SCHEMA, _sum_counters
    )

    def process_batch(bids: DataFrame, batch_name: str) -> None:
        counters.upsert(count_bids(bids, semester_start, as_of), batch_name)

    Feed.open(tables, "bid_tenders", output, landing_dir, files_per_batch).catch_up(
        process_batch
    )
    return counters.read()


def _sum_counters(counters: DataFrame) -> DataFrame:
    totals = (F.sum(counter).alias(counter) for counter in _COUNTERS)
    return counters.groupBy("supplier_id").agg(
        *totals, F.max("last_tender_at").alias("last_tender_at")
    )
