"""Point-in-time training snapshots for past campaigns, with features as of each campaign's start."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from scorewright.functions.times import DAYS_PER_YEAR, timestamp_literal, elapsed_days
from scorewright.operators.joins import lookup_join
from scorewright.plans.suppliers.clicks import has_known_type, with_supplier_id
from scorewright.plans.suppliers.names import PAID, filter_name_lists
from scorewright.plans.suppliers.population import get_approved_entries
from scorewright.plans.suppliers.tenure import with_tenure
from scorewright.runtime import ScratchTables, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

FIRST_CAMPAIGN_START = date(2019, 10, 12)
CAMPAIGN_DAYS = 10
PAST_CAMPAIGNS = tuple(range(1, 9))
SEMESTER = timedelta(days=183)

_SNAPSHOT_TABLE = "snapshots"
_COUNTER_COLUMNS = (
    "operate_total",
    "tender_count",
    "iswin_count",
    "semester_tender_count",
)

SNAPSHOT_FEATURES = ("years", *_COUNTER_COLUMNS)


class Campaign(NamedTuple):
    """A campaign that runs from 00:00 on ``start`` (inclusive) to 00:00 on ``end`` (exclusive)."""

    number: int
    start: date
    end: date

    def counter(self, name: str) -> str:
        """Return the name of the column that holds counter ``name`` as of the campaign start."""
        return f"{name}_before_{self.number}"


def build_campaign_calendar(
    campaign_numbers: Sequence[int], first_start: date, campaign_days: int
) -> list[Campaign]:
    """Return the given campaigns with their dates, assuming back-to-back campaigns of ``campaign_days`` days."""
    duration = timedelta(days=campaign_days)
    return [
        Campaign(n, first_start + (n - 1) * duration, first_start + n * duration)
        for n in sorted(set(campaign_numbers))
    ]


def publish_snapshots(
    tables: Tables, output: Output, calendar: Sequence[Campaign]
) -> None:
    """Overwrite only the partitions of the campaigns in ``calendar``, even when a snapshot is empty.

    Each source table is scanned once for all campaigns. Clicks and bids are pre-aggregated per account or supplier
    before the join, so events are not duplicated per campaign and high-volume accounts do not cause skew.
    """
    suppliers = with_tenure(get_approved_entries(tables.registry, tables.metrics))
    with_purchases = lookup_join(
        suppliers.select("supplier_id", "name", "latest_start"),
        _first_purchases(tables),
        ["name"],
        "supplier_id",
    )
    with_clicks = with_purchases.drop("name").join(
        _count_prior_clicks(tables, calendar), "supplier_id", "left"
    )
    with ScratchTables(output.spark) as scratch:
        supplier_counts = scratch.stash(
            with_clicks.join(_count_prior_bids(tables, calendar), "supplier_id", "left")
        )
        write_partition = partial(
            output.table_partition, _SNAPSHOT_TABLE, column="campaign"
        )
        run_together(
            output.spark,
            [
                partial(
                    write_partition,
                    _build_snapshot(supplier_counts, campaign),
                    value=campaign.number,
                )
                for campaign in calendar
            ],
        )


def read_snapshots(output: Output) -> DataFrame:
    """Read the snapshots of all stored campaigns. Filtering on ``campaign`` prunes partitions."""
    snapshots = output.spark.read.parquet(output.path(_SNAPSHOT_TABLE))
    return snapshots.select(
        col("campaign").cast("int"), "supplier_id", "label", *SNAPSHOT_FEATURES
    )


def campaign_snapshot_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    campaigns: Sequence[int] = PAST_CAMPAIGNS,
    first_start: date = FIRST_CAMPAIGN_START,
    campaign_days: int = CAMPAIGN_DAYS,
) -> DataFrame:
    """Backfill one labelled row per campaign and supplier from the clicks and bids made before that campaign.

    A snapshot contains the approved suppliers that had started but not yet purchased when the campaign began; the
    label is 1 if they purchased during it. Pass a single campaign to rebuild only its partition. Returns all
    stored campaigns.
    """
    tables = Tables(spark, input_dir, strict=True)
    output = Output(spark, output_dir)
    publish_snapshots(
        tables, output, build_campaign_calendar(campaigns, first_start, campaign_days)
    )
    return read_snapshots(output)


def _first_purchases(tables: Tables) -> DataFrame:
    """Return the first purchase time per name. Paid names without one are assumed to predate all campaigns."""
    dated_purchases = tables.conversions.select("name", "opened_at").dropna()
    members = dated_purchases.unionByName(
        filter_name_lists(tables.name_lists, PAID).select("name"),
        allowMissingColumns=True,
    )
    return members.groupBy("name").agg(
        F.min("opened_at").alias("bought_at"), lit(True).alias("bought")
    )


def _count_prior_clicks(tables: Tables, calendar: Sequence[Campaign]) -> DataFrame:
    click_time = col("operate_time")
    count_exprs = {
        campaign.counter("operate_total"): count_if(
            click_time < timestamp_literal(campaign.start)
        )
        for campaign in calendar
    }
    clicks = tables.clicks.where(
        has_known_type() & _is_before_last_campaign(click_time, calendar)
    )
    account_counts = clicks.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    with_supplier = with_supplier_id(account_counts, tables.accounts)
    return with_supplier.groupBy("supplier_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def _count_prior_bids(tables: Tables, calendar: Sequence[Campaign]) -> DataFrame:
    bid_time, count_exprs = col("tendertime"), []
    for campaign in calendar:
        is_prior = bid_time < timestamp_literal(campaign.start)
        is_recent = bid_time >= timestamp_literal(campaign.start - SEMESTER)
        count_exprs += [
            count_if(is_prior).alias(campaign.counter("tender_count")),
            count_if(is_prior & (col("iswin") == 1)).alias(
                campaign.counter("iswin_count")
            ),
            count_if(is_prior & is_recent).alias(
                campaign.counter("semester_tender_count")
            ),
        ]
    return (
        tables.bids.where(_is_before_last_campaign(bid_time, calendar))
        .groupBy("supplier_id")
        .agg(*count_exprs)
    )


def _is_before_last_campaign(
    event_time: Column, calendar: Sequence[Campaign]
) -> Column:
    return event_time < timestamp_literal(max(campaign.start for campaign in calendar))


def _build_snapshot(supplier_counts: DataFrame, campaign: Campaign) -> DataFrame:
    def purchased_before(cutoff: date) -> Column:
        return coalesce(
            col("bought_at") < timestamp_literal(cutoff), "bought", lit(False)
        )

    start = timestamp_literal(campaign.start)
    return supplier_counts.where(
        (col("latest_start") < start) & ~purchased_before(campaign.start)
    ).select(
        "supplier_id",
        purchased_before(campaign.end).cast("int").alias("label"),
        (elapsed_days(col("latest_start"), start) / DAYS_PER_YEAR).alias("years"),
        *(zeroifnull(campaign.counter(name)).alias(name) for name in _COUNTER_COLUMNS),
    )
