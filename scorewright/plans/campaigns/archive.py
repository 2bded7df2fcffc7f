"""The archive and history of issued lead lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    flatten,
    size,
)

from scorewright.operators.dedupe import first_per_key
from scorewright.runtime import stash
from scorewright.sources import folders
from scorewright.sources.csv_files import read_csv
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import Tables

_ARCHIVE_TABLE = "campaigns"
_LEAD_COLUMNS = ("lead_id", "name", "province", "probability")
_ARCHIVE_SCHEMA = (
    "lead_id bigint, name string, province string, probability double, campaign int"
)
_FIRST_LISTING_COLUMNS = (
    "name",
    "first_campaign",
    "lead_id",
    "province",
    "probability",
)
_HISTORY_SCHEMA = """
    name string, first_campaign int, lead_id bigint, province string, probability double, campaigns array<int>"""


def archive_campaigns(leads: DataFrame, output: Output) -> None:
    """Write one CSV partition for each campaign in ``leads``, leaving other archived campaigns unchanged."""
    output.csv_partitions(
        _ARCHIVE_TABLE, leads.select(*_LEAD_COLUMNS, "campaign"), ["campaign"]
    )


def overwrite_campaign_archive(leads: DataFrame, campaign: int, output: Output) -> None:
    """Overwrite one campaign's archive partition with ``leads``, which may be empty."""
    output.csv_partition(
        _ARCHIVE_TABLE, leads.select(*_LEAD_COLUMNS), "campaign", campaign
    )


def list_archived_campaigns(output: Output) -> list[int]:
    """Return the campaigns that have a partition in the archive."""
    return [
        int(name.removeprefix("campaign="))
        for name in folders.entries(output.spark, output.path(_ARCHIVE_TABLE))
    ]


def read_campaigns(output: Output, campaigns: Sequence[int] | None = None) -> DataFrame:
    """Read the archived lists, optionally only the partitions of ``campaigns``. Empty strings are read as null."""
    leads = read_csv(
        output.spark,
        output.path(_ARCHIVE_TABLE),
        _ARCHIVE_SCHEMA,
        keep_empty_text=False,
    )
    selected_leads = (
        leads
        if campaigns is None
        else leads.where(col("campaign").isin(list(campaigns)))
    )
    return selected_leads.select(
        "lead_id", "campaign", "name", "province", "probability"
    )


class LeadHistory:
    """A stored table of every name ever listed, with its earliest listing.

    Each name stores its set of campaigns rather than a count, so merges are idempotent and
    order-independent.
    """

    def __init__(self, output: Output) -> None:
        self._table = StoredTable(
            output.spark,
            output.path("lead_history"),
            _HISTORY_SCHEMA,
            _merge_history_versions,
        )

    def merge(self, leads: DataFrame) -> None:
        """Upsert each campaign in ``leads`` that is not yet in the history."""
        # Safe to collect: there are only a few campaigns per month, regardless of list size.
        campaigns = [
            campaign for (campaign,) in leads.select("campaign").distinct().collect()
        ]
        new_campaigns = sorted(
            campaign
            for campaign in campaigns
            if not self._table.holds(f"campaign-{campaign}")
        )
        if new_campaigns:
            # Deduplicate all lists in one pass; each upsert then reads only its own campaign's partition.
            new_leads = leads.where(
                col("campaign").isin(new_campaigns) & col("name").isNotNull()
            )
            listings = stash(
                first_per_key(new_leads, ["name", "campaign"], ["lead_id"]),
                partition_by="campaign",
            )
            updates = listings.withColumns(
                {"first_campaign": col("campaign"), "campaigns": array("campaign")}
            )
            self._table.upsert_all(
                {
                    f"campaign-{campaign}": updates.where(col("campaign") == campaign)
                    for campaign in new_campaigns
                }
            )
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the history with one row per name."""
        return self._table.read().select(
            *_FIRST_LISTING_COLUMNS,
            array_max("campaigns").alias("last_campaign"),
            size("campaigns").cast("bigint").alias("campaigns_listed"),
        )


def campaign_archive_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the issued lists as CSV partitioned by campaign, then read the archive back."""
    output = Output(spark, output_dir)
    archive_campaigns(Tables(spark, input_dir, strict=True).leads, output)
    return read_campaigns(output)


def lead_history_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each campaign's list into the stored lead history."""
    history = LeadHistory(Output(spark, output_dir))
    history.merge(Tables(spark, input_dir, strict=True).leads)
    return history.read()


def _merge_history_versions(versions: DataFrame) -> DataFrame:
    """Keep each name's earliest listing and the union of its campaigns.

    A name has one version per pending upsert, so the collected list stays small.
    """
    campaigns = array_distinct(flatten(collect_list("campaigns")))
    return first_per_key(
        versions, ["name"], ["first_campaign", "lead_id"], campaigns=campaigns
    )
