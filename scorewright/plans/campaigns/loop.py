"""Campaign feedback loop: issue a lead list, archive it by campaign number, and backtest it against purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from scorewright.plans.campaigns.archive import (
    archive_campaigns,
    overwrite_campaign_archive,
    list_archived_campaigns,
    read_campaigns,
)
from scorewright.plans.campaigns.backtest import leads_with_hits, publish_backtest
from scorewright.plans.propensity.lead_jobs import issue_leads
from scorewright.plans.samples.build import build_samples_from_tables
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables


def issued_list_backtest_job(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    campaign: int = 7,
    trials: int = 0,
    as_of: date = AS_OF,
) -> DataFrame:
    """Issue a call list for ``campaign``, add it to the archive, and backtest all archived campaigns.

    Campaigns in ``campaign_leads`` that are missing from the archive are backfilled first. The new list then
    overwrites only its own campaign, with lead ids continuing from the maximum in ``campaign_leads``.
    Its model, scores and call sheets are written to ``issued/<campaign>``. The model is tuned if ``trials`` > 0.
    """
    tables = Tables(spark, input_dir, strict=True)
    archive = Output(spark, archive_dir)
    archive_campaigns(
        tables.leads.where(~col("campaign").isin(list_archived_campaigns(archive))),
        archive,
    )
    issued_leads = issue_leads(
        build_samples_from_tables(tables, as_of),
        Output(spark, archive.path(f"issued/{campaign}")),
        trials,
    )
    max_lead_id = tables.leads.agg(zeroifnull(F.max("lead_id"))).first()[0]
    overwrite_campaign_archive(
        issued_leads.withColumn(
            "lead_id", col("lead_rank").cast("bigint") + max_lead_id
        ),
        campaign,
        archive,
    )
    return backtest_archive(spark, input_dir, archive.folder, as_of)


def backtest_archive(
    spark: SparkSession, input_dir: str, archive_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write per-campaign backtest counts to ``backtest`` and return every archived lead with a conversion flag.

    Leads are read only from the archive and no model is needed, so this can run whenever new purchases arrive.
    """
    archive = Output(spark, archive_dir)
    tables = Tables(spark, input_dir, strict=True).with_leads(read_campaigns(archive))
    publish_backtest(tables, archive, as_of)
    return leads_with_hits(tables, as_of)
