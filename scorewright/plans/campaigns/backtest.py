"""Backtesting issued lead lists against actual purchases.

Leads and purchases are matched by name. Each name is first aggregated to the campaigns that listed it and the
campaigns it bought in, so even a heavily repeated name produces one small row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    transform,
)

from scorewright.functions.points import first_match
from scorewright.operators.joins import lookup_join
from scorewright.operators.summaries import sort_single_partition
from scorewright.plans.suppliers.names import (
    OTHER,
    REFUSED,
    get_uniquely_named_suppliers,
    build_list_membership,
    count_suppliers_per_name,
)
from scorewright.plans.suppliers.tenure import AS_OF, ESTABLISHED, NEW
from scorewright.runtime import pin, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

# A purchase is attributed to an earlier list if that list is at most this many campaigns old.
LOOKBACK_CAMPAIGNS = 2

_BACKTEST_TABLE = "backtest"
_BACKTEST_SCHEMA = """
    campaign int, converters bigint, fresh bigint, unfound bigint, found_new bigint, found_established bigint,
    hits_new bigint, hits_established bigint, next_hits_new bigint, next_hits_established bigint"""


def build_campaign_events(tables: Tables) -> DataFrame:
    """Union all leads, with their campaign as ``listed``, and all purchases, with their campaign as ``bought``."""
    listings = tables.leads.select("name", col("campaign").alias("listed"))
    purchases = tables.conversions.select("name", col("campaign").alias("bought"))
    return listings.unionByName(purchases, allowMissingColumns=True)


def build_name_histories(tables: Tables) -> DataFrame:
    """Return one row per name, with the sorted campaigns it was ``listed`` in and ``bought`` in."""
    return (
        build_campaign_events(tables)
        .where(col("name").isNotNull())
        .groupBy("name")
        .agg(*_campaign_set_aggregates())
    )


def build_flagged_purchases(tables: Tables) -> DataFrame:
    """Return one row per ``campaign`` and buyer ``name``, with flags for the lists the name was on.

    A ``fresh`` buyer was on no earlier list within the lookback window.
    """
    purchases = build_name_histories(tables).select(
        "name", "listed", explode("bought").alias("campaign")
    )
    with_lags = purchases.withColumn(
        "lags",
        transform(
            "listed",
            lambda list_campaign: col("campaign").cast("bigint") - list_campaign,
        ),
    )
    return with_lags.select(
        "campaign",
        "name",
        (~exists("lags", lambda lag: lag.between(1, LOOKBACK_CAMPAIGNS))).alias(
            "fresh"
        ),
        array_contains("lags", 0).alias("on_own_list"),
        array_contains("lags", 1).alias("on_previous_list"),
    )


def leads_with_hits(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return every lead with the ``cohort`` of the supplier its name identifies, and whether that supplier bought.

    A ``hit`` bought in the lead's campaign and was on no earlier list within the lookback window; a ``next_hit``
    bought in the next campaign.
    """
    supplier_histories = build_name_histories(tables).join(
        get_uniquely_named_suppliers(tables, as_of).select("name", "cohort"), "name"
    )
    campaign = col("campaign").cast("bigint")
    is_fresh = ~exists(
        "listed",
        lambda list_campaign: (campaign - list_campaign).between(1, LOOKBACK_CAMPAIGNS),
    )
    is_hit = array_contains("bought", campaign) & is_fresh
    is_next_hit = array_contains("bought", campaign + 1)
    enriched_leads = lookup_join(tables.leads, supplier_histories, ["name"], "lead_id")
    flagged = enriched_leads.select(
        *tables.leads.columns,
        "cohort",
        is_hit.alias("hit"),
        is_next_hit.alias("next_hit"),
    )
    return flagged.fillna(False, ["hit", "next_hit"])


def publish_backtest(tables: Tables, output: Output, as_of: date = AS_OF) -> None:
    """Write the counts per campaign, and report the names of the hits and the unmatched fresh buyers."""
    cohorts = get_uniquely_named_suppliers(tables, as_of).select("name", "cohort")
    buyers = pin(build_flagged_purchases(tables).join(cohorts, "name", "left"))
    campaigns = (
        build_campaign_events(tables)
        .select(coalesce("listed", "bought").alias("campaign"))
        .distinct()
    )
    unmatched = buyers.where(col("fresh") & col("cohort").isNull()).select(
        "campaign", "name"
    )
    hits = _hits(buyers)
    run_together(
        output.spark,
        [
            lambda: output.table(
                _BACKTEST_TABLE, _count_by_campaign(campaigns, buyers, hits)
            ),
            lambda: output.report("unfound_names", unmatched),
            lambda: output.report("hit_names", hits),
        ],
    )


def read_backtest(output: Output) -> DataFrame:
    """Read the counts written by :func:`publish_backtest`."""
    return output.spark.read.schema(_BACKTEST_SCHEMA).parquet(
        output.path(_BACKTEST_TABLE)
    )


def campaign_backtest_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count each campaign's total, fresh and matched buyers, and its list's hits in that campaign and the next."""
    output = Output(spark, output_dir)
    publish_backtest(Tables(spark, input_dir, strict=True), output, as_of)
    return read_backtest(output)


def fresh_conversions(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the buyers not attributed to a recent earlier list, with their supplier if the name identifies one."""
    tables = Tables(spark, input_dir)
    fresh_buyers = (
        build_flagged_purchases(tables)
        .where("fresh")
        .join(get_uniquely_named_suppliers(tables, as_of), "name", "left")
    )
    return fresh_buyers.select(
        "campaign", "name", "supplier_id", "cohort", "on_own_list"
    )


def lagged_campaign_hits(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each list's hits in its own and all later campaigns, to measure the lag from listing to purchase.

    Names with the same campaigns and cohort are pre-aggregated, so campaign pairs are generated once per
    distinct pattern rather than once per name.
    """
    tables = Tables(spark, input_dir)
    supplier_histories = build_name_histories(tables).join(
        get_uniquely_named_suppliers(tables, as_of), "name"
    )
    patterns = pin(
        supplier_histories.groupBy("listed", "bought", "cohort").agg(
            count("*").alias("names")
        )
    )
    list_sizes = (
        patterns.select(explode("listed").alias("list_campaign"), "names")
        .groupBy("list_campaign")
        .agg(F.sum("names").alias("listed"))
    )
    hits = (
        _explode_listing_purchase_pairs(patterns)
        .groupBy("list_campaign", "buy_campaign")
        .pivot("cohort", [NEW, ESTABLISHED])
        .sum("names")
        .withColumnsRenamed({NEW: "hits_new", ESTABLISHED: "hits_established"})
    )
    campaign_pairs = _explode_listing_purchase_pairs(
        build_campaign_events(tables).agg(*_campaign_set_aggregates())
    ).select("list_campaign", "buy_campaign")
    counts = (
        campaign_pairs.join(hits, campaign_pairs.columns, "left")
        .join(list_sizes, "list_campaign", "left")
        .fillna(0)
    )
    campaigns_later = (col("buy_campaign") - col("list_campaign")).alias(
        "campaigns_later"
    )
    return counts.select(
        *campaign_pairs.columns,
        campaigns_later,
        "listed",
        "hits_new",
        "hits_established",
    )


def miss_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each unlisted buyer without a unique supplier match as excluded, refused or stale data."""
    tables = Tables(spark, input_dir)
    unlisted = build_flagged_purchases(tables).where(col("fresh") & ~col("on_own_list"))
    with_supplier_counts = unlisted.join(
        count_suppliers_per_name(tables), "name", "left"
    ).fillna(0, ["suppliers"])
    unmatched = with_supplier_counts.where(col("suppliers") != 1)
    reason = first_match(
        [(col(OTHER), "excluded"), (col(REFUSED), "refused")], "stale_data"
    )
    with_membership = unmatched.join(
        build_list_membership(tables.name_lists, OTHER, REFUSED), "name", "left"
    )
    return with_membership.select(
        "campaign", "name", "suppliers", reason.alias("reason")
    )


def _campaign_set_aggregates() -> list[Column]:
    return [
        array_sort(collect_set(column)).alias(column) for column in ("listed", "bought")
    ]


def _explode_listing_purchase_pairs(histories: DataFrame) -> DataFrame:
    """Pair each listing campaign in a history with each purchase campaign at or after it."""
    listings = histories.withColumn("list_campaign", explode("listed"))
    purchases_since_listing = F.filter(
        "bought", lambda campaign: campaign >= col("list_campaign")
    )
    return listings.withColumn("buy_campaign", explode(purchases_since_listing))


def _hits(buyers: DataFrame) -> DataFrame:
    """Attribute matched buyers to the campaign that listed them: fresh buyers at lag 0, and any buyer at lag 1."""
    matched = buyers.where(col("cohort").isNotNull())
    same_campaign_hits = matched.where(col("fresh") & col("on_own_list")).withColumn(
        "campaigns_later", lit(0)
    )
    next_campaign_hits = matched.where("on_previous_list").withColumn(
        "campaigns_later", lit(1)
    )
    list_campaign = (col("campaign") - col("campaigns_later")).alias("campaign")
    return same_campaign_hits.union(next_campaign_hits).select(
        list_campaign, "name", "cohort", "campaigns_later"
    )


def _count_by_campaign(
    campaigns: DataFrame, buyers: DataFrame, hits: DataFrame
) -> DataFrame:
    def count_per_cohort(prefix: str, condition: Column) -> list[Column]:
        cohorts = (NEW, ESTABLISHED)
        return [
            count_if(condition & (col("cohort") == name)).alias(f"{prefix}_{name}")
            for name in cohorts
        ]

    is_fresh = col("fresh")
    lag = col("campaigns_later")
    buyer_counts = buyers.groupBy("campaign").agg(
        count("*").alias("converters"),
        count_if(is_fresh).alias("fresh"),
        count_if(is_fresh & col("cohort").isNull()).alias("unfound"),
        *count_per_cohort("found", is_fresh),
    )
    hit_counts = hits.groupBy("campaign").agg(
        *count_per_cohort("hits", lag == 0), *count_per_cohort("next_hits", lag == 1)
    )
    counts = (
        campaigns.join(buyer_counts, "campaign", "left")
        .join(hit_counts, "campaign", "left")
        .fillna(0)
    )
    return sort_single_partition(counts, "campaign")
