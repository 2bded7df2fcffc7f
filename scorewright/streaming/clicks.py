"""Running counts of clicks on the membership pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from scorewright.operators.joins import broadcast_if_small, lookup_join
from scorewright.plans.suppliers.clicks import (
    add_up_clicks,
    aggregate_clicks_by_type,
    has_known_type,
)
from scorewright.runtime import stash
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import Tables
from scorewright.streaming.feeds import FILES_PER_BATCH, Feed

_COUNT_SCHEMA = "supplier_id bigint, operator_type int, operate_num bigint, last_click_at timestamp_ntz"
_DAILY_SCHEMA = "click_day date, operator_type int, click_count bigint, anonymous_count bigint, account_count bigint"
_DAILY_COUNTS = ("click_count", "anonymous_count", "account_count")
_CLICK, _ANONYMOUS_CLICK, _ACCOUNT = range(3)


def stream_click_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the click counts per registered supplier and click type."""
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    counts = StoredTable(
        spark, output.path("click_counts"), _COUNT_SCHEMA, add_up_clicks
    )
    registered_ids = tables.registry.select(col("id").alias("company_id"))
    accounts = stash(
        lookup_join(tables.accounts, registered_ids, ["company_id"], "id", "left_semi")
    )

    def process_batch(clicks: DataFrame, batch_name: str) -> None:
        active_ids = broadcast_if_small(
            clicks.select(col("user_id").alias("id")).distinct()
        )
        counts.upsert(
            aggregate_clicks_by_type(
                clicks, accounts.join(active_ids, "id", "left_semi")
            ),
            batch_name,
        )

    Feed.open(tables, "operator_log", output, landing_dir, files_per_batch).catch_up(
        process_batch
    )
    return counts.read()


def stream_daily_clicks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count clicks and distinct accounts per day and type, handling late and duplicate events."""
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    daily_counts = StoredTable(
        spark, output.path("daily_clicks"), _DAILY_SCHEMA, _sum_daily_counts
    )

    def process_batch(increments: DataFrame, batch_name: str) -> None:
        if daily_counts.holds(batch_name):
            # Force evaluation of a replayed batch; the state store only advances if the batch is computed.
            increments.write.format("noop").mode("append").save()
        daily_counts.upsert(_sum_daily_counts(increments), batch_name)

    feed = Feed.open(tables, "operator_log", output, landing_dir, files_per_batch)
    feed.through(_daily_increments).catch_up(process_batch)
    return daily_counts.read()


def _daily_increments(clicks: DataFrame) -> DataFrame:
    """Return a stream of daily count increments for the first occurrence of each click and each account.

    Click and account keys share one state store. They are deduplicated with an aggregation which, unlike
    ``dropDuplicates``, pre-aggregates hot accounts before the shuffle. A key is new when its minimum and
    maximum batch timestamps are equal, meaning that it has appeared in only one micro-batch.
    """
    valid_clicks = clicks.where(has_known_type() & col("operate_time").isNotNull())
    is_anonymous = col("user_id").isNull()
    click_key = struct(
        when(is_anonymous, _ANONYMOUS_CLICK).otherwise(_CLICK).alias("kind"),
        col("log_id").alias("id"),
    )
    account_key = struct(lit(_ACCOUNT).alias("kind"), col("user_id").alias("id"))
    occurrences = valid_clicks.select(
        to_date("operate_time").alias("click_day"),
        "operator_type",
        inline(array(click_key, account_key)),
        current_timestamp().alias("batch_time"),
    )
    deduplicated = (
        occurrences.where(col("id").isNotNull())
        .groupBy("click_day", "operator_type", "kind", "id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return deduplicated.where("is_new").select(
        "click_day",
        "operator_type",
        (col("kind") != _ACCOUNT).cast("int").alias("click_count"),
        (col("kind") == _ANONYMOUS_CLICK).cast("int").alias("anonymous_count"),
        (col("kind") == _ACCOUNT).cast("int").alias("account_count"),
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("click_day", "operator_type").agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNTS)
    )
