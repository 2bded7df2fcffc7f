"""Deduplicate the stored name lists and merge membership updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from scorewright.functions.points import first_match
from scorewright.operators.dedupe import deduplicate_with_counts
from scorewright.plans.suppliers.names import (
    PAID,
    PAID_LATEST,
    REFUSED,
    build_list_membership,
)
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import SCHEMAS, Tables

ADDED, KEPT, ABSENT = "added", "kept", "absent"


def compacted_lists_table(output: Output) -> StoredTable:
    """Return the stored table of deduplicated name lists."""
    return StoredTable(
        output.spark,
        output.path("name_lists"),
        f"{SCHEMAS['name_lists']}, copies bigint",
    )


def compact_lists(name_lists: DataFrame, output: Output) -> DataFrame:
    """Store deduplicated ``name_lists``, partitioned by list. The previous version stays live until the write ends."""
    list_name = col("list_name")
    partition_value = when(
        list_name.rlike(r"\A[a-z0-9_-]{1,100}\z"), list_name
    ).otherwise(sha2(list_name, 256))
    table = compacted_lists_table(output)
    table.replace(
        deduplicate_with_counts(name_lists).withColumn("list", partition_value),
        partition_by=["list"],
    )
    return table.read()


def find_new_members(name_lists: DataFrame) -> DataFrame:
    """Return the names in the latest membership snapshot that are not in the previous one."""
    return (
        build_list_membership(name_lists, PAID, PAID_LATEST)
        .where(~col(PAID))
        .select("name")
    )


def name_list_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the name lists and atomically replace the stored table, recording each row's occurrence count."""
    return compact_lists(
        Tables(spark, input_dir, strict=True).name_lists, Output(spark, output_dir)
    )


def paid_list_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest membership snapshot into the stored member table and export the added members.

    The first run seeds the table from the previous snapshot. Members missing from the latest snapshot are
    soft-deleted: they are marked absent, never removed.
    """
    output = Output(spark, output_dir)
    list_membership = build_list_membership(
        Tables(spark, input_dir, strict=True).name_lists, PAID, PAID_LATEST, REFUSED
    )
    members = StoredTable(
        spark, output.path("members"), "name string, status string, had_refused boolean"
    )
    if not members.exists:
        members.replace(
            list_membership.where(col(PAID)).withColumns(
                {"status": lit(KEPT), "had_refused": col(REFUSED)}
            )
        )

    in_previous = col(PAID)
    in_latest = col(PAID_LATEST)
    merged = members.read().join(list_membership, "name", "full")
    members.replace(
        merged.where(col("status").isNotNull() | in_previous | in_latest).select(
            "name",
            first_match(
                [(in_latest & in_previous, KEPT), (in_latest, ADDED)], ABSENT
            ).alias("status"),
            coalesce(REFUSED, "had_refused").alias("had_refused"),
        )
    )
    output.csv(
        "added_members", members.read().where(col("status") == ADDED).select("name")
    )
    return members.read()
