"""Supplier lookups for manually maintained lists and spreadsheets.

Name matching is exact, including case, whitespace and Unicode form. The empty string is a valid name,
and a null name never matches. Names are not unique across suppliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from scorewright.functions.times import DAYS_PER_YEAR
from scorewright.operators.dedupe import keep_unique_keys, first_per_key
from scorewright.operators.joins import lookup_join
from scorewright.plans.suppliers.population import (
    get_approved_entries,
    get_registered_suppliers,
)
from scorewright.plans.suppliers.tenure import AS_OF, cohort, with_tenure
from scorewright.sources.tables import Tables

# The sales team's lists: members in the previous and latest snapshots, refusals, and write-offs.
PAID = "paid"
PAID_LATEST = "paid_latest"
REFUSED = "refused"
OTHER = "other"


def filter_name_lists(name_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return ``list_name`` and ``name`` for rows with a non-null name in any of ``list_names``."""
    return name_lists.where(
        col("list_name").isin(*list_names) & col("name").isNotNull()
    ).select("list_name", "name")


def build_list_membership(name_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return one row per name in any of ``list_names``, with one boolean column per list."""
    flags = [
        bool_or(col("list_name") == list_name).alias(list_name)
        for list_name in list_names
    ]
    return filter_name_lists(name_lists, *list_names).groupBy("name").agg(*flags)


def count_suppliers_per_name(tables: Tables) -> DataFrame:
    """Count the approved ``suppliers`` for each name."""
    return (
        _approved_entries_with_name(tables)
        .groupBy("name")
        .agg(count("*").alias("suppliers"))
    )


def get_uniquely_named_suppliers(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return the approved suppliers that have a unique name, with their tenure start and cohort."""
    suppliers = with_tenure(_approved_entries_with_name(tables), as_of).select(
        "name", "supplier_id", "latest_start", "latest_days"
    )
    return keep_unique_keys(suppliers, ["name"]).withColumn(
        "cohort", cohort(col("latest_days") / DAYS_PER_YEAR)
    )


def unpivot_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot a sheet to one row per non-null ``cell``. All columns except an optional ``line_no`` hold supplier ids."""
    id_columns = [column for column in sheet.columns if column == "line_no"]
    numeric_df = sheet.select(
        *(sheet[column].cast("bigint") for column in sheet.columns)
    )
    return numeric_df.unpivot(id_columns, None, "cell", "supplier_id").where(
        col("supplier_id").isNotNull()
    )


def supplier_lookup_by_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each listed name to the registry entry with the lowest id, flagging missing and ambiguous names."""
    tables = Tables(spark, input_dir)
    entries = get_registered_suppliers(tables.registry).select(
        "name", "supplier_id", "province", "state"
    )
    first_entries = first_per_key(
        entries, ["name"], ["supplier_id"], matches=count("*")
    )
    listed_names = (
        tables.name_lists.where(col("name").isNotNull())
        .select("list_name", "name")
        .distinct()
    )
    return listed_names.join(first_entries, "name", "left").select(
        "list_name",
        "name",
        col("matches").isNotNull().alias("found"),
        zeroifnull("matches").alias("matches"),
        "supplier_id",
        "province",
        "state",
    )


def supplier_lookup_by_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each non-null cell of the member sheet to its registry entry, so that invalid ids can be traced."""
    tables = Tables(spark, input_dir)
    entries = get_registered_suppliers(tables.registry).select(
        "supplier_id", lit(True).alias("found"), "name", "province", "state"
    )
    resolved_df = lookup_join(
        unpivot_sheet(tables.member_sheet), entries, ["supplier_id"], "line_no"
    )
    return resolved_df.fillna(False, ["found"]).select(
        "line_no", "cell", *entries.columns
    )


def _approved_entries_with_name(tables: Tables) -> DataFrame:
    return get_approved_entries(tables.registry, tables.metrics).where(
        col("name").isNotNull()
    )
