"""Supplier outcomes, purchase labels and call exclusions derived from the sales team's records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from scorewright.functions.points import first_match
from scorewright.operators.joins import lookup_join
from scorewright.operators.summaries import group_by_all_combinations
from scorewright.plans.suppliers.names import (
    OTHER,
    PAID,
    REFUSED,
    build_list_membership,
    count_suppliers_per_name,
    filter_name_lists,
)
from scorewright.plans.suppliers.population import get_approved_entries
from scorewright.plans.suppliers.tenure import AS_OF, ESTABLISHED, NEW, with_tenure
from scorewright.sources.tables import Tables

STRATEGIC, CANDIDATE = "strategic", "candidate"

# Reasons not to call a supplier, in order of precedence: a purchase overrides an earlier refusal.
EXCLUSIONS = (PAID, REFUSED, STRATEGIC, OTHER)


def with_outcome(tables: Tables) -> DataFrame:
    """Return the registry with an ``outcome``: the first exclusion matching the name, otherwise ``'candidate'``.

    A name is strategic if any registry row with that name has ``is_mvp == 1``, regardless of the row's state.
    """
    strategic_names = tables.registry.where(col("is_mvp") == 1).select(
        lit(STRATEGIC).alias("list_name"), "name"
    )
    exclusion_entries = filter_name_lists(
        tables.name_lists, PAID, REFUSED, OTHER
    ).unionByName(strategic_names)
    flagged = lookup_join(
        tables.registry,
        build_list_membership(exclusion_entries, *EXCLUSIONS),
        ["name"],
        "id",
    )
    outcome = first_match(((col(reason), reason) for reason in EXCLUSIONS), CANDIDATE)
    return flagged.withColumn("outcome", outcome).drop(*EXCLUSIONS)


def outcome_to_label(outcome: Column) -> Column:
    """Map an outcome to a binary label: 1 for paid, 0 for refused, otherwise null."""
    return when(outcome == PAID, 1).when(outcome == REFUSED, 0)


def resolve_name_labels(name_lists: DataFrame) -> DataFrame:
    """Return the ``label`` of each paid or refused name, with ``overturned`` set if a purchase overrides a refusal."""
    return build_list_membership(name_lists, PAID, REFUSED).select(
        "name",
        col(PAID).cast("int").alias("label"),
        (col(PAID) & col(REFUSED)).alias("overturned"),
    )


def get_labelled_suppliers(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return the ``supplier_id``, ``label`` and ``cohort`` of each approved supplier with a labelled name."""
    labelled = lookup_join(
        tables.registry, resolve_name_labels(tables.name_lists), ["name"], "id", "inner"
    )
    return with_tenure(get_approved_entries(labelled, tables.metrics), as_of).select(
        "supplier_id", "label", "cohort"
    )


def count_suppliers_per_labelled_name(tables: Tables) -> DataFrame:
    """Return :func:`resolve_name_labels` with the number of approved ``suppliers`` matching each name."""
    return (
        resolve_name_labels(tables.name_lists)
        .join(count_suppliers_per_name(tables), "name", "left")
        .fillna(0, ["suppliers"])
    )


def resolved_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve conflicts between the paid and refused lists, and count the suppliers matching each name."""
    return count_suppliers_per_labelled_name(Tables(spark, input_dir))


def candidate_exclusion_funnel(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count, per cohort, the approved suppliers removed by each exclusion and the remaining candidates."""
    tables = Tables(spark, input_dir)
    suppliers = with_tenure(
        get_approved_entries(with_outcome(tables), tables.metrics), as_of
    )
    grouped = group_by_all_combinations(
        suppliers, cohort=(NEW, ESTABLISHED), outcome=(*EXCLUSIONS, CANDIDATE)
    )
    return grouped.agg(count("supplier_id").alias("suppliers"))
