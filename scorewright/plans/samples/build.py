"""Build the two training sets and the candidate pool."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from scorewright.functions.points import first_match
from scorewright.functions.times import DAYS_PER_YEAR
from scorewright.plans.samples.labels import (
    CANDIDATE,
    outcome_to_label,
    resolve_name_labels,
    with_outcome,
)
from scorewright.plans.suppliers.clicks import compute_click_totals, unapproved_clickers
from scorewright.plans.suppliers.features import (
    FEATURE_COLUMNS_DDL,
    FEATURES,
    with_click_totals,
    build_features,
    build_profile_features,
)
from scorewright.plans.suppliers.names import PAID, REFUSED
from scorewright.plans.suppliers.population import (
    get_registered_suppliers,
    with_approval,
)
from scorewright.plans.suppliers.tenure import AS_OF, NEW, cohort
from scorewright.runtime import run_together, stash
from scorewright.sources.csv_files import read_csv
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

TRAIN_NEW = "train_new"
TRAIN_ESTABLISHED = "train_established"
SAMPLE_COLUMNS = ("supplier_id", "dataset", "name", "label", "province", *FEATURES)

# New suppliers are called in their first week and after about one and two months. Bounds are inclusive tenure days.
CONTACT_WINDOWS = {1: (float("-inf"), 7), 2: (26, 35), 3: (56, 65)}

_SAMPLES_TABLE = "samples"
_STORED_SCHEMA = f"supplier_id bigint, name string, label int, province string, {FEATURE_COLUMNS_DDL}, dataset string"


def build_samples(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``label`` and ``dataset`` to each feature row, and drop unlabelled suppliers that must not be called.

    Names are resolved to ``outcomes`` on the narrow registry, so the wide feature rows are only ever joined by id.
    """
    eligible = get_registered_suppliers(outcomes).where(
        col("outcome").isin(PAID, REFUSED, CANDIDATE)
    )
    labels = eligible.select(
        "supplier_id", outcome_to_label(col("outcome")).alias("label")
    )
    dataset_expr = first_match(
        [(col("label").isNull(), CANDIDATE), (cohort(col("years")) == NEW, TRAIN_NEW)],
        TRAIN_ESTABLISHED,
    )
    return (
        features.join(labels, "supplier_id")
        .withColumn("dataset", dataset_expr)
        .select(*SAMPLE_COLUMNS)
    )


def build_samples_from_tables(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Run :func:`build_samples` on features and outcomes derived from the source tables."""
    return build_samples(build_features(tables, as_of), with_outcome(tables))


def dataset(samples: DataFrame, *dataset_names: str) -> DataFrame:
    """Filter the samples to the given datasets."""
    return samples.where(col("dataset").isin(*dataset_names))


def with_contact_window(
    samples: DataFrame, windows: Mapping[int, tuple[float, float]] = CONTACT_WINDOWS
) -> DataFrame:
    """Add ``tenure_days`` and the matching ``contact_window`` number, which is null if no window matches."""
    tenure_days = col("tenure_days")
    contact_window = first_match(
        (tenure_days.between(start, end), number)
        for number, (start, end) in windows.items()
    )
    samples_with_tenure = samples.withColumn(
        "tenure_days", rint(col("years") * DAYS_PER_YEAR).cast("int")
    )
    return samples_with_tenure.withColumn("contact_window", contact_window)


def filter_due_for_contact(samples: DataFrame) -> DataFrame:
    """Return the candidates whose tenure falls in a contact window."""
    return with_contact_window(dataset(samples, CANDIDATE)).where(
        col("contact_window").isNotNull()
    )


def publish_samples(
    features: DataFrame, click_totals: DataFrame, tables: Tables, output: Output
) -> None:
    """Write the samples as CSV partitioned by dataset, along with the deduplicated paid list.

    Also report the labelled names and ``click_totals`` that match no approved supplier. Approval and outcome are
    resolved once, on a narrow projection, and reused for the samples and both reports.
    """
    resolved = with_approval(with_outcome(tables), tables.metrics)
    supplier_status = stash(
        resolved.select(
            "supplier_id", "name", "state", "has_metrics", "approved", "outcome"
        )
    )
    paid_list = (
        tables.name_lists.where(col("list_name") == PAID)
        .select("name", "note")
        .distinct()
    )
    approved_names = supplier_status.where("approved").select("name").distinct()
    unmatched = resolve_name_labels(tables.name_lists).join(
        approved_names, "name", "left_anti"
    )
    samples = build_samples(features, supplier_status)
    clickers = unapproved_clickers(supplier_status, click_totals)
    run_together(
        output.spark,
        [
            lambda: output.csv(_SAMPLES_TABLE, samples, partition_by=["dataset"]),
            lambda: output.csv("paid_list", paid_list),
            lambda: output.report("unmatched_names", unmatched.select("name", "label")),
            lambda: output.report("unapproved_clickers", clickers),
        ],
    )


def read_samples(output: Output) -> DataFrame:
    """Read the samples written by :func:`publish_samples`. Filtering on ``dataset`` prunes partitions."""
    return read_csv(output.spark, output.path(_SAMPLES_TABLE), _STORED_SCHEMA).select(
        *SAMPLE_COLUMNS
    )


def sample_build_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build two labelled training sets and the candidate pool to score from suppliers, clicks and name lists."""
    tables = Tables(spark, input_dir, strict=True)
    output = Output(spark, output_dir)
    click_totals = stash(compute_click_totals(tables))
    publish_samples(
        with_click_totals(build_profile_features(tables, as_of), click_totals),
        click_totals,
        tables,
        output,
    )
    return read_samples(output)


def contact_window_candidates(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the new, unlabelled suppliers that are due for a call."""
    return filter_due_for_contact(
        build_samples_from_tables(Tables(spark, input_dir), as_of)
    ).select(
        "supplier_id",
        "name",
        "province",
        "tenure_days",
        col("operate_total").cast("bigint"),
        "contact_window",
    )
