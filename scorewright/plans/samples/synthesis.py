"""GAN-based imputation and oversampling, as alternatives to zero-filling and class weighting."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewright.models.neural.adversarial import (
    GENERATOR_SCHEDULE,
    IMPUTER_SCHEDULE,
    AdversarialImputer,
    ConditionalGenerator,
)
from scorewright.models.training import require_both_classes
from scorewright.plans.samples.build import (
    TRAIN_ESTABLISHED,
    dataset,
    build_samples_from_tables,
)
from scorewright.plans.suppliers.features import FEATURES
from scorewright.plans.suppliers.population import INDICATORS, get_approved_suppliers
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.runtime import stash
from scorewright.sources.tables import Tables


def adversarial_imputation(
    spark: SparkSession,
    input_dir: str,
    epochs: int = IMPUTER_SCHEDULE.epochs,
    batch_size: int = IMPUTER_SCHEDULE.batch_size,
) -> DataFrame:
    """Return the 18 indicators of each approved supplier, with missing values imputed from the others by a GAN.

    Training runs ``epochs`` passes over all suppliers in mini-batches of ``batch_size``.
    """
    tables = Tables(spark, input_dir)
    schedule = replace(IMPUTER_SCHEDULE, epochs=epochs, batch_size=batch_size)
    suppliers = stash(
        get_approved_suppliers(tables.registry, tables.metrics).select(
            "supplier_id", *INDICATORS
        )
    )
    return AdversarialImputer.fit(suppliers, "supplier_id", INDICATORS, schedule).fill(
        suppliers
    )


def adversarial_class_balancing(
    spark: SparkSession,
    input_dir: str,
    epochs: int = GENERATOR_SCHEDULE.epochs,
    batch_size: int = GENERATOR_SCHEDULE.batch_size,
    as_of: date = AS_OF,
) -> DataFrame:
    """Balance the established cohort's training set by oversampling the minority class with a conditional GAN.

    Real rows keep their ``supplier_id``; synthetic rows have a ``synthetic_no`` instead. Training runs ``epochs``
    passes over the real rows in mini-batches of ``batch_size``.
    """
    schedule = replace(GENERATOR_SCHEDULE, epochs=epochs, batch_size=batch_size)
    train_df = dataset(
        build_samples_from_tables(Tables(spark, input_dir), as_of), TRAIN_ESTABLISHED
    )
    real_df = stash(train_df.select("supplier_id", "label", *FEATURES))
    class_sizes = require_both_classes(real_df)
    generator = ConditionalGenerator.fit(real_df, "supplier_id", FEATURES, schedule)
    synthetic_df = generator.generate(
        spark,
        int(class_sizes.positives < class_sizes.negatives),
        max(class_sizes) - min(class_sizes),
    )
    return real_df.unionByName(synthetic_df, allowMissingColumns=True).select(
        "supplier_id",
        "synthetic_no",
        col("supplier_id").isNull().alias("is_synthetic"),
        "label",
        *FEATURES,
    )
