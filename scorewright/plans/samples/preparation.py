"""Training data preparation: standardization, splits, class weights and exploratory WoE analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorewright.functions.probability import SEED, assign_train_test_split
from scorewright.models.binning import Binning
from scorewright.operators.scaling import Standardizer
from scorewright.operators.splits import (
    NUM_FOLDS,
    ClassSizes,
    take_head_fractions,
    with_class_weights,
    with_folds,
)
from scorewright.plans.samples.build import (
    TRAIN_ESTABLISHED,
    TRAIN_NEW,
    build_samples,
    dataset,
    build_samples_from_tables,
)
from scorewright.plans.samples.labels import get_labelled_suppliers, with_outcome
from scorewright.plans.suppliers.features import FEATURES, build_features
from scorewright.plans.suppliers.tenure import AS_OF, ESTABLISHED
from scorewright.runtime import pin, stash
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables


def standardized_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Standardize the labelled samples using moments fitted on all suppliers, and save those moments."""
    tables = Tables(spark, input_dir)
    features = stash(build_features(tables, as_of))
    standardizer = Standardizer.fit(features, FEATURES)
    Output(spark, output_dir).table("feature_moments", standardizer.to_frame(spark))
    labelled_df = dataset(
        build_samples(features, with_outcome(tables)), TRAIN_NEW, TRAIN_ESTABLISHED
    )
    return standardizer.transform(labelled_df).select("supplier_id", "label", *FEATURES)


def holdout_split(
    spark: SparkSession, input_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign the labelled suppliers to a reproducible random train/test split."""
    labelled_df = get_labelled_suppliers(Tables(spark, input_dir))
    return labelled_df.select(
        "supplier_id",
        "label",
        assign_train_test_split("supplier_id", test_share, seed).alias("side"),
    )


def stratified_folds(
    spark: SparkSession, input_dir: str, folds: int = NUM_FOLDS, as_of: date = AS_OF
) -> DataFrame:
    """Assign the established cohort's training samples to stratified cross-validation folds."""
    return with_folds(
        _load_established_suppliers(spark, input_dir, as_of), "supplier_id", folds
    )


def class_weights(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute weights that offset class imbalance in the established cohort's training samples."""
    samples = pin(_load_established_suppliers(spark, input_dir, as_of))
    return with_class_weights(samples, ClassSizes.of(samples))


def training_head_fraction(
    spark: SparkSession,
    input_dir: str,
    percents: Sequence[int] = (25, 50, 100),
    as_of: date = AS_OF,
) -> DataFrame:
    """Return exact leading fractions of the training set for learning curve analysis."""
    subsets_df = take_head_fractions(
        _load_established_suppliers(spark, input_dir, as_of), "supplier_id", percents
    )
    return subsets_df.select("share_pct", "supplier_id", "label", "row_no")


def supplier_feature_woe(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bin each feature against the purchase label and report weight of evidence (WoE) and information value (IV)."""
    train_df = dataset(
        build_samples_from_tables(Tables(spark, input_dir), as_of), TRAIN_ESTABLISHED
    )
    bins = Binning.fit(
        stash(train_df.select("label", *FEATURES)), "label", numeric=FEATURES
    ).numeric_bins()
    feature_iv = F.sum("iv").over(Window.partitionBy("predictor"))
    return bins.withColumn("feature_iv", feature_iv).withColumnRenamed(
        "predictor", "feature"
    )


def _load_established_suppliers(
    spark: SparkSession, input_dir: str, as_of: date
) -> DataFrame:
    return (
        get_labelled_suppliers(Tables(spark, input_dir), as_of)
        .where(col("cohort") == ESTABLISHED)
        .drop("cohort")
    )
