"""Feature importance, leaf encoding and holdout evaluation for the purchase propensity models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scorewright.functions.probability import TRAIN, assign_train_test_split
from scorewright.models.logistic import fit_baseline
from scorewright.models.stacked import LeafEncoder, StackedModel
from scorewright.models.training import FEATURES_COL, with_probability, assemble_vector
from scorewright.models.trees import LEAVES, TreeSettings, feature_importances
from scorewright.operators.metrics import compute_binary_metrics
from scorewright.operators.scaling import Standardizer
from scorewright.plans.propensity.scoring import stashed_samples, training_set
from scorewright.plans.samples.build import TRAIN_ESTABLISHED, TRAIN_NEW, dataset
from scorewright.plans.samples.labels import CANDIDATE
from scorewright.plans.suppliers.features import FEATURES
from scorewright.plans.suppliers.tenure import AS_OF, NEW
from scorewright.runtime import pin, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables


def tree_feature_importance(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit the gradient-boosted trees and return their feature importances."""
    training = training_set(stashed_samples(Tables(spark, input_dir), as_of))
    return feature_importances(spark, TreeSettings().fit(training.rows), FEATURES)


def tree_leaf_encoding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """One-hot encode each supplier's leaf indices, and store the feature vectors for the second-stage model."""
    samples = stashed_samples(Tables(spark, input_dir), as_of)
    training = training_set(samples)
    encoder = LeafEncoder.fit(TreeSettings().fit(training.rows), training)
    encoded = encoder.transform(
        assemble_vector(dataset(samples, TRAIN_ESTABLISHED, CANDIDATE), FEATURES)
    )
    vectors = encoded.select(
        "supplier_id", "dataset", LEAVES, "hot_positions", FEATURES_COL
    )
    stored_vectors = Output(spark, output_dir).table("leaf_vectors", vectors)
    return stored_vectors.drop(FEATURES_COL).withColumn("width", lit(encoder.width))


def propensity_holdout_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare the logistic, tree and stacked models on held-out suppliers and on the new-supplier cohort."""
    labelled = dataset(
        stashed_samples(Tables(spark, input_dir), as_of), TRAIN_ESTABLISHED, TRAIN_NEW
    ).withColumn(
        "side",
        when(col("dataset") == TRAIN_NEW, NEW).otherwise(
            assign_train_test_split("supplier_id")
        ),
    )
    train_samples = labelled.where(col("side") == TRAIN)
    training = training_set(train_samples)
    stacked_model, logistic_model = run_together(
        spark,
        [
            lambda: StackedModel.fit(training),
            lambda: fit_baseline(training, Standardizer.fit(train_samples, FEATURES)),
        ],
    )

    scored = assemble_vector(stacked_model.score(labelled, into="p_stacked"), FEATURES)
    scored = with_probability(
        logistic_model,
        with_probability(stacked_model.encoder.trees, scored, "p_trees"),
        "p_logistic",
    )
    probability_cols = ["p_logistic", "p_trees", "p_stacked"]
    predictions = pin(scored.select("supplier_id", "label", "side", *probability_cols))
    unpivoted = predictions.unpivot(
        ["side", "label"], probability_cols, "model", "probability"
    )
    Output(spark, output_dir).report(
        "quality", compute_binary_metrics(unpivoted, ["model", "side"])
    )
    return predictions
