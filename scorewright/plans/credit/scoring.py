"""Fit, publish and validate the credit scorecard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_concat,
    try_divide,
)

from scorewright.functions.probability import TRAIN, assign_train_test_split, sigmoid
from scorewright.models.logistic import MAX_ITERATIONS
from scorewright.models.scorecard import Scorecard
from scorewright.operators.metrics import compute_binary_metrics
from scorewright.operators.summaries import sort_single_partition
from scorewright.plans.credit.bins import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    TEXT_PREDICTORS,
    complete_borrowers,
)
from scorewright.plans.credit.ingest import STATUS_OK, parse_lines
from scorewright.runtime import pin, run_together, create_small_df, stash
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables


def fit_scorecard(borrowers: DataFrame, max_iter: int = MAX_ITERATIONS) -> Scorecard:
    """Fit a scorecard on ``borrowers``, which must have no missing target or predictors."""
    return Scorecard.fit(
        borrowers, "target", NUMERIC_PREDICTORS, TEXT_PREDICTORS, max_iter
    )


def loss_history(spark: SparkSession, scorecard: Scorecard) -> DataFrame:
    """Return the mean log loss before training and after each iteration."""
    class_counts = scorecard.binning.sizes
    num_predictors = len(scorecard.predictors)
    losses = scorecard.model.losses if class_counts.has_both else []
    return create_small_df(
        spark,
        [
            (iteration, class_counts.total, num_predictors, loss)
            for iteration, loss in enumerate(losses)
        ],
        "iteration int, borrowers bigint, predictors int, loss double",
    )


def credit_scorecard_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the scorecard on historical borrowers and publish its bins, loss history and each borrower's points."""
    borrowers = complete_borrowers(Tables(spark, input_dir, strict=True))
    output = Output(spark, output_dir)
    scorecard = fit_scorecard(borrowers, max_iter)
    binning = scorecard.binning
    woe_features = binning.transform_fitted(
        borrowers.where(lit(binning.sizes.has_both))
    )
    scored = stash(
        scorecard.with_points(woe_features).select(
            "row_id", "target", "points", *scorecard.predictors
        )
    )
    bins = binning.report().withColumns(
        {
            "predictor_iv": F.sum("iv").over(Window.partitionBy("predictor")),
            "kept": col("predictor").isin(scorecard.predictors),
        }
    )
    run_together(
        spark,
        [
            partial(output.csv, "bins", bins),
            partial(
                output.csv, "evidence", scored.select("row_id", *scorecard.predictors)
            ),
            partial(output.csv, "points", scored.select("row_id", "points")),
            partial(output.report, "loss", loss_history(spark, scorecard)),
        ],
    )
    return scored.select("row_id", "target", "points")


def scorecard_points_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fitted scorecard as a table of base points and points per bin."""
    return fit_scorecard(complete_borrowers(Tables(spark, input_dir))).points_table(
        spark
    )


def scorecard_training_history(
    spark: SparkSession, input_dir: str, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the scorecard's training loss per iteration, for checking convergence."""
    return loss_history(
        spark, fit_scorecard(complete_borrowers(Tables(spark, input_dir)), max_iter)
    )


def scorecard_holdout_bands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    band_width: int = 20,
) -> DataFrame:
    """Validate the scorecard on a holdout set and report default rates per score band."""
    output = Output(spark, output_dir)
    borrowers = complete_borrowers(Tables(spark, input_dir)).withColumn(
        "side", assign_train_test_split("row_id")
    )
    scorecard = fit_scorecard(borrowers.where(col("side") == TRAIN))
    band = (floor(col("points") / band_width) * band_width).cast("int").alias("band")
    default_probability = sigmoid(scorecard.model.log_odds()).alias("probability")
    scored = pin(
        scorecard.score(borrowers, "row_id").select(
            "row_id", "target", "side", "points", band, default_probability
        )
    )
    default_rates = scored.groupBy("side", "band").agg(
        count("*").alias("borrowers"), avg("target").alias("default_rate")
    )
    run_together(
        spark,
        [
            lambda: output.report(
                "bands", sort_single_partition(default_rates, "side", "band")
            ),
            lambda: output.report(
                "quality", compute_binary_metrics(scored, ["side"], label="target")
            ),
        ],
    )
    return scored.drop("probability")


def scorecard_stability_job(
    spark: SparkSession, input_dir: str, band_width: int = 20
) -> DataFrame:
    """Compute the population stability index (PSI) of applicants against borrowers, per predictor and for points.

    Both groups are counted per bin and per score band. The PSI is ``(actual - expected) * ln(actual / expected)``,
    where ``actual`` is the applicant share and ``expected`` the borrower share. Zero counts are replaced by 0.5 to
    keep it finite. Categories not seen among borrowers go to bin -1. The result is empty if there are no bins or
    no complete applicants.
    """
    tables = Tables(spark, input_dir)
    groups = ("borrowers", "applicants")
    borrowers = complete_borrowers(tables)
    parse_task = partial(
        stash, parse_lines(tables.credit_lines).select("line_id", "status", *PREDICTORS)
    )
    scorecard, parsed_lines = run_together(
        spark, [partial(fit_scorecard, borrowers), parse_task]
    )
    applicants = parsed_lines.where(col("status") == STATUS_OK).dropna(
        subset=PREDICTORS
    )
    combined = borrowers.select(
        "row_id", lit("borrowers").alias("group"), *PREDICTORS
    ).union(applicants.select("line_id", lit("applicants"), *PREDICTORS))
    scored = scorecard.with_points(
        scorecard.binning.transform(combined, "row_id", bins_into="bins")
    )
    band = create_map(lit("points"), floor(col("points") / band_width).cast("int"))
    counts = (
        scored.select(
            "group", explode(map_concat("bins", band)).alias("predictor", "bin_no")
        )
        .groupBy("predictor", "bin_no")
        .agg(*(count_if(col("group") == group).alias(group) for group in groups))
    )
    predictor_window = Window.partitionBy("predictor")
    expected, actual = (
        try_divide(greatest(group, lit(0.5)), F.sum(group).over(predictor_window))
        for group in groups
    )
    psi_df = counts.withColumn(
        "psi", (actual - expected) * log(actual / expected)
    ).withColumn("predictor_psi", F.sum("psi").over(predictor_window))
    return psi_df.where(col("psi").isNotNull() & lit(scorecard.binning.sizes.has_both))
