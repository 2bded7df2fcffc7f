"""Walk-forward validation of the purchase model: each campaign is scored by a model trained on earlier campaigns.

A random holdout mixes early and late suppliers, which hides both drift and leakage from post-purchase activity. Here
each model is trained only on snapshots whose labels were known on the day the scored campaign began.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, try_divide, when

from scorewright.functions.probability import log_loss, sigmoid
from scorewright.models.logistic import LinearFit, fit_maximum_likelihood
from scorewright.operators.metrics import compute_binary_metrics, count_labels
from scorewright.operators.ranking import top_k
from scorewright.plans.campaigns.call_lists import QUOTAS
from scorewright.plans.campaigns.snapshots import (
    CAMPAIGN_DAYS,
    FIRST_CAMPAIGN_START,
    PAST_CAMPAIGNS,
    SNAPSHOT_FEATURES,
    campaign_snapshot_job,
)
from scorewright.runtime import run_together, create_small_df
from scorewright.sources.outputs import Output

LIST_SIZE = sum(QUOTAS.values())


@dataclass(frozen=True)
class CampaignModel:
    """The logistic model that scores ``campaign``, with the row and buyer counts of its training set."""

    campaign: int
    training_rows: int
    training_buyers: int
    fit: LinearFit


@dataclass(frozen=True)
class WalkForward:
    """One model for each campaign whose training window contains both buyers and non-buyers."""

    models: list[CampaignModel]

    @classmethod
    def fit(cls, snapshots: DataFrame, lookback: int | None = None) -> WalkForward:
        """Fit all models concurrently, each on the preceding ``lookback`` campaign numbers (all of them if None).

        Only the class counts and coefficients of each campaign are collected to the driver.
        """
        if lookback is not None and lookback < 1:
            raise ValueError(
                f"a model must learn from at least one campaign, not {lookback}"
            )
        label_counts = sorted(count_labels(snapshots, ["campaign"]).collect())
        log_features = _log_transform_features(snapshots)

        def fit_campaign_model(campaign: int) -> CampaignModel | None:
            first_campaign = (
                label_counts[0].campaign if lookback is None else campaign - lookback
            )
            train_counts = [
                row for row in label_counts if first_campaign <= row.campaign < campaign
            ]
            positives = sum(row.positives for row in train_counts)
            negatives = sum(row.negatives for row in train_counts)
            if not (positives and negatives):
                return None
            train_df = log_features.where(
                col("campaign").between(first_campaign, campaign - 1)
            )
            fit = fit_maximum_likelihood(train_df, "label", SNAPSHOT_FEATURES)
            return CampaignModel(campaign, positives + negatives, positives, fit)

        fit_tasks = [partial(fit_campaign_model, row.campaign) for row in label_counts]
        return cls(
            [
                model
                for model in run_together(snapshots.sparkSession, fit_tasks)
                if model
            ]
        )

    def rate(self, snapshots: DataFrame) -> DataFrame:
        """Score the rows of every campaign that has a model, in a single pass.

        Returns ``campaign``, ``supplier_id``, ``label`` and ``probability``.
        """
        log_odds = (
            when(col("campaign") == model.campaign, model.fit.log_odds())
            for model in self.models
        )
        probability = sigmoid(coalesce(*log_odds, lit(None).cast("double")))
        features = _log_transform_features(snapshots).where(
            col("campaign").isin([model.campaign for model in self.models])
        )
        return features.select(
            "campaign", "supplier_id", "label", probability.alias("probability")
        )

    def quality(self, predictions: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
        """Compute evaluation metrics per campaign from the stored ``predictions``.

        ``base_log_loss`` is the baseline to beat: the loss of always predicting the training purchase rate. ``hits``
        counts the buyers in the top ``list_size`` rows, with ties broken by lowest id, and ``lift`` is its ratio to the
        expected hits of a random list. Lift is null without buyers, and ROC AUC is null unless both classes occur.
        """
        training_counts = create_small_df(
            predictions.sparkSession,
            [
                (model.campaign, model.training_rows, model.training_buyers)
                for model in self.models
            ],
            "campaign int, training_rows bigint, training_buyers bigint",
        )
        metrics = compute_binary_metrics(predictions, ["campaign"]).withColumnsRenamed(
            {"row_count": "suppliers", "positives": "buyers"}
        )
        top_leads = top_k(
            predictions, "probability", "supplier_id", list_size, ["campaign"]
        )
        list_counts = top_leads.groupBy("campaign").agg(
            count("*").alias("listed"), F.sum("label").alias("hits")
        )
        purchase_rate = col("buyers") / col("suppliers")
        training_rate = col("training_buyers") / col("training_rows")
        joined = metrics.join(training_counts, "campaign").join(list_counts, "campaign")
        return joined.select(
            *training_counts.columns,
            "suppliers",
            "buyers",
            "roc_auc",
            "log_loss",
            (
                purchase_rate * log_loss(training_rate)
                + (1 - purchase_rate) * log_loss(1 - training_rate)
            ).alias("base_log_loss"),
            "listed",
            "hits",
            try_divide("hits", col("listed") * purchase_rate).alias("lift"),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each model's coefficients by ``term``. Changes between campaigns indicate drift."""
        rows = [
            (model.campaign, term, coefficient)
            for model in self.models
            for term, coefficient in {
                "intercept": model.fit.intercept,
                **model.fit.coefficients,
            }.items()
        ]
        return create_small_df(
            spark, rows, "campaign int, term string, coefficient double"
        )


def snapshot_backtest_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    campaigns: Sequence[int] = PAST_CAMPAIGNS,
    lookback: int | None = None,
    list_size: int = LIST_SIZE,
    first_start: date = FIRST_CAMPAIGN_START,
    campaign_days: int = CAMPAIGN_DAYS,
) -> DataFrame:
    """Score each campaign with a model trained on earlier ones, and count the buyers its call list would contain.

    Campaigns whose training window lacks buyers or non-buyers, such as the first, are omitted. ``lookback`` limits
    training to that many preceding campaigns, which shows whether older data still helps.
    """
    output = Output(spark, output_dir)
    all_snapshots = campaign_snapshot_job(
        spark, input_dir, output.folder, campaigns, first_start, campaign_days
    )
    snapshots = all_snapshots.where(col("campaign").isin(list(campaigns)))
    walk_forward = WalkForward.fit(snapshots, lookback)
    output.report("coefficients", walk_forward.coefficients(spark))
    return output.table(
        "walk_forward",
        walk_forward.quality(
            output.table("ratings", walk_forward.rate(snapshots)), list_size
        ),
    )


def _log_transform_features(snapshots: DataFrame) -> DataFrame:
    """Apply ``ln(1 + x)`` so that a few very active suppliers do not dominate the fit. Features are non-negative."""
    return snapshots.withColumns(
        {feature: log1p(feature) for feature in SNAPSHOT_FEATURES}
    )
