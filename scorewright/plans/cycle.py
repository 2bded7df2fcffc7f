"""Orchestrate a campaign cycle from a single entry point: features, samples, lead list and backtest."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scorewright.plans.campaigns.backtest import publish_backtest, read_backtest
from scorewright.plans.propensity.lead_jobs import issue_leads, read_scores
from scorewright.plans.samples.build import publish_samples, read_samples
from scorewright.plans.suppliers.clicks import compute_click_totals
from scorewright.plans.suppliers.features import publish_features, read_features
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.sources import folders
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

STAGES = ("features", "samples", "leads", "backtest")

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage with its own output directory. It is complete only once its success marker exists."""

    name: str
    output: Output
    produce: Callable[[], object]
    read: Callable[[Output], DataFrame]

    @property
    def receipt_path(self) -> str:
        return self.output.path("finished.json")

    def receipt(self) -> dict | None:
        spark = self.output.spark
        is_complete = folders.exists(spark, self.receipt_path)
        return (
            json.loads(folders.read_text(spark, self.receipt_path))
            if is_complete
            else None
        )


def run_campaign_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    stop_after: str = STAGES[-1],
    trials: int = 0,
) -> DataFrame:
    """Run the stages up to ``stop_after`` that are not yet complete in ``output_dir``, and return a summary.

    Stages exchange data through files. Completed stages are skipped; a partially written stage is rerun before
    anything reads it. The purchase model is tuned if ``trials`` > 0 and uses preset hyperparameters otherwise.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}")
    tables = Tables(spark, input_dir, strict=True)
    stages = _build_stages(tables, Output(spark, output_dir), as_of, trials)
    markers = {stage.name: marker for stage in stages if (marker := stage.receipt())}
    if conflicting_dates := {marker["as_of"] for marker in markers.values()} - {
        str(as_of)
    }:
        raise ValueError(
            f"{output_dir} holds a cycle as of {min(conflicting_dates)}, not {as_of}"
        )
    run_number = 1 + max((marker["run"] for marker in markers.values()), default=0)

    stages = stages[: STAGES.index(stop_after) + 1]
    pending = {stage.name: stage for stage in stages if stage.name not in markers}
    with (
        _cache_click_totals(tables)
        if "features" in pending and "samples" in pending
        else nullcontext()
    ):
        for stage in pending.values():
            _logger.info("run %d starts stage %s", run_number, stage.name)
            stage.produce()
            markers[stage.name] = {"run": run_number, "as_of": str(as_of)}
            folders.publish_text(
                spark, stage.receipt_path, json.dumps(markers[stage.name])
            )

    summaries = (
        stage.read(stage.output).agg(
            lit(stage_no).alias("stage_no"),
            lit(stage.name).alias("stage"),
            lit(markers[stage.name]["run"]).alias("finished_in_run"),
            count("*").alias("row_count"),
        )
        for stage_no, stage in enumerate(stages, start=1)
    )
    return reduce(DataFrame.union, summaries)


def campaign_cycle_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Execute a cycle in two runs: the first stops after the samples stage and the second resumes from its output."""
    cycle_dir = Output(spark, output_dir).folder
    run_campaign_cycle(spark, input_dir, cycle_dir, as_of, stop_after="samples")
    return run_campaign_cycle(spark, input_dir, cycle_dir, as_of)


@contextmanager
def _cache_click_totals(tables: Tables) -> Iterator[None]:
    """Persist the click totals to disk so that every :func:`compute_click_totals` call in the block reuses them.

    The cached data stays partitioned by supplier, so the feature and sample joins do not need to shuffle it.
    """
    totals = compute_click_totals(tables).persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        totals.unpersist()


def _build_stages(
    tables: Tables, output: Output, as_of: date, trials: int
) -> list[_Stage]:
    features_store, samples_store, leads_store, backtest_store = (
        Output(output.spark, output.path(name)) for name in STAGES
    )

    def produce_samples() -> None:
        publish_samples(
            read_features(features_store),
            compute_click_totals(tables),
            tables,
            samples_store,
        )

    return [
        _Stage(
            "features",
            features_store,
            lambda: publish_features(tables, features_store, as_of),
            read_features,
        ),
        _Stage("samples", samples_store, produce_samples, read_samples),
        _Stage(
            "leads",
            leads_store,
            lambda: issue_leads(read_samples(samples_store), leads_store, trials),
            read_scores,
        ),
        _Stage(
            "backtest",
            backtest_store,
            lambda: publish_backtest(tables, backtest_store, as_of),
            read_backtest,
        ),
    ]
