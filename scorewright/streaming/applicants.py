"""Streaming credit scoring of incoming applicant files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewright.models.scorecard import Scorecard
from scorewright.plans.credit.bins import complete_borrowers
from scorewright.plans.credit.ingest import STATUS_OK, parse_lines, quarantine_table
from scorewright.plans.credit.scoring import fit_scorecard
from scorewright.runtime import run_together
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import Tables
from scorewright.streaming.feeds import FILES_PER_BATCH, Feed


def stream_credit_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new applicants with the saved scorecard as their CSV lines arrive, and quarantine invalid lines.

    The first run fits and saves the scorecard. Later runs reuse it, so all scores are on the same scale.
    """
    tables = Tables(spark, input_dir)
    output = Output(spark, output_dir)
    scorecard_path = output.path("scorecard")
    if not Scorecard.is_saved(spark, scorecard_path):
        fit_scorecard(complete_borrowers(tables)).save(scorecard_path)
    scorecard = Scorecard.load(spark, scorecard_path)
    scores = StoredTable(
        spark, output.path("scores"), "line_id bigint, row_id bigint, points double"
    )
    quarantine = quarantine_table(output)
    is_valid = col("status") == STATUS_OK

    def process_batch(parsed: DataFrame, batch_name: str) -> None:
        parsed.persist()
        try:
            scored = scorecard.score(parsed.where(is_valid), "line_id")
            rejected = parsed.where(~is_valid)
            run_together(
                spark,
                [
                    partial(scores.upsert, scored, batch_name),
                    partial(quarantine.upsert, rejected, batch_name),
                ],
            )
        finally:
            parsed.unpersist()

    feed = Feed.open(tables, "credit_file_lines", output, landing_dir, files_per_batch)
    feed.through(parse_lines).catch_up(process_batch)
    return scores.read()
