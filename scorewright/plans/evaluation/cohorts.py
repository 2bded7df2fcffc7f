"""Supplier cohort analysis. Scores are always relative to all approved suppliers, not just the cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, try_divide

from scorewright.operators.ranking import top_k
from scorewright.operators.summaries import count_by_class, group_by_all_combinations
from scorewright.plans.evaluation.scores import score_suppliers
from scorewright.plans.evaluation.segments import SEGMENTS, evaluate_suppliers
from scorewright.plans.samples.labels import CANDIDATE, with_outcome
from scorewright.plans.suppliers.bidding import get_bidders_since
from scorewright.plans.suppliers.names import PAID, REFUSED, unpivot_sheet
from scorewright.plans.suppliers.tenure import AS_OF
from scorewright.runtime import pin, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

NOT_FOUND = "not_found"
COHORT_SEGMENTS = (*SEGMENTS, NOT_FOUND)


def evaluate_cohort(
    members: DataFrame, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Left join the evaluation onto rows unique by ``supplier_id``. Unmatched ids get the segment ``'not_found'``."""
    evaluated = evaluate_suppliers(tables.registry, tables.metrics, as_of=as_of)
    results = evaluated.select("supplier_id", "score", "years", "activeness", "segment")
    return members.join(results, "supplier_id", "left").fillna(NOT_FOUND, ["segment"])


def member_cohort_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score and segment the suppliers on the member sheet, and report segment sizes and unmatched ids."""
    tables = Tables(spark, input_dir, strict=True)
    output = Output(spark, output_dir)
    member_ids = unpivot_sheet(tables.member_sheet).select("supplier_id").distinct()
    members = pin(evaluate_cohort(member_ids, tables, as_of))
    segment_sizes = count_by_class(members, "segment", COHORT_SEGMENTS, "segment_size")
    run_together(
        spark,
        [
            lambda: output.report("segments", segment_sizes),
            lambda: output.report("ids_not_found", _unmatched_supplier_ids(members)),
        ],
    )
    # Safe to broadcast: one row for each of the seven segments.
    return members.join(broadcast(segment_sizes), "segment").select(
        *members.columns, "segment_size"
    )


def tender_winner_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = date(2019, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Count recent bidders and winners per segment, and report the unmatched winners."""
    tables = Tables(spark, input_dir)
    bidders = pin(evaluate_cohort(get_bidders_since(tables.bids, since), tables, as_of))
    Output(spark, output_dir).report(
        "winners_not_found", _unmatched_supplier_ids(bidders.where("won"))
    )
    return group_by_all_combinations(bidders, segment=COHORT_SEGMENTS).agg(
        count("supplier_id").alias("bidders"), count_if("won").alias("winners")
    )


def segment_purchase_rates(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute membership purchases, refusals and purchase rate per segment, to validate the rule-based score."""
    tables = Tables(spark, input_dir)
    evaluated = evaluate_suppliers(
        with_outcome(tables), tables.metrics, "outcome", as_of=as_of
    )
    paid_count = count_if(col("outcome") == PAID)
    refused_count = count_if(col("outcome") == REFUSED)
    return group_by_all_combinations(evaluated, segment=SEGMENTS).agg(
        count("supplier_id").alias("suppliers"),
        paid_count.alias("paid"),
        refused_count.alias("refused"),
        try_divide(paid_count, paid_count + refused_count).alias("purchase_rate"),
    )


def top_candidates_per_province(
    spark: SparkSession, input_dir: str, per_province: int = 100
) -> DataFrame:
    """Return each province's top candidates by supplier score, as a call list that requires no model."""
    tables = Tables(spark, input_dir)
    scored = score_suppliers(
        with_outcome(tables), tables.metrics, "name", "province", "outcome"
    )
    candidates = scored.where((col("outcome") == CANDIDATE) & col("score").isNotNull())
    candidate_scores = candidates.select("supplier_id", "name", "province", "score")
    return top_k(
        candidate_scores,
        "score",
        "supplier_id",
        per_province,
        ["province"],
        rank="province_rank",
    )


def _unmatched_supplier_ids(cohort: DataFrame) -> DataFrame:
    return cohort.where(col("segment") == NOT_FOUND).select("supplier_id")
