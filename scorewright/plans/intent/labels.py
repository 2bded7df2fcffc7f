"""The latest intent label per supplier name, derived from submitted call sheets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from scorewright.operators.dedupe import last_per_key
from scorewright.operators.joins import broadcast_if_small, lookup_join
from scorewright.runtime import ScratchTables, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable, make_upsert_merge
from scorewright.sources.tables import SCHEMAS, Tables

# Intent classes: refuse (0), accept (1) and undecided (2).
INTENTS = (0, 1, 2)
ACCEPT_INTENT = 1

_CALL_COLUMNS = ("name", "call_id", "campaign", "called_at", "intent")
_CALL_SCHEMA = (
    "name string, call_id bigint, campaign int, called_at timestamp_ntz, intent int"
)


def is_valid_call() -> Column:
    """Return whether a call has a non-null name and one of the three intents. The result is never null."""
    return (
        col("name").isNotNull()
        & col("intent").isNotNull()
        & col("intent").isin(*INTENTS)
    )


def get_latest_intents(calls: DataFrame) -> DataFrame:
    """Return the latest valid call for each name, with its distinct valid call count in ``calls``.

    Null timestamps sort first, and ties are broken by the highest ``call_id`` (the latest submission).
    """
    valid_calls = calls.where(is_valid_call()).select(*_CALL_COLUMNS).distinct()
    return last_per_key(
        valid_calls, ["name"], ["called_at", "call_id"], calls=count("*")
    ).select(*_CALL_COLUMNS, "calls")


class IntentLabels:
    """Persisted intent labels per name, updated incrementally as call sheets are submitted.

    Valid calls are stored alongside the labels. Each batch recomputes its names' labels from their full call
    history, so late batches, duplicate batches and retries after a partial failure are all safe.
    """

    def __init__(self, output: Output) -> None:
        spark = output.spark
        self.calls = StoredTable(spark, output.path("valid_calls"), _CALL_SCHEMA)
        self.labels = StoredTable(
            spark,
            output.path("labels"),
            f"{_CALL_SCHEMA}, calls bigint",
            make_upsert_merge("name"),
        )
        self.invalid = StoredTable(
            spark,
            output.path("invalid_calls"),
            SCHEMAS["call_outcomes"],
            make_upsert_merge("call_id"),
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert one batch of call sheet rows and quarantine the invalid ones."""
        relabel = partial(self._relabel, batch.where(is_valid_call()))
        run_together(
            batch.sparkSession,
            [relabel, partial(self.invalid.upsert, batch.where(~is_valid_call()))],
        )

    def _relabel(self, valid_calls: DataFrame) -> None:
        """Store new calls and recompute the labels of the names in the batch.

        The history is filtered to those names in one scan, so later steps scale with their calls only.
        """
        incoming_calls = valid_calls.select(*_CALL_COLUMNS)
        batch_names = broadcast_if_small(incoming_calls.select("name").distinct())
        with ScratchTables(valid_calls.sparkSession) as scratch:
            existing_calls = scratch.stash(
                lookup_join(
                    self.calls.read(), batch_names, ["name"], "call_id", "left_semi"
                )
            )
            self.calls.upsert(
                incoming_calls.distinct().join(existing_calls, "call_id", "left_anti")
            )
            self.labels.upsert(
                get_latest_intents(existing_calls.unionByName(incoming_calls))
            )


def call_outcome_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the calls in batches, in submission (``call_id``) order, and return the stored labels."""
    calls = Tables(spark, input_dir, strict=True).calls
    min_id, max_id = calls.agg(
        zeroifnull(F.min("call_id")), zeroifnull(F.max("call_id"))
    ).first()
    label_store = IntentLabels(Output(spark, output_dir))
    ids_per_batch = (max_id - min_id) // batches + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        label_store.apply(
            calls.where(
                col("call_id").between(
                    start_id, min(start_id + ids_per_batch - 1, max_id)
                )
            )
        )
    return label_store.labels.read()
