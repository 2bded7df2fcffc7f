"""Holdout splitting and size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from scorewright.llm.identity import deduplicate_by_key


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold: the CRC-32 of its string ``doc_id`` mod ``num_folds`` is ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``(draw, label, text)`` for up to ``max_rows`` labelled documents, sampled by their id hash ``draw``.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1. Duplicate ids are deduplicated,
    keeping the minimum text. The other texts are not shuffled.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    valid_labels = labels.where(col(label_col).cast("double").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    sampled_labels = matched_labels.orderBy("draw", "doc_id").limit(max_rows)
    sampled_docs = texts.join(broadcast(sampled_labels), "doc_id")
    return sampled_docs.select("draw", "label", coalesce("text", lit("")).alias("text"))
