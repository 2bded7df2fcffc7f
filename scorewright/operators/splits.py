"""Splits and class weights for rows with a binary ``label`` of 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
)

from scorewright.functions.probability import SEED
from scorewright.operators.joins import lookup_join
from scorewright.operators.ranking import with_rank

NUM_FOLDS = 5


class ClassSizes(NamedTuple):
    """Row counts of the positive (label 1) and negative (label 0) classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label: str = "label") -> ClassSizes:
        """Count both classes in one pass."""
        return cls(
            *df.agg(count_if(col(label) == 1), count_if(col(label) == 0)).first()
        )

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.positives > 0 and self.negatives > 0


def with_class_weights(df: DataFrame, class_sizes: ClassSizes) -> DataFrame:
    """Add ``class_rows`` and two weight columns that each give both classes the same total weight.

    ``tree_weight`` leaves negatives at 1; ``balanced_weight`` keeps the mean weight at 1.
    """
    is_positive = col("label") == 1
    class_rows = (
        when(is_positive, class_sizes.positives)
        .otherwise(class_sizes.negatives)
        .cast("bigint")
    )
    return df.withColumns(
        {
            "class_rows": class_rows,
            "tree_weight": when(
                is_positive, try_divide(lit(class_sizes.negatives), class_rows)
            ).otherwise(1.0),
            "balanced_weight": try_divide(lit(class_sizes.total), 2 * class_rows),
        }
    )


def with_folds(
    df: DataFrame, key: str, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign stratified folds round-robin in ``key`` hash order. Per label, fold sizes differ by at most 1.

    The two labels start in different folds, so no fold ever holds all the rows.
    """
    ranked = with_rank(
        df, [xxhash64(lit(f"folds-{seed}"), key), key], ["label"], rank="fold"
    )
    return ranked.withColumn(
        "fold", ((col("fold") + col("label")) % num_folds + 1).cast("int")
    )


def with_shuffled_labels(
    df: DataFrame, key: str, group: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``shuffled_label``: each group's labels, permuted by a hash of ``key``. Group columns must not be null."""
    ranked = with_rank(
        df, [xxhash64(lit(f"shuffle-{seed}"), key), key], group, rank="_draw"
    )
    positive_counts = df.groupBy(*group).agg(F.sum("label").alias("_positives"))
    shuffled_label = (
        (col("_draw") <= col("_positives")).cast("int").alias("shuffled_label")
    )
    return lookup_join(ranked, positive_counts, group, key).select(
        *df.columns, shuffled_label
    )


def take_head_fractions(df: DataFrame, key: str, percents: Sequence[int]) -> DataFrame:
    """For each ``share_pct``, return exactly that percentage of the rows, first in ``key`` order and rounded down."""
    ranked = with_rank(df, [key], rank="row_no", size="_size")
    exploded = ranked.withColumn("share_pct", explode(lit(list(percents))))
    return exploded.where(col("row_no") * 100 <= col("_size") * col("share_pct")).drop(
        "_size"
    )
