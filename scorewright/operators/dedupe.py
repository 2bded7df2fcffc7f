"""Deduplication by key. Uses aggregations rather than windows, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, struct

_ROW_COL = "_row"
_COUNT_COL = "_count"


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus the given ``aggregates``. Nulls sort lowest."""
    return _select_row_per_key(
        df,
        key_cols,
        F.min(_sort_struct(df, key_cols, order_by, aggregates)),
        aggregates,
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus the given ``aggregates``. Nulls sort lowest."""
    return _select_row_per_key(
        df,
        key_cols,
        F.max(_sort_struct(df, key_cols, order_by, aggregates)),
        aggregates,
    )


def keep_unique_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once. All rows with a duplicate key are dropped."""
    value_aggs = [
        any_value(column).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    counts_df = df.groupBy(*key_cols).agg(count("*").alias(_COUNT_COL), *value_aggs)
    return counts_df.where(col(_COUNT_COL) == 1).select(*df.columns)


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts. Existing counts are summed, so it is safe to reapply."""
    count_expr = F.sum(count_col) if count_col in df.columns else count("*")
    return df.groupBy(*(column for column in df.columns if column != count_col)).agg(
        count_expr.alias(count_col)
    )


def _sort_struct(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> Column:
    return struct(
        *order_by,
        *(
            column
            for column in df.columns
            if column not in (*key_cols, *order_by, *aggregates)
        ),
    )


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    row_agg: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*key_cols)
        .agg(row_agg.alias(_ROW_COL), *agg_exprs)
        .select(*key_cols, f"{_ROW_COL}.*", *aggregates)
    )
