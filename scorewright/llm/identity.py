"""Key-based deduplication for operators whose results reference rows by id and so need ids to be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, min_by, struct, to_json

from scorewright.operators.joins import MAX_BROADCAST_ROWS


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the minimum ``order_col`` for each key.

    Nulls sort first, and the other columns break ties. Only the key column is scanned to detect duplicates. Only rows
    with duplicate keys are shuffled, unless there are too many such keys to broadcast.
    """
    df = df.where(col(key_col).isNotNull())
    duplicate_keys = (
        df.groupBy(key_col)
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .select(key_col)
    )
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return df
    if num_duplicate_keys > MAX_BROADCAST_ROWS:
        return _select_min_row_per_key(df, key_col, order_col)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys), key_col, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(
        _select_min_row_per_key(duplicates_df, key_col, order_col)
    ).select(df["*"])


def _select_min_row_per_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    keyed_df = df.select(
        col(key_col).alias("key"),
        col(order_col).alias("content"),
        struct("*").alias("row"),
    )
    return (
        keyed_df.groupBy("key")
        .agg(min_by("row", struct("content", to_json("row"))).alias("row"))
        .select("row.*")
    )
