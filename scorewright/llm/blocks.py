"""Collect queries in size-bounded blocks, so the much larger table they search is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from scorewright.operators.ranking import with_running_totals
from scorewright.runtime import ScratchTables


def iter_query_blocks(
    queries_df: DataFrame, key_col: str, weight: Column, max_weight: int
) -> Iterator[pa.Table]:
    """Yield ``queries_df`` as one or more Arrow tables, collected one at a time. ``key_col`` must be unique.

    Each block's total ``weight``, excluding its last row, is below ``max_weight``.
    """
    weighted_df = queries_df.withColumn("weight", weight.cast("bigint"))
    if weighted_df.agg(zeroifnull(F.sum("weight"))).first()[0] <= max_weight:
        yield queries_df.toArrow()
        return
    block_col = expr(f"(running_weight - weight) div {max_weight}").alias("block")
    with ScratchTables(queries_df.sparkSession) as scratch:
        blocks_df = scratch.stash(
            with_running_totals(weighted_df, [key_col], ["weight"]).select(
                *queries_df.columns, block_col
            )
        )
        for (block_id,) in blocks_df.select("block").distinct().collect():
            yield blocks_df.where(col("block") == block_id).drop("block").toArrow()
