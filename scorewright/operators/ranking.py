"""Ranks and running totals over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned into partitions of
about equal size, each partition is numbered independently, and only one subtotal per chunk (a group's rows
within one partition) is accumulated.
``order`` must be free of ties within a group; end it with a unique column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from scorewright.operators.joins import broadcast_if_small
from scorewright.runtime import pin

SortOrder = Sequence[Column | str]

_PARTITION_COL = "_slice"
_GROUP_CHUNK_COL = "_piece"
_POSITION_COL = "_place"
_PREFIX_SUM_COL = "_scan"
_TOP_K_BUCKETS = 64


def with_rank(
    rows: DataFrame,
    order: SortOrder,
    group: Sequence[str] = (),
    rank: str = "rank",
    size: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Number each group's rows from 1. ``size`` names an optional column for the group's row count.

    With ``keep_order`` the result is sorted by group and rank, which needs no extra sort unless there are too many
    groups and partitions to broadcast.
    """
    # Positions are consecutive within a partition, so one offset per chunk yields ranks without a second shuffle.
    positioned = pin(
        _range_partition(rows, order, group).withColumn(
            _POSITION_COL, monotonically_increasing_id()
        )
    )
    chunks = positioned.groupBy(*group, _PARTITION_COL).agg(
        count("*").alias("_rows"), F.min(_POSITION_COL).alias("_first")
    )
    offsets = chunks.select(
        _piece(group).alias(_GROUP_CHUNK_COL),
        (_preceding_sum("_rows", group) - col("_first") + 1).alias("_shift"),
        *(
            [F.sum("_rows").over(_group_chunk_window(group)).alias(size)]
            if size
            else []
        ),
    )
    hinted_offsets = broadcast_if_small(offsets)
    joined = positioned.withColumn(_GROUP_CHUNK_COL, _piece(group)).join(
        hinted_offsets, _GROUP_CHUNK_COL
    )
    if keep_order and hinted_offsets is offsets:
        joined = joined.orderBy(_POSITION_COL)
    return joined.select(
        *rows.columns,
        (col(_POSITION_COL) + col("_shift")).alias(rank),
        *([size] if size else []),
    )


def with_running_totals(
    rows: DataFrame, order: SortOrder, amounts: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<amount>``, the sum up to and including the row, and the group's ``total_<amount>``.

    Amounts are integers, and null counts as 0. Prefix sums are computed per sorted partition, ignoring group
    boundaries, and then corrected with one offset per chunk, so the rows are shuffled only once.
    """
    values = [zeroifnull(amount).cast("bigint") for amount in amounts]
    positioned = _range_partition(rows, order, group).withColumn(
        _POSITION_COL, monotonically_increasing_id()
    )
    prefix_summed = pin(positioned.withColumn(_PREFIX_SUM_COL, _prefix_sums(values)))
    sums = {f"_sum_{i}": F.sum(value) for i, value in enumerate(values)}
    chunks = prefix_summed.groupBy(*group, _PARTITION_COL).agg(
        *(total.alias(name) for name, total in sums.items()),
        *(
            max_by(col(_PREFIX_SUM_COL)[i], _POSITION_COL).alias(f"{name}_scanned")
            for i, name in enumerate(sums)
        ),
    )
    offsets = chunks.select(
        _piece(group).alias(_GROUP_CHUNK_COL),
        array(
            *(
                _preceding_sum(name, group) + col(name) - col(f"{name}_scanned")
                for name in sums
            )
        ).alias("_shifts"),
        array(*(F.sum(name).over(_group_chunk_window(group)) for name in sums)).alias(
            "_totals"
        ),
    )
    joined = prefix_summed.withColumn(_GROUP_CHUNK_COL, _piece(group)).join(
        broadcast_if_small(offsets), _GROUP_CHUNK_COL
    )
    return joined.select(
        *rows.columns,
        *(
            (col(_PREFIX_SUM_COL)[i] + col("_shifts")[i]).alias(f"running_{name}")
            for i, name in enumerate(amounts)
        ),
        *(col("_totals")[i].alias(f"total_{name}") for i, name in enumerate(amounts)),
    )


def top_k(
    rows: DataFrame,
    score: str,
    key: str,
    k: int,
    group: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return each group's ``k`` highest-scoring rows, ranked from 1, breaking ties by the lowest key.

    Each group is first split into hash buckets, which Spark limits to ``k`` rows before the shuffle; one task
    then ranks the candidates from all of the group's buckets.
    """
    order = [col(score).desc(), col(key)]
    if group:
        bucket_window = Window.partitionBy(
            *group, pmod(xxhash64(key), lit(_TOP_K_BUCKETS))
        ).orderBy(*order)
        candidates = rows.withColumn(rank, row_number().over(bucket_window)).where(
            col(rank) <= k
        )
    else:
        candidates = rows.orderBy(*order).limit(k)
    group_window = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank, row_number().over(group_window)).where(
        col(rank) <= k
    )


def _range_partition(
    rows: DataFrame, order: SortOrder, group: Sequence[str]
) -> DataFrame:
    """Sort the rows and add their partition ID. Range bounds are sampled, so ``pin`` the result before reusing it."""
    return rows.orderBy(*group, *order).withColumn(_PARTITION_COL, spark_partition_id())


def _prefix_sums(values: Sequence[Column]) -> Column:
    """Compute cumulative sums of ``values`` within each task. A window function would shuffle the rows again."""
    num_values = len(values)

    @arrow_udf("array<bigint>")
    def cumulative_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        carry = np.zeros(num_values, np.int64)
        for batch in batches:
            amounts = np.asarray(batch.flatten()).reshape(-1, num_values)
            sums = carry + amounts.cumsum(axis=0)
            carry = carry + amounts.sum(axis=0)
            yield pa.FixedSizeListArray.from_arrays(sums.ravel(), num_values).cast(
                pa.list_(pa.int64())
            )

    # The result depends on row order, so the optimiser must not move the UDF.
    return cumulative_sum.asNondeterministic()(array(*values))


def _piece(group: Sequence[str]) -> Column:
    """Build a chunk's join key from its group and partition ID. A struct matches even if a group column is null."""
    return struct(*group, _PARTITION_COL)


def _group_chunk_window(group: Sequence[str]) -> WindowSpec:
    """Return a window over a group's chunks, of which there is at most one per shuffle partition."""
    return Window.partitionBy(*group)


def _preceding_sum(amount: str, group: Sequence[str]) -> Column:
    preceding_window = (
        _group_chunk_window(group)
        .orderBy(_PARTITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_window), lit(0))
