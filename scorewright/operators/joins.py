"""Skew-resistant joins against lookup and key tables.

Null keys never match. ``row_id_col`` names a column whose values differ between the rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scorewright.operators.bloom import BloomFilter
from scorewright.runtime import get_shuffle_partitions, stash

MAX_BROADCAST_ROWS = 200_000
TILE_ROWS = 2048

_SALT_COL = "_salt"
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 10
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id_col: str,
    how: str = "left",
    hot: Sequence[int | Column] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    A lookup table within the session's broadcast threshold is joined directly. Otherwise, hot keys are salted
    across all partitions, and only their lookup rows are replicated. AQE skew join handling cannot do this,
    as it skips joins in which one side comes directly from an aggregation.
    If the hot keys are known, e.g. from :func:`find_hot_keys`, pass their ``xxhash64`` as ``hot`` to save a scan.
    """
    if _fits_broadcast(lookup_df):
        hot = []
    elif hot is None:
        hot = find_hot_keys(df, on)
    if not hot:
        return df.join(lookup_df, list(on), how)
    # Equal keys have the same hash only if they have the same type on both sides.
    key_hash = xxhash64(
        *(col(column).try_cast(dict(df.dtypes)[column]) for column in on)
    )
    num_salts = when(
        key_hash.isin(*hot), get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
    ).otherwise(1)
    salted_df = df.withColumn(_SALT_COL, pmod(F.hash(row_id_col), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT_COL], how).drop(_SALT_COL)


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, preserving duplicates. See :func:`split_join_candidates`."""
    distinct_keys_df, candidates_df, _ = split_join_candidates(df, keys_df, on)
    return lookup_join(candidates_df, distinct_keys_df, on, row_id_col, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``keys_df``. See :func:`split_join_candidates`."""
    distinct_keys_df, candidates_df, unmatched_df = split_join_candidates(
        df, keys_df, on
    )
    return lookup_join(
        candidates_df, distinct_keys_df, on, row_id_col, "left_anti"
    ).unionByName(unmatched_df)


def with_match_flag(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], row_id_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows whose key occurs in ``keys_df``. See :func:`split_join_candidates`."""
    distinct_keys_df, candidates_df, unmatched_df = split_join_candidates(
        df, keys_df, on
    )
    flagged_df = lookup_join(
        candidates_df, distinct_keys_df.withColumn(flag_col, lit(True)), on, row_id_col
    )
    return flagged_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        False, [flag_col]
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` by ``keys_df`` without shuffling it. May keep false positives from :func:`split_join_candidates`."""
    distinct_keys_df, candidates_df, _ = split_join_candidates(df, keys_df, on)
    return (
        candidates_df.join(distinct_keys_df, list(on), "left_semi")
        if _fits_broadcast(distinct_keys_df)
        else candidates_df
    )


def split_join_candidates(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct keys, the candidate rows to join with them, and the rows that definitely have no match.

    If the keys are too large to broadcast, a Bloom filter lets definite non-matches bypass the shuffle. This scans
    ``df`` once for each part, so it must be deterministic. All rows are candidates if the keys can be broadcast, if they
    would saturate the largest filter, or if equal keys could hash differently on the two sides.
    """
    distinct_keys_df = keys_df.select(*on).distinct()
    is_hash_compatible = distinct_keys_df.dtypes == df.select(*on).dtypes and not any(
        "collate" in dtype for _, dtype in distinct_keys_df.dtypes
    )
    if is_hash_compatible and not _fits_broadcast(distinct_keys_df):
        # Materialise the keys so that the planner knows their actual size.
        distinct_keys_df = stash(distinct_keys_df)
        if not _fits_broadcast(distinct_keys_df) and (
            bloom_filter := BloomFilter.of(distinct_keys_df)
        ):
            return distinct_keys_df, *bloom_filter.split(df)
    return distinct_keys_df, df, df.limit(0)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_ids: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join two materialised DataFrames that may both have many rows per key.

    Both sides of a hot key are salted, splitting its row pairs into a grid of tiles that is spread over many tasks.
    Each tile has about ``tile_rows`` rows from each side.
    """
    axes = ("_down", "_across")
    tagged_keys_df = left.select(*on, lit(0).alias("_side")).union(
        right.select(*on, lit(1))
    )
    tile_counts = (
        ceil(count_if(col("_side") == side) / tile_rows).alias(axis)
        for side, axis in enumerate(axes)
    )
    hot_keys_df = stash(
        tagged_keys_df.groupBy(*on).agg(*tile_counts).where("_down + _across > 2")
    )

    def assign_tiles(
        df: DataFrame, row_id_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_counts_df = (
            lookup_join(df, hot_keys_df, on, row_id_col)
            .fillna(1, axes)
            .where(col(replica_axis) > 0)
        )
        salted_df = with_counts_df.withColumn(
            salt_axis, pmod(F.hash(row_id_col), salt_axis)
        )
        return salted_df.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )

    return (
        assign_tiles(left, row_ids[0], *axes)
        .join(assign_tiles(right, row_ids[1], *axes[::-1]), [*on, *axes])
        .drop(*axes)
    )


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a narrow ``df`` and mark it for broadcast if it has at most ``limit`` rows; else return it unchanged."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the keys, including null, that exceed one shuffle partition's share of a sample.

    Sampling only affects how the work is distributed; every row still takes part in the join.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(xxhash64(*on).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).head(num_partitions + 1)
    )
    skew_threshold = max(key_counts.pop(None, 0) / num_partitions, _MIN_SAMPLED_ROWS)
    return [
        key_hash for key_hash, count in key_counts.items() if count > skew_threshold
    ]


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within ``autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold_bytes
    )
