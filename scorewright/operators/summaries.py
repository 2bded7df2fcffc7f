"""Aggregations with a small, fixed number of result rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    floor,
    least,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
)

from scorewright.runtime import get_shuffle_partitions

# percentile_approx keeps its relative rank error under 1 / accuracy.
PERCENTILE_ACCURACY = 5000


def compute_column_statistics(
    rows: DataFrame, columns: Sequence[str], **statistics: Column
) -> DataFrame:
    """Compute ``row_count`` and the given statistics in a single pass, returning one row per numeric ``column``.

    A statistic is an aggregate over ``value`` and may use ``place``, the column's index in ``columns``. Unpivoting
    keeps the aggregation narrow enough for whole-stage code generation; one aggregate per column would not.
    """
    values = posexplode(array(*columns).cast("array<double>")).alias("place", "value")
    grouped = group_by_all_combinations(
        rows.select(values, lit(True).alias("_present")), place=range(len(columns))
    )
    aggregates = {"row_count": count("_present"), **statistics}
    summary = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return summary.select(lit(list(columns))[col("place")].alias("column"), *aggregates)


def profile_columns(rows: DataFrame, **statistics: Column) -> DataFrame:
    """Return each column's type, row count, non-null count and ``statistics``. Strings are profiled by length."""
    type_map = create_map(
        *(lit(text) for column_and_type in rows.dtypes for text in column_and_type)
    )
    numeric_df = rows.withColumns(
        {column: length(column) for column, dtype in rows.dtypes if dtype == "string"}
    )
    summary = compute_column_statistics(
        numeric_df, rows.columns, non_null=count("value"), **statistics
    )
    return summary.select(
        "column",
        type_map[col("column")].alias("data_type"),
        "row_count",
        "non_null",
        *statistics,
    )


def group_by_all_combinations(
    rows: DataFrame, **values_by_column: Sequence[str | int]
) -> GroupedData:
    """Group by the named columns so that every combination of the given values gets a result row.

    Each combination is padded with one extra row of nulls, so count a column rather than ``*``.
    """
    padding = rows.sparkSession.range(1, numPartitions=1).select()
    for column, values in values_by_column.items():
        padding = padding.withColumn(column, explode(lit(list(values))))
    return rows.unionByName(padding, allowMissingColumns=True).groupBy(
        *values_by_column
    )


def sort_single_partition(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Coalesce a small summary into one sorted partition, so that it is easy to read and is written as one file."""
    return summary.coalesce(1).sortWithinPartitions(*order)


def count_by_class(
    rows: DataFrame, column: str, classes: Sequence[str | int], count_col: str
) -> DataFrame:
    """Count the rows per class, including empty classes."""
    flagged = rows.select(column, lit(True).alias("_present"))
    return sort_single_partition(
        group_by_all_combinations(flagged, **{column: classes}).agg(
            count("_present").alias(count_col)
        ),
        column,
    )


def histogram(
    rows: DataFrame,
    column: str,
    count_col: str,
    bin_width: int = 10,
    num_bins: int = 10,
) -> DataFrame:
    """Count values from 0 to ``bin_width * num_bins`` in left-closed bins; the last bin includes its upper bound."""
    bin_index = least(floor(col(column) / bin_width), lit(num_bins - 1)).cast("int")
    binned = rows.where(col(column).between(0, bin_width * num_bins)).select(
        bin_index.alias("band")
    )
    counts = count_by_class(binned, "band", range(num_bins), count_col)
    return counts.select(
        "band", (col("band") * bin_width).alias("lower_bound"), count_col
    )


def percentile_sketch(column: str, percents: Sequence[int]) -> Column:
    """Return an aggregate that maps each percent to the approximate percentile of ``column``."""
    fractions = [percent / 100 for percent in percents]
    return map_from_arrays(
        lit(list(percents)), percentile_approx(column, fractions, PERCENTILE_ACCURACY)
    )


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Coalesce to just enough partitions to fill the cluster, since one task merges all of a group's sketches."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
