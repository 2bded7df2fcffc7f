"""Fuzzy matching of manually entered names that have no exact match in the supplier registry."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, regexp_replace

from scorewright.operators.dedupe import first_per_key
from scorewright.operators.segment_index import SegmentIndex
from scorewright.runtime import run_together, stash
from scorewright.sources.tables import Tables


def normalize_name(name: Column | str) -> Column:
    """Apply NFKC normalization, convert to lowercase and remove all whitespace. ``name`` must not be null."""

    @arrow_udf("string")
    def lower_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                unicodedata.normalize("NFKC", value).lower()
                for value in names.to_pylist()
            ],
            pa.string(),
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in every filter on its result.
    return regexp_replace(
        lower_nfkc.asNondeterministic()(name), r"\p{IsWhite_Space}", ""
    )


def name_reconciliation_job(
    spark: SparkSession, input_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest registry row for each unmatched name in the name lists, conversions and calls.

    Names are compared by edit distance after :func:`normalize_name`. ``matches`` counts the registry rows at the
    smallest distance up to ``max_distance``, and ties are broken by lowest id. In a large registry each additional
    edit multiplies the number of candidates, so the search for a name stops at the first distance with a match.
    """
    tables = Tables(spark, input_dir)
    manual_sources = (tables.name_lists, tables.conversions, tables.calls)
    input_names = reduce(DataFrame.union, (df.select("name") for df in manual_sources))
    mention_counts = (
        input_names.where("name IS NOT NULL")
        .groupBy("name")
        .agg(count("*").alias("mentions"))
    )
    registry_by_name = tables.registry.where("name IS NOT NULL").groupBy("name")
    registry_names = registry_by_name.agg(
        F.min("id").alias("supplier_id"), count("*").alias("matches")
    )
    unmatched_df = mention_counts.join(registry_names, "name", "left_anti").withColumn(
        "form", normalize_name("name")
    )
    normalized_df = registry_names.withColumn(
        "form", normalize_name("name")
    ).withColumnRenamed("name", "registry_name")
    entries = first_per_key(
        normalized_df.where("form <> ''"),
        ["form"],
        ["supplier_id"],
        matches=F.sum("matches"),
    )
    unmatched_df, entries = run_together(
        spark, [lambda: stash(unmatched_df), lambda: stash(entries)]
    )

    pending_df = unmatched_df.where("form <> ''").select("form").distinct()
    matches_by_distance = [
        pending_df.join(entries, "form").withColumn("distance", lit(0))
    ]
    index = SegmentIndex.of(entries.select("form"), max_distance)
    lookup_df = entries.withColumnRenamed("form", "known")
    for distance in range(1, max_distance + 1):
        pending_df = stash(
            pending_df.join(matches_by_distance[-1], "form", "left_anti")
        )
        pairs = (
            index.within(distance)
            .matches(pending_df)
            .withColumnRenamed("wanted", "form")
        )
        candidates = pairs.join(lookup_df, "known").drop("known")
        matches_by_distance.append(
            stash(
                first_per_key(
                    candidates, ["form"], ["supplier_id"], matches=F.sum("matches")
                )
            )
        )
    suggestions = unmatched_df.join(
        reduce(DataFrame.unionByName, matches_by_distance), "form", "left"
    ).fillna(0, ["matches"])
    return suggestions.select(
        "name", "mentions", "distance", "matches", "supplier_id", "registry_name"
    )
