"""Test the generic operators against plain Python on skewed data, where one key holds a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct, when

from scorewright.operators import dedupe, joins, ranking, splits, summaries
from scorewright.operators.bloom import BloomFilter
from scorewright.operators.metrics import compute_binary_metrics
from scorewright.operators.scaling import Standardizer
from scorewright.runtime import pin, create_small_df
from tests.brute_force import roc_auc
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "id int, key string, score double, label int"
KEYS = ["hot", "", None, "a", "b"]


def make_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    keys = rng.choices(KEYS, [2, 1, 1, 1, 1], k=count)
    return [
        (n, key, rng.choice([1.0, 0.5, rng.random()]), rng.randrange(2))
        for n, key in enumerate(keys)
    ]


ROWS = make_rows(3000)


def best_first(key: str | None) -> list[tuple]:
    return sorted(
        (row for row in ROWS if row[1] == key), key=lambda row: (-row[2], row[0])
    )


@pytest.fixture
def rows(spark):
    return create_small_df(spark, ROWS, SCHEMA).repartition(5)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_on_a_cluster")


def largest_partition_fraction(df) -> float:
    sizes = Counter(collect_sorted_rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def test_lookup_join_keeps_all_rows_and_never_matches_null_keys(
    spark, rows, either_plan
):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("", 2), (None, 3), ("unused", 4)], "key string, worth int"
    )
    joined_df = joins.lookup_join(rows, lookup_df, ["key"], "id")
    assert collect_sorted_rows(joined_df.select("id", "worth")) == collect_sorted_rows(
        create_small_df(
            spark,
            [(row[0], {"hot": 1, "": 2}.get(row[1])) for row in ROWS],
            "id int, worth int",
        )
    )


def test_semi_and_anti_joins_are_complementary(spark, rows, either_plan):
    keys_df = create_small_df(
        spark, [("hot",), ("hot",), ("a",), (None,)], "key string"
    )
    matched = [row for row in ROWS if row[1] in ("hot", "a")]
    assert_rows(
        joins.semi_join(rows, keys_df, ["key"], "id").select(rows.columns), matched
    )
    assert_rows(
        joins.anti_join(rows, keys_df, ["key"], "id").select(rows.columns),
        list(set(ROWS) - set(matched)),
    )
    flagged_df = joins.with_match_flag(rows, keys_df, ["key"], "id", "listed")
    assert_rows(
        flagged_df.select("id", "listed"),
        [(row[0], row[1] in ("hot", "a")) for row in ROWS],
    )


def test_rows_rejected_by_bloom_filter_skip_shuffle(spark, as_on_a_cluster):
    df = spark.range(40_000).selectExpr(
        "id", "id % 2 AS campaign", "concat('firm ', id) AS name"
    )
    keys_df, candidates_df, unmatched_df = joins.split_join_candidates(
        df, df.where("id % 8 < 2"), ["campaign", "name"]
    )
    assert keys_df.count() == candidates_df.where("id % 8 < 2").count() == 10_000
    assert 29_700 < unmatched_df.count() == 40_000 - candidates_df.count()
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)


def test_prefilter_keeps_all_matching_rows(spark, rows, either_plan):
    keys_df = create_small_df(spark, [("hot",), ("hot",), ("",)], "key string")
    filtered_df = joins.prefilter_by_keys(rows, keys_df, ["key"]).select(rows.columns)
    assert_rows(filtered_df, [row for row in ROWS if row[1] in ("hot", "")])
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_bloom_filter_false_positives_do_not_change_results(
    spark, as_on_a_cluster, monkeypatch
):
    df = spark.range(3000).withColumn("key", col("id"))
    keys_df = spark.range(0, 3000, 10).toDF("key")
    assert BloomFilter.of(keys_df, most_blocks=1) is None
    monkeypatch.setattr(BloomFilter, "of", partial(BloomFilter.of, most_blocks=2))
    assert 600 < joins.split_join_candidates(df, keys_df, ["key"])[1].count() < 2400
    assert_rows(
        joins.with_match_flag(df, keys_df, ["key"], "id", "listed"),
        [(n, n, n % 10 == 0) for n in range(3000)],
    )


def test_mismatched_key_types_and_empty_keys_behave_like_plain_join(
    spark, rows, as_on_a_cluster
):
    assert joins.semi_join(rows, spark.range(5), ["id"], "id").count() == 5
    assert joins.anti_join(rows, rows.where("id < 0"), ["id"], "id").count() == len(
        ROWS
    )


def test_tiled_join_spreads_many_to_many_key_across_partitions(spark, as_on_a_cluster):
    left = spark.range(300).selectExpr(
        "id AS a", "CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN -1 ELSE id END AS key"
    )
    right = spark.range(300).selectExpr(
        "id AS b", "CASE WHEN id < 150 THEN 0 WHEN id > 250 THEN id END AS key"
    )
    joined_df = joins.join_in_tiles(left, right, ["key"], ("a", "b"), tile_rows=16)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(20_000).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    lookup_df = skewed_df.select("key").distinct()
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.9
    assert (
        largest_partition_fraction(
            joins.lookup_join(skewed_df, lookup_df, ["key"], "id", "inner")
        )
        < 0.25
    )


def test_lookup_join_salts_precomputed_hot_struct_keys(spark, rows, as_on_a_cluster):
    keyed_df = rows.select("id", struct("key", lit(1).alias("one")).alias("cell"))
    lookup_df = create_small_df(
        spark,
        [({"key": None, "one": 1}, 7)],
        "cell struct<key: string, one: int>, worth int",
    )
    joined_df = joins.lookup_join(
        keyed_df,
        lookup_df,
        ["cell"],
        "id",
        "inner",
        hot=joins.find_hot_keys(keyed_df, ["cell"]),
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(
        joined_df.select("id", "worth"), [(row[0], 7) for row in ROWS if row[1] is None]
    )


def test_broadcasts_only_tables_within_row_limit(spark, as_on_a_cluster):
    large_df = spark.range(1000)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(joins.broadcast_if_small(small_df, limit=10), "id")
    )
    over_limit_df = large_df.join(joins.broadcast_if_small(small_df, limit=9), "id")
    assert "BroadcastHashJoin" not in get_physical_plan(over_limit_df)
    assert over_limit_df.count() == 10


def test_first_and_last_per_key_keep_whole_rows_and_sort_nulls_first(spark):
    records = [("a", 2, None), ("a", None, "x"), ("a", 1, "y"), ("b", 5, "z")]
    df = create_small_df(spark, records, "k string, t int, v string")
    assert collect_sorted_rows(dedupe.first_per_key(df, ["k"], ["t"])) == [
        ("a", None, "x"),
        ("b", 5, "z"),
    ]
    assert collect_sorted_rows(
        dedupe.last_per_key(df, ["k"], ["t"], n=F.count("*"))
    ) == [("a", 2, None, 3), ("b", 5, "z", 1)]
    assert collect_sorted_rows(dedupe.keep_unique_keys(df, ["k"])) == [("b", 5, "z")]


def test_deduplicate_with_counts_is_idempotent(rows):
    deduped_df = dedupe.deduplicate_with_counts(rows.select("key", "label"))
    assert_rows(
        deduped_df,
        [
            (*pair, count)
            for pair, count in Counter((row[1], row[3]) for row in ROWS).items()
        ],
    )
    assert collect_sorted_rows(
        dedupe.deduplicate_with_counts(deduped_df)
    ) == collect_sorted_rows(deduped_df)


def test_group_ranks_are_consecutive_across_partitions(rows, either_plan):
    ranked_df = ranking.with_rank(rows, [desc("score"), "id"], ["key"], size="size")
    groups = map(best_first, KEYS)
    assert_rows(
        ranked_df,
        [
            (*row, rank, len(group))
            for group in groups
            for rank, row in enumerate(group, start=1)
        ],
    )


def test_ranking_spreads_single_tied_group_across_partitions(spark, as_on_a_cluster):
    tied_df = spark.range(20_000).select(
        "id", (col("id") * 0).alias("group"), (col("id") * 0).alias("score")
    )
    ranked_df = ranking.with_rank(tied_df, ["score", "id"], ["group"])
    assert ranked_df.where(col("rank") != col("id") + 1).isEmpty()
    assert largest_partition_fraction(ranked_df) < 0.25


def test_running_totals_accumulate_across_partitions(rows, either_plan):
    totals_df = ranking.with_running_totals(
        rows, [desc("score"), "id"], ["label"], ["key"]
    )
    expected = []
    for group in map(best_first, KEYS):
        running_totals = list(accumulate(row[3] for row in group))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group, running_totals, strict=True)
        ]
    assert_rows(totals_df, expected)


def test_running_totals_shuffle_only_for_sort(spark, as_on_a_cluster, monkeypatch):
    pinned_plans = []
    monkeypatch.setattr(
        ranking, "pin", lambda df: pinned_plans.append(get_physical_plan(df)) or pin(df)
    )
    unsorted_df = spark.range(200_000).selectExpr("id * 7 % 200000 AS id")
    amounts_df = unsorted_df.selectExpr(
        "id", "nullif(id % 3, 0) AS amount", "-id AS debt"
    )
    totals_df = ranking.with_running_totals(amounts_df, ["id"], ["amount", "debt"])
    assert [plan.count("partitioning(") for plan in pinned_plans] == [
        1
    ] and "rangepartitioning(" in pinned_plans[0]
    assert ") Exchange" not in get_physical_plan(totals_df)
    amount_check = (
        "running_amount = id - id % 3 + element_at(array(0, 1, 3), int(id % 3) + 1)"
    )
    assert (
        totals_df.where(
            f"{amount_check} AND running_debt = -id * (id + 1) / 2 AND total_amount = 199999"
        ).count()
        == 200_000
    )


def test_top_k_breaks_ties_by_id(rows, either_plan):
    per_key = [
        (*row, rank)
        for key in KEYS
        for rank, row in enumerate(best_first(key)[:400], start=1)
    ]
    assert_rows(ranking.top_k(rows, "score", "id", 400, ["key"]), per_key)
    overall = [row for row in ROWS if row[2] == 1][:3]
    assert_rows(
        ranking.top_k(rows, "score", "id", 3),
        [(*row, rank) for rank, row in enumerate(overall, start=1)],
    )


def test_binary_metrics_match_brute_force(rows, as_on_a_cluster):
    expected = []
    for key in KEYS:
        _, _, scores, labels = zip(*best_first(key), strict=True)
        pairs = list(zip(scores, labels, strict=True))
        accuracy = sum((score > 0.5) == label for score, label in pairs) / len(pairs)
        loss = sum(
            -math.log(max(score if label else 1 - score, 1e-15))
            for score, label in pairs
        ) / len(pairs)
        expected.append(
            (key, len(pairs), sum(labels), accuracy, roc_auc(labels, scores), loss)
        )
    scored_df = rows.withColumnRenamed("score", "probability")
    assert_rows(compute_binary_metrics(scored_df, ["key"]), expected)
    assert set(
        collect_sorted_rows(
            compute_binary_metrics(scored_df.where("label = 1"), ["key"]).select(
                "roc_auc"
            )
        )
    ) == {(None,)}


def test_folds_are_stratified_and_ignore_row_order(rows, either_plan):
    assignments = collect_sorted_rows(
        splits.with_folds(rows, "id").select("id", "label", "fold")
    )
    assert assignments == collect_sorted_rows(
        splits.with_folds(rows.orderBy("score"), "id").select("id", "label", "fold")
    )
    for label in (0, 1):
        sizes = Counter(
            fold for _, row_label, fold in assignments if row_label == label
        )
        assert set(sizes) == {1, 2, 3, 4, 5}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_shuffled_labels_preserve_group_counts_and_ignore_row_order(rows, either_plan):
    non_null_df = rows.where("key IS NOT NULL")
    shuffled = collect_sorted_rows(
        splits.with_shuffled_labels(non_null_df, "id", ["key"])
    )
    assert shuffled == collect_sorted_rows(
        splits.with_shuffled_labels(non_null_df.orderBy("score"), "id", ["key"])
    )
    assert Counter((row[1], row[3]) for row in shuffled) == Counter(
        (row[1], row[4]) for row in shuffled
    )
    assert 0.45 < sum(row[3] == row[4] for row in shuffled) / len(shuffled) < 0.55


def test_class_weights_avoid_division_by_zero_for_single_class(rows):
    positives_df = rows.where("label = 1")
    weighted_df = splits.with_class_weights(
        positives_df, splits.ClassSizes.of(positives_df)
    )
    assert set(
        collect_sorted_rows(weighted_df.select("tree_weight", "balanced_weight"))
    ) == {(0.0, 0.5)}


def test_standardizer_uses_population_stddev_and_round_trips(spark):
    train_df = create_small_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "varied double, constant double"
    ).repartition(4)
    standardizer = Standardizer.from_frame(
        Standardizer.fit(train_df, train_df.columns).to_frame(spark)
    )
    test_df = create_small_df(spark, [(5.0, 9.0)], "varied double, constant double")
    assert_rows(standardizer.transform(test_df), [(3.0, 0.0)])


def test_histogram_includes_empty_bins_and_upper_bound(spark):
    scores_df = create_small_df(
        spark, [(0.0,), (9.99,), (10.0,), (100.0,), (None,)], "score double"
    )
    counts = {0: 2, 1: 1, 9: 1}
    assert_rows(
        summaries.histogram(scores_df, "score", "n"),
        [(n, 10 * n, counts.get(n, 0)) for n in range(10)],
    )


def test_profile_handles_any_column_type_and_name(spark):
    df = create_small_df(
        spark, [("x", None), (None, None)], "text string, `odd name` int"
    )
    assert_rows(
        summaries.profile_columns(df),
        [("text", "string", 2, 1), ("odd name", "int", 2, 0)],
    )
