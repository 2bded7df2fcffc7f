"""Test fuzzy name matching against a brute-force pairwise comparison. All names are synthetic."""

from __future__ import annotations

import random
import string
import unicodedata
from collections import Counter
from itertools import permutations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from scorewright.operators import segment_index
from scorewright.operators.segment_index import SegmentIndex
from scorewright.plans.suppliers.reconciliation import name_reconciliation_job
from scorewright.runtime import create_small_df
from tests.brute_force import edit_distance
from tests.support import assert_rows, collect_sorted_rows, write_tables

LETTERS = "abAé e\N{COMBINING ACUTE ACCENT}（(\N{IDEOGRAPHIC SPACE}华东\U00020000ﬁ"


def plain(name: str | None) -> str:
    return "".join(unicodedata.normalize("NFKC", name or "").lower().split())


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(5)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *LETTERS[::2]])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_suggestions_match_brute_force(spark, tmp_path, as_on_a_cluster, limit):
    rng = random.Random(limit)
    registered = [
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(26), 40, 70]
    ]
    input_names = [add_typos(name, rng) for name in registered for _ in range(8)] + [
        " ",
        " ",
        None,
    ]
    registered += [*registered[5:9], None, "\N{IDEOGRAPHIC SPACE}"]
    input_dir = write_tables(
        tmp_path,
        supplier_registry=[
            {"id": supplier_id, "name": name}
            for supplier_id, name in enumerate(registered)
        ],
        name_lists=[{"list_name": "paid", "name": name} for name in input_names[::3]],
        campaign_conversions=[
            {"campaign": 1, "name": name} for name in input_names[1::3]
        ],
        call_outcomes=[
            {"call_id": 1, "campaign": 1, "name": name} for name in input_names[2::3]
        ],
    )

    expected = []
    for name, mentions in Counter(
        name for name in input_names if name not in registered
    ).items():
        candidates = [
            (supplier_id, entry)
            for supplier_id, entry in enumerate(registered)
            if plain(entry) and plain(name)
        ]
        ranked = sorted(
            (edit_distance(plain(name), plain(entry)), supplier_id, entry)
            for supplier_id, entry in candidates
        )
        nearest = [match for match in ranked if match[0] == ranked[0][0] <= limit]
        distance, supplier_id, entry = nearest[0] if nearest else (None, None, None)
        expected.append((name, mentions, distance, len(nearest), supplier_id, entry))
    assert_rows(name_reconciliation_job(spark, input_dir, limit), expected)
    assert {row[2] for row in expected} == {None, *range(limit + 1)}


def test_search_stops_at_smallest_matching_edit_distance(spark, tmp_path, monkeypatch):
    registered = ["north"] + [
        f"n{first}{second}ty" for first in "abcde" for second in "abcde"
    ]
    input_dir = write_tables(
        tmp_path,
        supplier_registry=[
            {"id": supplier_id, "name": name}
            for supplier_id, name in enumerate(registered)
        ],
        name_lists=[{"list_name": "paid", "name": "norty"}],
    )
    match_dfs = []
    original_matches = SegmentIndex.matches

    def spy_matches(index, keys):
        match_dfs.append(original_matches(index, keys))
        return match_dfs[-1]

    monkeypatch.setattr(SegmentIndex, "matches", spy_matches)
    assert_rows(
        name_reconciliation_job(spark, input_dir), [("norty", 1, 1, 1, 0, "north")]
    )
    assert sum(df.count() for df in match_dfs) == 1


def column(spark, names):
    return create_small_df(spark, [(name,) for name in names], "name string")


def test_index_finds_all_pairs_regardless_of_edit_position(spark):
    rng = random.Random(9)
    template = "northernharbourdistrict{}tradingcompanylimited"
    indexed_names = [
        template.format("".join(rng.choices("abc", k=rng.randrange(6))))
        for _ in range(40)
    ]
    indexed_names += [
        "",
        "a" * 30,
        "a" * 33,
        "ab" * 15,
        *("".join(rng.choices("ab", k=size % 9)) for size in range(50)),
    ]
    queries = [add_typos(name, rng) for name in indexed_names]
    distances = {
        (query, name): edit_distance(query, name)
        for query in set(queries)
        for name in set(indexed_names)
    }
    long_name = "".join(rng.choices(LETTERS, k=20_000))
    distances[long_name[1:9000] + "#" + long_name[9001:], long_name] = 2

    index = SegmentIndex.of(
        column(spark, [*indexed_names, long_name, None]), limit=2, tile_rows=4
    )
    matches_df = index.matches(
        column(spark, [*(query for query, _ in distances), None])
    )
    assert_rows(
        matches_df,
        [(*pair, distance) for pair, distance in distances.items() if distance <= 2],
    )


def test_segments_of_single_input_partition_are_spread_across_tasks(spark, monkeypatch):
    segment_dfs = []
    original_segments = segment_index._segments

    def spy_segments(keys):
        segment_dfs.append(original_segments(keys))
        return segment_dfs[-1]

    monkeypatch.setattr(segment_index, "_segments", spy_segments)
    index = SegmentIndex.of(
        spark.range(15_000, numPartitions=1).selectExpr("md5(string(id))"), limit=2
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            segment_dfs[-1].groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 500_000 and sum(partition_sizes) > 1_500_000
    assert index.rarest.count() == 15_000 * len(segment_index.SIGNATURE_SIZES)


def test_only_probed_posting_lists_are_joined(spark, as_on_a_cluster, monkeypatch):
    join_spy = Mock(wraps=segment_index.join_in_tiles)
    monkeypatch.setattr(segment_index, "join_in_tiles", join_spy)
    # Anagrams share the same characters, so every single-character posting list contains all of them.
    indexed_names = ["".join(letters) for letters in permutations("abcdef")]
    matches_df = SegmentIndex.of(column(spark, indexed_names), limit=1).matches(
        column(spark, ["abcdefg", "abcdefg", None])
    )
    assert_rows(matches_df, [("abcdefg", "abcdef", 1)])
    probes_df, postings_df = join_spy.call_args.args[:2]
    assert set(collect_sorted_rows(postings_df.select("signature"))) == set(
        collect_sorted_rows(probes_df.select("signature"))
    )
    assert postings_df.count() < len(indexed_names)


@pytest.mark.parametrize(
    ("known", "pairs"),
    [
        ([None], []),
        (["", "ab", "ab", None], [("", "", 0), ("a", "", 1), ("a", "ab", 1)]),
    ],
    ids=["no key", "odd keys"],
)
def test_index_deduplicates_keys_and_ignores_nulls(
    spark, as_on_a_cluster, known, pairs
):
    index = SegmentIndex.of(column(spark, known), limit=1)
    assert_rows(index.matches(column(spark, ["a", "a", "", None])), pairs)


@pytest.mark.parametrize(
    ("frame", "alphabet", "own"),
    [
        ("northernharbourdistrict{}tradingcompanylimited", string.ascii_lowercase, 8),
        (
            "北方港口经济技术开发区新城{}国际贸易有限责任公司",
            "".join(map(chr, range(0x5000, 0x5400))),
            4,
        ),
    ],
    ids=["latin", "chinese"],
)
def test_common_prefix_and_suffix_yield_few_candidate_pairs(
    spark, frame, alphabet, own
):
    rng = random.Random(3)
    indexed_names, queries = (
        [frame.format("".join(rng.choices(alphabet, k=own))) for _ in range(n)]
        for n in (10_000, 1000)
    )
    index = SegmentIndex.of(column(spark, indexed_names), limit=2)
    assert (
        0
        < index.meetings(column(spark, [*queries, indexed_names[0][1:]]))
        < 2 * len(queries)
    )
