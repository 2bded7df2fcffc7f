"""Test edit-distance fingerprints against a step-by-step reference, and their groups against exact distances."""

from __future__ import annotations

import random
from itertools import combinations, compress, product, zip_longest

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scorewright.llm.arrays import RaggedArray
from scorewright.llm.edit_distance import within_edit_distance
from scorewright.llm.fingerprints import EditDistanceEmbedding, EditDistanceJoin
from scorewright.llm.linking import SimilarityLinker
from scorewright.llm.segments import (
    _select_cheapest_segments,
    _search_tile,
    segment_candidates,
)
from tests.brute_force import edit_distance
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_min_text_per_id,
    generate_text,
    find_connected_components,
)
from tests.support import get_physical_plan, collect_sorted_rows

EMBEDDING = EditDistanceEmbedding()


def check_within_edits(cases: list[tuple[str, str, int]]) -> list[bool]:
    left_texts, right_texts, limits = zip(*cases, strict=True)
    return within_edit_distance(
        pa.array(left_texts), pa.array(right_texts), np.array(limits)
    ).tolist()


def reference_embedding(text: str, random_bits: list[list[bool]]) -> list[int]:
    symbols = []
    for code_point in map(ord, text):
        symbols.append(code_point if code_point < 128 else 128 + code_point % 127)
        while not random_bits[(len(symbols) - 1) % len(random_bits)][symbols[-1]]:
            symbols.append(symbols[-1])
    return symbols


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "#"), (1, ""), (1, "#")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def likeness(left: str, right: str) -> float:
    return EMBEDDING.compare(
        *(EMBEDDING.fingerprints(pa.array([text])) for text in (left, right))
    )[0].as_py()


def reference_similarity(left: str, right: str, random_bits: list) -> float:
    stride, match_rates = 1, []
    while stride * EMBEDDING.samples < 3 * max(len(left), len(right)):
        stride *= 2
    for walk_bits in random_bits:
        pairs = list(
            zip_longest(
                *(
                    reference_embedding(text, walk_bits)[::stride][: EMBEDDING.samples]
                    for text in (left, right)
                )
            )
        )
        match_rates.append(sum(a == b for a, b in pairs) / len(pairs) if pairs else 1)
    return max(match_rates)


def band_collision_rate(
    join: EditDistanceJoin, left_texts: list[str], right_texts: list[str]
) -> float:
    """Return the fraction of pairs that share at least one LSH band key."""
    keys = (join.band_keys(pa.array(side)).rows() for side in (left_texts, right_texts))
    return np.mean(
        [np.isin(left, right).any() for left, right in zip(*keys, strict=True)]
    )


def test_fingerprint_matches_sampled_reference_walk_regardless_of_batching():
    texts = [
        "",
        "a",
        "漢字 é\U0001f600",
        "z" * 3000,
        "",
        *(generate_text(seed, 5 * seed) for seed in range(40)),
    ]
    batched = EMBEDDING.fingerprints(pa.array(texts)).to_pylist()
    random_bits = EMBEDDING.coins().tolist()
    for text, fingerprint in zip(texts, batched, strict=True):
        assert EMBEDDING.fingerprints(pa.array([text])).to_pylist() == [fingerprint]
        (size,), (walks,) = EMBEDDING.parse(pa.array([fingerprint]))
        expected = [
            reference_embedding(text, walk_bits)[:: EMBEDDING.stride(len(text))]
            for walk_bits in random_bits
        ]
        assert (size, [walk[walk < 255].tolist() for walk in walks]) == (
            len(text),
            expected,
        )


def test_similarity_decreases_as_texts_diverge():
    text = generate_text(1, 400)
    rng = random.Random(1)
    assert likeness(text, text) == likeness("", "") == 1 and likeness(text, "") == 0
    assert (
        min(likeness(text, apply_random_edits(text, 3, rng)) for _ in range(10)) > 0.8
    )
    assert (
        0.45 < likeness(LONG_TEXT, LONG_TEXT[:100_000] + LONG_TEXT[:100_000:-1]) < 0.6
    )
    assert likeness(text, generate_text(2, 400)) < 0.2


def test_similarity_matches_reference():
    # The corrupted copies are synthetic test data.
    rng = random.Random(9)
    text = generate_text(9, 300)
    random_bits = EMBEDDING.coins().tolist()
    texts = [
        "",
        "a",
        "ab",
        "漢字 é\U0001f600",
        text,
        apply_random_edits(text, 5, rng),
        *(text[:end] for end in (85, 86, 700)),
    ]
    left_texts, right_texts = zip(*product(texts, texts), strict=True)
    actual = EMBEDDING.compare(
        *(EMBEDDING.fingerprints(pa.array(side)) for side in (left_texts, right_texts))
    )
    assert actual.to_pylist() == pytest.approx(
        [reference_similarity(*pair, random_bits) for pair in product(texts, texts)]
    )


def test_anchored_bands_collide_for_shifted_copies():
    originals, unrelated_texts = (
        [generate_text(seed + n, 900)[:2000] for n in range(40)] for seed in (400, 500)
    )
    prefixed = [
        unrelated[:60] + text
        for text, unrelated in zip(originals, unrelated_texts, strict=True)
    ]
    spliced = [
        text[:300] + unrelated[:150] + text[300:]
        for text, unrelated in zip(originals, unrelated_texts, strict=True)
    ]
    for copies in (prefixed, spliced):
        assert band_collision_rate(EditDistanceJoin(), originals, copies) == 1
        assert (
            band_collision_rate(EditDistanceJoin(anchored_bands=0), originals, copies)
            < 0.3
        )
    assert band_collision_rate(EditDistanceJoin(), originals, unrelated_texts) == 0


def test_band_keys_are_independent_of_batching():
    texts = [
        "",
        "a",
        generate_text(1, 40)[:32],
        "z" * 3000,
        LONG_TEXT,
        "漢字 é\U0001f600" * 20,
        generate_text(2, 300),
        "",
    ]
    batched = EditDistanceJoin().band_keys(pa.array(texts)).to_lists().to_pylist()
    assert batched == [
        EditDistanceJoin().band_keys(pa.array([text])).values.tolist() for text in texts
    ]
    assert [len(batched[i]) for i in (0, 3, 4)] == [48, 48, 80]


def test_non_exhaustive_join_groups_and_verifies_shifted_copies(spark, monkeypatch):
    monkeypatch.delattr("scorewright.llm.fingerprints.segment_candidates")
    originals = [generate_text(seed, 900)[:1800] for seed in range(600, 612)]
    header = generate_text(599, 100)
    copies = [header[: 191 + i] + text for i, text in enumerate(originals)]
    groups_df = EditDistanceJoin(exhaustive=False).groups(
        documents(spark, enumerate(originals + copies))
    )
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == [
        (doc_id, doc_id % 12 if doc_id < 22 else doc_id) for doc_id in range(24)
    ]


def test_segment_candidates_uses_equi_join(spark):
    texts_df = spark.range(20, 40).selectExpr(
        "id", "id AS group", "id AS size", "repeat('a', id) AS text"
    )
    plan = get_physical_plan(segment_candidates(texts_df, lambda sizes: sizes // 10))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab", max_size=9),
    st.text("ab", max_size=9),
    st.sampled_from(["", "ab" * 70]),
    st.integers(0, 9),
)
def test_bounded_edit_distance_matches_brute_force(left, right, shared, limit):
    left = left[:4] + shared + left[4:]
    right = right[:4] + shared + right[4:]
    assert check_within_edits([(left, right, limit)]) == [
        edit_distance(left, right) <= limit
    ]


def test_batched_verification_respects_per_pair_boundaries_and_limits():
    rng = random.Random(4)
    texts = [
        "",
        *("".join(rng.choices("aé😀", k=rng.randrange(12))) for _ in range(30)),
    ]
    cases = [(left, right, rng.randrange(8)) for left in texts for right in texts]
    assert check_within_edits(cases) == [
        edit_distance(left, right) <= limit for left, right, limit in cases
    ]
    edited = f"#{LONG_TEXT[:100_000]}#{LONG_TEXT[100_001:]}#"
    assert check_within_edits([(LONG_TEXT, edited, 3), (edited, LONG_TEXT, 2)]) == [
        True,
        False,
    ]


def test_fingerprint_handles_edge_cases_and_treats_null_as_empty(odd_docs, no_docs):
    fingerprints_df = odd_docs.select("doc_id", EMBEDDING.fingerprint().alias("own"))
    null_col = lit(None).cast("string")
    rows = collect_sorted_rows(
        fingerprints_df.select(
            "*", EMBEDDING.likeness("own", "own"), EMBEDDING.likeness("own", null_col)
        )
    )
    fingerprints = {row[0]: row[1] for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) and {row[2:] for row in rows} == {
        (1.0, None)
    }
    assert (
        fingerprints[1] == fingerprints[2]
        and fingerprints[9] == fingerprints[-(2**63)] != fingerprints[10]
    )
    assert no_docs.select(EMBEDDING.fingerprint()).collect() == []


def test_groups_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(2)
    originals = [
        generate_text(seed, rng.choice([15, 60, 300])) for seed in range(100, 140)
    ]
    copies = [apply_random_edits(text, rng.randint(1, 4), rng) for text in originals]
    half_reversed = [
        text[: len(text) // 2] + text[: len(text) // 2 : -1] for text in originals[:10]
    ]
    rows = [*enumerate(originals + copies + half_reversed, start=100), *EDGE_CASE_TEXTS]
    texts = get_min_text_per_id(rows)
    within_limit = check_within_edits(
        [
            (*pair, min(20, max(map(len, pair)) // 10))
            for pair in combinations(texts.values(), 2)
        ]
    )
    expected = find_connected_components(
        texts, list(compress(combinations(texts, 2), within_limit))
    )
    actual = dict(
        collect_sorted_rows(
            EditDistanceJoin(most_edits=20)
            .groups(documents(spark, rows))
            .select("doc_id", "component_id")
        )
    )
    assert actual.keys() == expected.keys() and all(
        expected[doc_id] == expected[actual[doc_id]] for doc_id in actual
    )
    assert (
        sum(actual[doc_id] != expected[doc_id] for doc_id in expected)
        <= 1
        < 40
        < sum(doc_id != expected[doc_id] for doc_id in expected)
    )


def test_links_copies_with_scattered_edits_or_header_up_to_edit_limit(spark):
    # The corrupted copies are synthetic test data.
    rng = random.Random(5)
    originals = [generate_text(seed, 400)[:1000] for seed in range(200, 224)]
    copies = [apply_random_edits(text, 100, rng) for text in originals[:10]]
    copies += [
        "#" * (10 * i) + text for i, text in enumerate(originals[10:20], start=1)
    ]
    copies += ["#" * 101 + text[101:] for text in originals[20:]]
    groups_df = (
        EditDistanceJoin()
        .groups(documents(spark, enumerate(originals + copies)))
        .select("doc_id", "component_id")
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, doc_id % 24 if doc_id < 44 else doc_id) for doc_id in range(48)
    ]


@pytest.mark.parametrize(
    "join",
    [EditDistanceJoin(), EditDistanceJoin(edit_share=0.3, tile_chars=300)],
    ids=["default", "tiled"],
)
def test_groups_match_brute_force(spark, join):
    # The corrupted copies are synthetic test data.
    rng = random.Random(6)
    alphabets = ["ab", "aé漢😀", "abcdefghijklmnop "]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=size))
        for size in [*range(3, 60), *[30] * 20]
    ]
    texts += [
        apply_random_edits(
            text, int(join.edit_share * len(text)) + rng.randrange(2), rng
        )
        for text in texts
    ]
    texts += ["", "z" * 45, "z" * 50, "z" * 56]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(texts), 2)
        if edit_distance(left, right) <= join.edit_share * max(len(left), len(right))
    ]
    groups_df = join.groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert dict(collect_sorted_rows(groups_df)) == find_connected_components(
        range(len(texts)), edges
    )


def test_large_edit_limits_are_exact():
    # The corrupted copies are synthetic test data.
    rng, cases = random.Random(7), [("", "a" * 40, 40), ("a" * 40, "", 40)]
    for _ in range(40):
        left = "".join(
            rng.choices(rng.choice(["ab", "abcdefgé😀"]), k=rng.randrange(150, 450))
        )
        right = (
            "#" * rng.choice([0, 70])
            + apply_random_edits(left, rng.randrange(120), rng)[
                : rng.choice([None, -70])
            ]
        )
        distance = edit_distance(left, right)
        cases += [(left, right, distance), (right, left, distance)]
    assert all(check_within_edits(cases))
    assert not any(
        check_within_edits(
            [(left, right, distance - 1) for left, right, distance in cases if distance]
        )
    )


def test_edit_limit_scales_with_text_length(spark):
    # The corrupted copies are synthetic test data.
    originals = [generate_text(seed, 3000)[:9000] for seed in range(300, 303)]
    scattered = apply_random_edits(originals[0], 900, random.Random(8))
    at_limit, over_limit = (
        originals[1][:4000] + "#" * 1000 + originals[1][4000:],
        "#" * 1001 + originals[2],
    )
    texts = [
        *originals,
        scattered,
        at_limit,
        over_limit,
        LONG_TEXT,
        generate_text(303, 2000) + LONG_TEXT,
    ]
    actual = collect_sorted_rows(
        EditDistanceJoin()
        .groups(documents(spark, enumerate(texts)))
        .select("doc_id", "component_id")
    )
    assert actual == list(enumerate([0, 1, 2, 0, 1, 5, 6, 6]))


@pytest.mark.parametrize(
    "join",
    [EditDistanceJoin(), EditDistanceJoin(band_width=200, anchored_bands=0)],
    ids=["banded", "unbanded"],
)
def test_groups_loose_near_duplicate_cluster_without_comparing_all_pairs(
    spark, monkeypatch, join
):
    # The corrupted copies are synthetic test data. The first shares most of the original, but matches no other copy.
    rng = random.Random(10)
    original = generate_text(700, 300)[:600]
    pair_counts = []
    verify = SimilarityLinker._verified
    texts = [
        "%" * 61 + original[61:],
        *(apply_random_edits(original, rng.randint(8, 25), rng) for _ in range(200)),
    ]

    def verify_spy(linker, pairs_df):
        pair_counts.append(pairs_df.count())
        return verify(linker, pairs_df)

    monkeypatch.setattr(SimilarityLinker, "_verified", verify_spy)
    groups_df = join.groups(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, min(doc_id, 1)) for doc_id in range(len(texts))
    ]
    assert sum(pair_counts) < 8 * len(texts)


@pytest.mark.parametrize("width", [1, 5, 8])
def test_segments_are_disjoint_and_avoid_frequent_substrings(width):
    rng = np.random.default_rng(11)
    sizes = np.array([width, 255, 256, 257, 700, 1000])
    costs = RaggedArray(rng.choice([0, 1, 16_000], sizes.sum()).astype(np.int16), sizes)
    for min_segments in (sizes // width, sizes // (2 * width) + 1):
        rows, offsets = _select_cheapest_segments(costs, width, min_segments)
        for row, size in enumerate(sizes):
            row_offsets = offsets[rows == row]
            assert (
                len(row_offsets) >= min_segments[row]
                and (np.diff([*row_offsets, size]) >= width).all()
            )
    assert costs.rows()[-1][row_offsets].max() <= 1


@pytest.mark.parametrize(
    ("size", "share"),
    [(12, 0.1), (45, 0.6), (150, 0.3), (500, 0.1), (500, 0.004), (6000, 0.1)],
)
def test_search_tile_finds_all_cross_group_matches_and_skips_same_group_pairs(
    size, share
):
    # The corrupted copies are synthetic test data.
    rng, limit, texts = random.Random(size), int(share * size), set()
    for alphabet in ("ab", "aé漢😀\0", "abcdefghijklmnop "):
        text = "".join(rng.choices(alphabet, k=size))
        texts |= {
            text,
            text[limit:],
            text[:-limit],
            "#" * limit + text,
            text[limit // 2 :] + "#" * (limit // 2),
        }
        texts |= {
            "".join(
                "#" if n % 8 == 7 and n < 8 * limit else char
                for n, char in enumerate(text)
            )
        }
        texts |= {
            apply_random_edits(text, rng.randint(1, limit), rng) for _ in range(6)
        }
    texts = rng.sample(sorted(texts), len(texts))
    ids = np.arange(len(texts))
    sizes = [len(text) for text in texts]
    groups = np.maximum(ids, 10)
    batch = pa.record_batch(
        {"indexed": ids < 25, "id": ids, "group": groups, "size": sizes, "text": texts}
    )
    result_batches = _search_tile(
        lambda longer_sizes: (share * longer_sizes).astype(np.int64),
        iter([batch[:7], batch[7:]]),
    )
    candidates = [
        (row["left"], row["right"])
        for result_batch in result_batches
        for row in result_batch.to_pylist()
    ]
    ordered_pairs = [
        (left, right)
        for left, right in product(ids, ids[:25])
        if (sizes[left], left) < (sizes[right], right)
    ]
    cross_group_pairs = [
        (left, right) for left, right in ordered_pairs if groups[left] != groups[right]
    ]
    within_limit = check_within_edits(
        [
            (texts[left], texts[right], int(share * sizes[right]))
            for left, right in cross_group_pairs
        ]
    )
    assert (
        any(within_limit)
        and set(compress(cross_group_pairs, within_limit))
        <= set(candidates)
        <= set(cross_group_pairs)
        and len(set(candidates)) == len(candidates)
    )


def test_empty_input_returns_no_groups(no_docs):
    assert EditDistanceJoin().groups(no_docs).collect() == []
