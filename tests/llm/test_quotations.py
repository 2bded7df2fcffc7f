"""Tests for quote-based reply linking, using hand-written cases and a reference linker. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import pytest

from scorewright.llm import queries
from scorewright.llm.quotations import (
    build_conversations,
    link_replies,
    parse_quote_levels,
)
from scorewright.runtime import create_small_df
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.support import assert_rows, read_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    "Which port does it use? And where are the logs kept?",
    "Ann wrote:\n> Which port does it use?\n\nIt listens on port eighty.",
    "Unrelated, but the lunch room is closed.",
    "> > which PORT does\n> > it use\n> It listens on port eighty.\nThat one is taken here.",
    "They are under the home folder.\n\nOn Monday, Ann wrote:\n\n> And where are\n> the logs kept?",
    "> Nobody ever said this sentence.\n>> That one is taken here.\nThen pick another.",
    "> Thanks to all of you.\nA quote from the future.",
    "Thanks to all of you.",
]
# Each row is (turn, text with quotes stripped, quote_depth, reply_to_turn, linked_by).
EXPECTED_LINKS = [
    (0, THREAD[0], 0, None, None),
    (1, "It listens on port eighty.", 1, 0, "quote"),
    (2, THREAD[2], 0, 1, "order"),
    (3, "That one is taken here.", 2, 1, "quote"),
    (4, "They are under the home folder.", 1, 0, "quote"),
    (5, "Then pick another.", 2, 3, "quote"),
    (6, "A quote from the future.", 1, 5, "order"),
    (7, THREAD[7], 0, 6, "order"),
]


def test_parses_quote_levels_attributions_and_code_blocks():
    text = "Kim wrote:\n> Lee wrote:\n> > deep\n >shallow\na > b\n```\n>>> 1\n```\nKim wrote:\nno quote"
    unquoted = ["a > b", "```", ">>> 1", "```", "Kim wrote:", "no quote"]
    assert parse_quote_levels(text) == [
        (2, " deep"),
        (1, "shallow"),
        *((0, line) for line in unquoted),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "I disagree with what the vendor wrote in the manual:",
        "On second thought, I agree with what Kim wrote:",
        "I never wrote:",
        "Wrong. Kim wrote:",
        "Das ist nicht, was Kim schrieb:",
        ">= 5 items ship free",
        ">>= binds the result",
        ">50% of them",
        "  >>> 1+1",
        "    > output.txt",
        "\t> output.txt",
    ],
)
def test_preserves_author_line_above_quote(line):
    assert parse_quote_levels(f"Rule:\n{line}\n> quoted") == [
        (0, "Rule:"),
        (0, line),
        (1, " quoted"),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "kim wrote:\r",
        'On Mon, Jan. 5, 2015 at 3:04 p.m., "Dr. Kim J. O\'Lee" <kim@example.org> wrote:',
        f"On Monday, {'Kim van Lee, ' * 500}kim wrote:",
        "Le lun. 5 janv. 2015 à 15:04, Kim a écrit\N{NO-BREAK SPACE}:",
        "El 5 de enero de 2015, Kim escribió:",
        "Am 05.01.2015 um 15:04 schrieb Kim Lee <kim@example.org>:",
    ],
    ids=range(6),
)
def test_strips_attribution_line_of_any_length(line):
    assert parse_quote_levels(f"Hello\n{line}\n\n> >= 5") == [
        (0, "Hello"),
        (1, " >= 5"),
    ]


def test_triple_marker_is_repl_prompt_unless_message_has_quotes():
    assert [level for level, _ in parse_quote_levels(">>> 1+1\n2")] == [0, 0]
    assert [level for level, _ in parse_quote_levels(">>> old\n> newer\nnew")] == [
        3,
        1,
        0,
    ]


def generate_random_thread(rng: random.Random) -> tuple[list[str], list[tuple]]:
    """Generate messages with nested quotes, and the expected links computed from their source sentences."""
    sentence_pool = [
        " ".join(f"w{sentence_idx}x{word_idx}" for word_idx in range(rng.randint(3, 9)))
        for sentence_idx in range(25)
    ]
    texts, expected, contents, first_turn_by_sentence, position_by_tail_turn = (
        [],
        [],
        [],
        {},
        {},
    )
    for turn in range(14):
        candidate_lines = [
            line
            for lines in rng.sample(contents, min(turn, rng.randrange(3)))
            for line in lines
        ]
        quoted = {
            (level + 1, sentence)
            for level, sentence in candidate_lines
            if rng.random() < 0.6
        }
        quoted = sorted(
            quoted
            | {(1, sentence) for sentence in rng.sample(sentence_pool, bool(quoted))},
            reverse=True,
        )
        body_sentences = rng.sample(sentence_pool, 2)
        lines = [
            f"{'> ' * level}{part}"
            for level, sentence in quoted
            for part in textwrap.wrap(f"{sentence.upper()}.", 30)
        ]
        body = "This is not what Kim wrote:\n>= 2. " + ". ".join(body_sentences)
        texts.append(
            "\n".join(["On Monday, Kim wrote:", *lines, body]) if quoted else body
        )

        matched_word_counts = Counter()
        for level, sentence in (
            line for line in quoted if line[1] in first_turn_by_sentence
        ):
            matched_word_counts[level, first_turn_by_sentence[sentence]] += len(
                sentence.split()
            )
        *_, parent_turn = max(
            (
                (-level, n_words, source_turn)
                for (level, source_turn), n_words in matched_word_counts.items()
            ),
            default=[turn - 1],
        )
        position_by_tail_turn[turn] = position = (
            position_by_tail_turn.pop(parent_turn, 0) + 1
        )
        depth = max((level for level, _ in quoted), default=0)
        expected.append((turn, body, depth, parent_turn if turn else None, position))
        contents.append([*quoted, *((0, sentence) for sentence in body_sentences)])
        first_turn_by_sentence = (
            dict.fromkeys(body_sentences, turn) | first_turn_by_sentence
        )
    return texts, expected


def test_random_nested_threads_match_reference_linker(spark):
    threads = dict(
        enumerate(generate_random_thread(random.Random(seed)) for seed in range(20))
    )
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in threads
        for turn, text in enumerate(threads[conv_id][0])
    ]
    linked_df = link_replies(create_small_df(spark, rows, SCHEMA))
    actual_df = linked_df.select(
        "conv_id", "turn", "text", "quote_depth", "reply_to_turn", "place"
    )
    assert_rows(
        actual_df,
        [(conv_id, *row) for conv_id in threads for row in threads[conv_id][1]],
    )


def test_links_replies_per_conversation_and_groups_them_into_threads(
    spark, as_on_a_cluster
):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(THREAD)
    ]
    linked_df = link_replies(
        with_clashing_columns(create_small_df(spark, rows[::-1] + rows[:3], SCHEMA))
    )
    columns = ["conv_id", "turn", "text", "quote_depth", "reply_to_turn", "linked_by"]
    assert_rows(
        linked_df.select(columns),
        [(conv_id, *row) for conv_id in (1, 2) for row in EXPECTED_LINKS],
    )

    parts_df = build_conversations(linked_df, part_messages=3).where("conv_id = 1")
    expected = [
        (1, 0, None, [0, 1, 2]),
        (4, 0, 1, [3, 5, 6]),
        (4, 1, None, [7]),
        (5, 0, 0, [4]),
    ]
    assert_rows(
        parts_df.select("thread_id", "part", "branches_from", "messages.turn"), expected
    )


def test_preserves_messages_with_nulls_ties_and_long_texts(spark):
    rows = [
        (None, None, None, None),
        (None, 0, "user", LONG_TEXT),
        (None, 1, "user", ""),
        (None, 1, "assistant", ">"),
        (None, 2, None, f"> {max(LONG_TEXT.splitlines()[-20:], key=len)}\nThe end?"),
    ]
    parts_df = build_conversations(link_replies(create_small_df(spark, rows, SCHEMA)))
    first_thread = (
        None,
        None,
        [None, "user", "assistant", "user"],
        ["", LONG_TEXT, "", ""],
    )
    actual_df = parts_df.select(
        "conv_id", "branches_from", "messages.role", "messages.content"
    )
    assert_rows(actual_df, [first_thread, (None, 0, [None], ["The end?"])])


def test_conversations_without_quotes_are_unchanged(spark, small_dir):
    turns = sorted(tuple(row.values()) for row in read_rows(small_dir, "conversations"))
    threads = queries.reply_threads(spark, small_dir).orderBy("conv_id").collect()
    assert [
        (row.conv_id, message.turn, message.role, message.content)
        for row in threads
        for message in row.messages
    ] == turns
    assert len(threads) == len({conv_id for conv_id, *_ in turns})


def test_empty_input_returns_no_threads(spark):
    assert (
        build_conversations(link_replies(create_small_df(spark, [], SCHEMA))).collect()
        == []
    )
