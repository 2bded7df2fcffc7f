"""Reconstruct conversations from email and forum threads by matching quoted passages to their source messages.

A line's quote level is the number of leading ``>`` markers. Sentences at every level are normalised and
hashed, so a quote still matches after being trimmed, rewrapped or changed in case.
"""

from __future__ import annotations

import re
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from scorewright.llm.arrays import map_text_batches
from scorewright.llm.components import connected_components
from scorewright.operators.joins import lookup_join
from scorewright.operators.ranking import with_rank
from scorewright.runtime import stash

MESSAGES_PER_PART = 64

_QUOTE_PREFIX_PATTERN = re.compile(r"(?: {0,3}>+(?![>=\d]))*")
_REPL_PROMPT = ">>> "
# The attribution line (date, author, verb) that email clients add above a quote, in English, French, Spanish and German.
_ATTRIBUTION_PATTERN = re.compile(
    r"(.+) (?:wrote|writes|a écrit|escribió)\s?:|(.*?)\bschrieb\b(.*):"
)
# Non-name tokens allowed in an attribution: stop words, titles, day and month prefixes, numbers and email addresses.
_DATE_WORD_PATTERN = re.compile(
    r"(?i:on|at|in|article|message|via|[ap]\.?m|um|le|à|el|a|las?|del?|van|von|der|dr|mrs?|ms|prof|jr"
    r"|(?:lun|mar|mer|mié|jeu|jue|ven|vie|sam|sáb|dim|dom)\w*"
    r"|(?:jan|ene|f[eé]v|feb|a[bpv]r|ma[iy]|jui|ju[ln]|aug|aoû|ago|sep|o[ck]t|nov|d[eéi][cz])\w*)\.?|\S*[\d@]\S*"
)
_NAME_PATTERN = re.compile(r"(?:\w\.)*[\w'’-]*")
_SENTENCE_PATTERN = re.compile(r"\w[^.!?。！？]*")
_WORD_PATTERN = re.compile(r"\w+")
# Shorter quoted sentences are too generic to identify a source, so they are used only if the quote has no longer one.
_MIN_WORDS = 3
_QUOTED_PASSAGE_TYPE = pa.struct(
    [("level", pa.int32()), ("passage", pa.int64()), ("words", pa.int32())]
)
_PARSED_MESSAGE_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("quote_depth", pa.int32()),
        ("own", pa.list_(pa.int64())),
        ("quoted", pa.list_(_QUOTED_PASSAGE_TYPE)),
    ]
)


def link_replies(messages_df: DataFrame) -> DataFrame:
    """Strip quotes from ``(conv_id, turn, role, text)`` rows and assign each message a parent and a thread.

    A passage's source is the first message in the conversation that contains it unquoted. A message's parent is the
    earlier message matched at its lowest quote level, with ties broken by most quoted words and then by recency. If
    no quote matches, the parent is the previous message. ``linked_by`` is ``quote`` or ``order`` accordingly. The
    first reply to a message takes the next ``place`` in its thread; each later reply starts a new thread.

    Messages are numbered by conversation, turn and role (nulls first), then by text hash; ``reply_to`` and
    ``thread_id`` refer to these numbers. Rows are deduplicated, null text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output. Text is
    shuffled only in the final join.
    """
    message_key = struct(
        "conv_id", "turn", "role", xxhash64("text").alias("text_hash")
    ).alias("identity")
    parsed_col = map_text_batches(
        _parse_messages, from_arrow_type(_PARSED_MESSAGE_TYPE).simpleString(), "text"
    ).alias("parsed")
    parsed_df = stash(
        messages_df.select(message_key, parsed_col).select("identity", "parsed.*")
    )
    numbered_df = stash(
        with_rank(parsed_df.select("identity").distinct(), ["identity"], rank="message")
    )
    links_df = stash(
        _build_reply_links(
            numbered_df, _find_quote_sources(parsed_df.join(numbered_df, "identity"))
        )
    )
    texts_df = parsed_df.select("identity", "text", "quote_depth").dropDuplicates(
        ["identity"]
    )
    joined_df = links_df.join(_assign_threads(links_df), "message").join(
        texts_df, "identity"
    )
    return joined_df.select("identity.*", *joined_df.drop("identity").columns).drop(
        "text_hash"
    )


def build_conversations(
    linked_df: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Collect the threads from :func:`link_replies` into ``messages`` arrays in reply order.

    Every message appears in exactly one array. Threads are split into numbered parts of up to ``part_messages``, so
    no row or task has to hold a whole conversation. The first part records the parent turn, if any, in
    ``branches_from``.
    """
    message_struct = struct(
        "place",
        "turn",
        "role",
        col("text").alias("content"),
        "reply_to_turn",
        "linked_by",
    )
    grouped = linked_df.groupBy(
        "conv_id", "thread_id", floor((col("place") - 1) / part_messages).alias("part")
    )
    return grouped.agg(
        F.max(when(col("place") == 1, col("reply_to_turn"))).alias("branches_from"),
        count("*").alias("n_messages"),
        sort_array(collect_list(message_struct)).alias("messages"),
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and its text without the quote prefix.

    A line that introduces a deeper level is dropped if it matches :func:`is_attribution`. Ambiguous lines are treated
    as unquoted: ``>`` is not a quote marker in a comparison (``>= 5``, ``>50%``), indented code, or an unquoted fenced
    code block. A line starting with ``>>> `` is a REPL prompt, unless it is unindented and other lines are quoted.
    """
    lines = []
    in_code_block = False
    last_nonblank_idx = None
    raw_lines = text.split("\n")
    prompt_is_quote = _REPL_PROMPT in text and any(
        _QUOTE_PREFIX_PATTERN.match(line)[0]
        for line in raw_lines
        if not _has_prompt(line)
    )
    for line in raw_lines:
        is_code = (
            in_code_block
            or _has_prompt(line)
            and not (prompt_is_quote and line.startswith(_REPL_PROMPT))
        )
        prefix = "" if is_code else _QUOTE_PREFIX_PATTERN.match(line)[0]
        level = prefix.count(">")
        body = line[len(prefix) :]
        in_code_block ^= (
            not level and body.lstrip().startswith("```") and body.count("```") == 1
        )
        if body.strip():
            starts_quote = (
                last_nonblank_idx is not None and lines[last_nonblank_idx][0] < level
            )
            if starts_quote and is_attribution(lines[last_nonblank_idx][1]):
                del lines[last_nonblank_idx:]
            last_nonblank_idx = len(lines)
        lines.append((level, body))
    return lines


def is_attribution(line: str) -> bool:
    """Whether a line of any length says who wrote and when, like "On Monday, Kim wrote:", and nothing else.

    Every word beside the verb must be part of a date, an address or a name. Only a user name that stands alone as the
    author may be in lower case.
    """
    if not (
        line.rstrip().endswith(":")
        and (match := _ATTRIBUTION_PATTERN.fullmatch(line.strip()))
    ):
        return False
    tokens = " ".join(filter(None, match.groups())).split()
    words = [word.strip('"(),<>') for word in tokens]
    if (
        len(words) < 2
        or tokens[-2].endswith(",")
        or _DATE_WORD_PATTERN.fullmatch(words[-2])
    ):
        words = words[:-1]
    return all(
        _DATE_WORD_PATTERN.fullmatch(word)
        or _NAME_PATTERN.fullmatch(word)
        and not word[:1].islower()
        for word in words
    )


def _has_prompt(line: str) -> bool:
    return line.lstrip().startswith(_REPL_PROMPT)


def _parse_messages(texts: pa.Array) -> pa.Array:
    return pa.array(map(_parse_message, texts.to_pylist()), _PARSED_MESSAGE_TYPE)


def _parse_message(text: str) -> dict[str, Any]:
    lines = parse_quote_levels(text)
    unquoted_hashes = set()
    quoted_passages = set()
    for level, group in groupby(lines, itemgetter(0)):
        word_counts = _hash_passages([body for _, body in group])
        if level:
            min_words = min(_MIN_WORDS, max(word_counts.values(), default=0))
            quoted_passages.update(
                (level, passage_hash, n_words)
                for passage_hash, n_words in word_counts.items()
                if n_words >= min_words
            )
        else:
            unquoted_hashes.update(word_counts)
    quote_depth = max(level for level, _ in lines)
    unquoted_text = (
        "\n".join(body for level, body in lines if not level).strip("\r\n")
        if quote_depth
        else text
    )
    return {
        "text": unquoted_text,
        "quote_depth": quote_depth,
        "own": sorted(unquoted_hashes),
        "quoted": sorted(quoted_passages),
    }


def _hash_passages(lines: list[str]) -> dict[int, int]:
    """Map sentence hashes to word counts, splitting sentences both with and without line breaks as boundaries."""
    lines = [line.strip() for line in lines]
    sentences = {
        sentence
        for text in (" ".join(lines), *lines)
        for sentence in _SENTENCE_PATTERN.findall(text)
    }
    tokenized = (_WORD_PATTERN.findall(sentence.casefold()) for sentence in sentences)
    return {
        xxhash.xxh3_64_intdigest(" ".join(words).encode()) >> 1: len(words)
        for words in tokenized
    }


def _find_quote_sources(parsed_df: DataFrame) -> DataFrame:
    """Return the best-matching ``source`` for each message that quotes an earlier message."""
    join_key = struct("conv_id", "passage").alias("key")
    passages_df = parsed_df.select(
        "message", "identity.conv_id", explode("own").alias("passage")
    )
    sources_df = stash(
        passages_df.groupBy("conv_id", "passage")
        .agg(F.min("message").alias("source"))
        .select(join_key, "source")
    )
    quotes_df = stash(parsed_df.select("message", "identity.conv_id", inline("quoted")))
    matched_df = lookup_join(
        quotes_df.select("message", join_key, "level", "words"),
        sources_df,
        ["key"],
        "message",
        "inner",
    )
    candidates_df = (
        matched_df.where("source < message")
        .groupBy("message", "source", "level")
        .agg(F.sum("words").alias("words"))
    )
    best_source = F.max(struct(-col("level"), "words", "source"))["source"]
    return candidates_df.groupBy("message").agg(best_source.alias("source"))


def _build_reply_links(numbered_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Link each message to its parent. Spark splits the skewed join partition when a message has very many replies."""
    candidates_df = numbered_df.join(sources_df, "message", "left").withColumn(
        "guess", coalesce("source", col("message") - 1)
    )
    parents_df = numbered_df.selectExpr(
        "message AS reply_to", "identity.conv_id", "identity.turn AS reply_to_turn"
    )
    linked_df = candidates_df.join(
        parents_df, expr("guess = reply_to AND identity.conv_id <=> conv_id"), "left"
    )
    link_type = when(col("source").isNotNull(), "quote").when(
        col("reply_to").isNotNull(), "order"
    )
    return linked_df.select(
        "identity", "message", "reply_to", "reply_to_turn", link_type.alias("linked_by")
    )


def _assign_threads(links_df: DataFrame) -> DataFrame:
    """Assign each message a ``thread_id`` and ``place``. A thread is a chain of first replies, identified by its root."""
    first_replies_df = (
        links_df.where("reply_to IS NOT NULL").groupBy("reply_to").agg(F.min("message"))
    )
    roots_df = connected_components(stash(first_replies_df.toDF("left", "right"))).toDF(
        "message", "head"
    )
    threads_df = links_df.join(roots_df, "message", "left").select(
        "message", coalesce("head", "message").alias("thread_id")
    )
    return with_rank(threads_df, ["message"], ["thread_id"], "place")
