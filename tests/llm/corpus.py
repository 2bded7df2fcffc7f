"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewright.plain_sql import load_statement
from scorewright.runtime import create_small_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    id key size value count row cell rate draw score label topic n_tokens probability digest ids length offset
    sequence_id component_id payload original vector indexed message parsed place document _salt word rare gain
    rank terms bytes block words windows""".split()

_SYLLABLES = [
    onset + rime for onset in "bdfgklmnprstvz" for rime in ("a", "e", "io", "un", "är")
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with a skewed word frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


LONG_TEXT = generate_text(0, 40_000)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "one"),
    (6, "naïve 漢字 \U0001f600\x00 no\N{NO-BREAK SPACE}break <|endoftext|> it's"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " and a new end"),
    (9, generate_text(1, 80)),
    (9, generate_text(1, 80)),
    (10, generate_text(2, 80)),
    (10, generate_text(3, 80)),
    (None, generate_text(4, 30)),
    (-(2**63), generate_text(1, 80)),
    (2**63 - 1, generate_text(5, 700)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns, then repartition."""
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS}
    ).repartition(3)


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with nulls in its metadata and extra columns with clashing names."""
    rows = [
        (
            doc_id,
            text,
            [None, "en", "de"][len(text or "") % 3],
            [None, "web"][len(text or "") % 2],
            None,
        )
        for doc_id, text in texts
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_clashing_columns(create_small_df(spark, rows, schema))


def get_min_text_per_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> dict[int, str]:
    """Return the lexicographically smallest text for each non-null id, treating null text as empty."""
    return dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using naive set unions."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_query(name: str, table_names: str, input_dir: str) -> list[tuple]:
    """Run the named SQL statement in DuckDB over the space-separated ``table_names`` and return its rows."""
    connection = duckdb.connect()
    for table in table_names.split():
        connection.sql(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    return connection.sql(load_statement(name)).fetchall()
