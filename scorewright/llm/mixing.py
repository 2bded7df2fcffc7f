"""Sample a corpus to match target token shares across several dimensions at once, using only Spark SQL.

The corpus is aggregated to token counts per cell, where a cell is one combination of, say, source, language and topic.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales each cell's sampling rate to the targets of
each dimension in turn until the rates converge. Each document is then sampled at the rate of its cell.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from scorewright.operators.joins import lookup_join
from scorewright.runtime import stash

_log = logging.getLogger(__name__)

_HASH_BUCKETS = 1 << 53
_CONTENT_WORD_BYTES = 6


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each value's token count raised to ``exponent``: 1 keeps the mix, 0 is uniform."""

    exponent: float


@dataclass(frozen=True)
class Mixture:
    """Samples a ``token_share`` fraction of the total ``n_tokens`` to match the per-column ``targets``.

    A target is either a :class:`TemperedTarget` or a mapping from value to weight. Weights are normalised over the
    values present, and values without a weight get no tokens. Null is treated as an ordinary value. Sampling is without
    replacement, so rates are capped at 1: a value with too few tokens misses its target, as :meth:`marginals` shows.
    Raking stops once an iteration changes at most ``tolerance`` of the token budget, or after ``sweeps`` iterations.
    """

    targets: Mapping[str, TemperedTarget | Mapping[Any, float]]
    token_share: float = 0.5
    tolerance: float = 1e-3
    sweeps: int = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.targets or not 0 < self.token_share <= 1:
            raise ValueError(
                "a mixture needs a target, and a token share above 0 and up to 1"
            )

    def rates(self, docs: DataFrame) -> DataFrame:
        """Return the ``tokens``, sampling ``rate`` and per-column token ``goal`` of each ``cell`` that has tokens."""
        cell_tokens = docs.groupBy(self._cell().alias("cell")).agg(
            F.sum(_non_negative_token_count()).cast("double").alias("tokens")
        )
        cells = stash(cell_tokens.where("tokens > 0"))
        budget = self.token_share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
        cells = stash(
            self._with_goals(cells, budget).withColumn(
                "rate", lit(float(self.token_share))
            )
        )
        for _ in range(self.sweeps):
            cells = stash(
                reduce(
                    _rake_rates, self.targets, cells.withColumn("before", col("rate"))
                )
            )
            token_delta = cells.agg(
                F.sum(F.abs(col("rate") - col("before")) * col("tokens"))
            ).first()[0]
            if (token_delta or 0.0) <= self.tolerance * budget:
                break
        else:
            _log.warning(
                "the sampling rates have not settled after %d sweeps", self.sweeps
            )
        return cells.select("cell", "tokens", "rate", "goal")

    def sample(self, docs: DataFrame, rates: DataFrame | None = None) -> DataFrame:
        """Return the sampled rows with their inclusion ``probability``, replacing any existing column of that name.

        The random value is a hash of ``doc_id`` and the seed, so reruns are deterministic and rows with the same id,
        or a null id, get the same value. Rows whose ``n_tokens`` is null or not positive are never sampled. Other
        columns are preserved, and empty input yields empty output.
        """
        rates = (self.rates(docs) if rates is None else rates).select("cell", "rate")
        docs = docs.drop("probability")
        random_value = (
            pmod(xxhash64(lit(self.seed), "doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
        )
        eligible = docs.where(_non_negative_token_count() > 0).select(
            struct("*").alias("row"), self._cell(), random_value
        )
        with_rates = lookup_join(
            eligible.toDF("row", "cell", "draw"), rates, ["cell"], "draw", "inner"
        )
        return with_rates.where("draw < rate").select(
            "row.*", col("rate").alias("probability")
        )

    def marginals(self, rates: DataFrame) -> DataFrame:
        """Return the available, target and expected token counts for each value of each target column."""
        column_marginals = (
            rates.groupBy(
                lit(name).alias("column"),
                col("cell")[name].cast("string").alias("value"),
            ).agg(
                F.sum("tokens").alias("available"),
                F.max(col("goal")[name]).alias("target"),
                F.sum(col("tokens") * col("rate")).alias("expected"),
            )
            for name in self.targets
        )
        return reduce(DataFrame.union, column_marginals)

    def _cell(self) -> Column:
        """Build the cell's join key as a struct, which makes the join null-safe."""
        return struct(*self.targets)

    def _with_goals(self, cells: DataFrame, budget: float) -> DataFrame:
        joined, goals = cells, []
        for index, (name, target) in enumerate(self.targets.items()):
            value_tokens = cells.groupBy(_cell_value(name)).agg(
                F.sum("tokens").alias("tokens")
            )
            weights = value_tokens.select(
                "value", _target_weight(target).alias(weight_col := f"weight_{index}")
            )
            total_weight = weights.agg(F.sum(weight_col)).first()[0]
            joined = (
                joined.select("*", _cell_value(name))
                .join(weights, "value")
                .drop("value")
            )
            goals.append(
                (
                    col(weight_col) * (budget / total_weight if total_weight else 0.0)
                ).alias(name)
            )
        return joined.select("cell", "tokens", struct(*goals).alias("goal"))


def with_tokens_and_topic(docs: DataFrame, topics: int) -> DataFrame:
    """Add ``n_tokens``, the word count of ``text``, and a ``topic`` from 0 to ``topics - 1``, for corpora lacking them.

    The topic is derived from the MinHash of a text's longer words, so texts with more vocabulary in common are more
    likely to share a topic. A text with no such word gets a null topic. Existing columns of these names are replaced.
    """

    def compute_features(words: Column) -> Column:
        hashes = transform(
            words,
            lambda word: when(
                octet_length(word) >= _CONTENT_WORD_BYTES, xxhash64(word)
            ),
        )
        topic = pmod(array_min(hashes), lit(topics)).cast("int")
        return struct(
            size(words).cast("bigint").alias("n_tokens"), topic.alias("topic")
        )

    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    # Use a generator expression so the text is tokenised once, however often the two columns are used downstream.
    return docs.drop("n_tokens", "topic").select(
        "*", inline(transform(array(words), compute_features))
    )


def _non_negative_token_count() -> Column:
    return greatest("n_tokens", lit(0))


def _cell_value(name: str) -> Column:
    return struct(col("cell")[name].alias("value")).alias("value")


def _target_weight(target: TemperedTarget | Mapping[Any, float]) -> Column:
    if isinstance(target, TemperedTarget):
        return F.pow("tokens", float(target.exponent))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("target weights cannot be negative")
    map_args = [
        lit(arg)
        for value, weight in target.items()
        if value is not None
        for arg in (value, float(weight))
    ]
    mapped_weight = (
        try_element_at(create_map(*map_args), col("value.value"))
        if map_args
        else lit(None)
    )
    return when(col("value.value").isNull(), float(target.get(None, 0))).otherwise(
        coalesce(mapped_weight, lit(0.0))
    )


def _rake_rates(cells: DataFrame, name: str) -> DataFrame:
    """Scale the rates so that each value of column ``name`` meets its token goal, capping rates at 1."""
    expected_tokens = cells.groupBy(_cell_value(name)).agg(
        F.sum(col("tokens") * col("rate")).alias("reached")
    )
    scaled_rate = coalesce(
        try_divide(col("rate") * col("goal")[name], "reached"), lit(0.0)
    )
    joined = cells.select("*", _cell_value(name)).join(expected_tokens, "value")
    return joined.withColumn("rate", least(scaled_rate, lit(1.0))).select(cells.columns)
