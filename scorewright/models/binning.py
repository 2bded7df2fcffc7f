"""Supervised binning with weight of evidence (WOE) and information value (IV).

With ``p`` and ``q`` a bin's shares of all positives and of all negatives, ``woe = ln(p / q)`` and
``iv = (p - q) * woe``. Spark aggregates every predictor to at most 100 rows of exact class counts,
for all predictors at once; only those rows are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorewright.functions.points import first_match
from scorewright.operators.joins import lookup_join
from scorewright.operators.metrics import count_labels
from scorewright.operators.ranking import with_running_totals
from scorewright.operators.splits import ClassSizes
from scorewright.runtime import run_together, create_small_df, stash

POOLED_BIN, NO_BIN = 0, -1
CATEGORY_SCHEMA = "predictor string, category string, size bigint"

_BIN_SCHEMA = """
    predictor string, bin_no int, positives bigint, negatives bigint, woe double, iv double,
    lower_bound double, upper_bound double, category string"""


@dataclass(frozen=True)
class Bin:
    """A numeric interval ``(lower_bound, upper_bound]``, one frequent ``category``, or the pooled rare categories."""

    predictor: str
    bin_no: int
    positives: int
    negatives: int
    woe: float
    iv: float
    lower_bound: float | None = None
    upper_bound: float | None = None
    category: str | None = None


@dataclass(frozen=True)
class Binning:
    """The fitted bins of every predictor. The bin lists are empty unless both classes are present.

    ``categories`` holds every category seen during fitting. Its cardinality is unbounded, so it stays a DataFrame.
    """

    numeric: dict[str, list[Bin]]
    categorical: dict[str, list[Bin]]
    categories: DataFrame
    sizes: ClassSizes

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        min_share: float = 0.05,
        min_gain: float = 0.05,
    ) -> Binning:
        """Fit bins for non-null predictors against a binary (0 or 1) ``target``.

        A numeric range is split recursively at the percentile with the highest IV, as long as both sides keep
        ``min_share`` of the rows and the relative IV gain exceeds ``min_gain``. Categories with
        less than ``min_share`` of the rows are pooled. ``df`` is scanned once.
        """
        counts_df = stash(_count_classes_by_value(df, target, numeric, categorical))
        first_predictor_df = counts_df.where(
            col("predictor") == [*numeric, *categorical][0]
        )
        sizes = ClassSizes(
            *first_predictor_df.agg(
                *(zeroifnull(F.sum(field)) for field in ClassSizes._fields)
            ).first()
        )
        binner = _Binner(
            sizes,
            max(1, math.ceil(Fraction(str(min_share)) * sizes.total)),
            1 + min_gain,
        )
        numeric_bins, (category_bins, categories_df) = run_together(
            df.sparkSession,
            [
                lambda: binner.bin_numbers(counts_df, numeric),
                lambda: binner.bin_categories(counts_df, categorical),
            ],
        )
        return cls(numeric_bins, category_bins, categories_df, sizes)

    @property
    def bins(self) -> dict[str, list[Bin]]:
        """All bins, keyed by predictor."""
        return self.numeric | self.categorical

    def information_value(self, predictor: str) -> float:
        """Return the total IV of a predictor's bins."""
        return sum(bin_.iv for bin_ in self.bins[predictor])

    def report(self) -> DataFrame:
        """Return one row per bin."""
        bin_rows = [astuple(bin_) for bins in self.bins.values() for bin_ in bins]
        return create_small_df(
            self.categories.sparkSession, bin_rows, _BIN_SCHEMA
        ).select(
            "predictor",
            "bin_no",
            "lower_bound",
            "upper_bound",
            "category",
            "positives",
            "negatives",
            "woe",
            "iv",
        )

    def numeric_bins(self) -> DataFrame:
        """Return one row per bin of each numeric predictor."""
        return (
            self.report().where(col("predictor").isin(*self.numeric)).drop("category")
        )

    def category_bins(self) -> DataFrame:
        """Return one row per category seen during fitting, with its own ``size`` and the statistics of its bin."""
        bin_cases = (
            (
                (col("predictor") == bin_.predictor)
                & (col("category") == bin_.category),
                bin_.bin_no,
            )
            for bins in self.categorical.values()
            for bin_ in bins
            if bin_.bin_no != POOLED_BIN
        )
        binned_df = self.categories.withColumn(
            "bin_no", first_match(bin_cases, POOLED_BIN)
        )
        # Safe to broadcast: a predictor has at most 1 / min_share + 1 bins.
        bin_stats_df = broadcast(
            self.report().drop("lower_bound", "upper_bound", "category")
        )
        return binned_df.join(bin_stats_df, ["predictor", "bin_no"])

    def transform(
        self, df: DataFrame, row_id: str, bins_into: str | None = None
    ) -> DataFrame:
        """Replace each predictor with the WOE of its bin. Nulls and unseen categories get a neutral WOE of 0.

        ``bins_into`` names an optional column that maps each predictor to its bin number, or to ``NO_BIN``.
        """
        flagged_df = df
        for predictor, bins in self.categorical.items():
            seen_df = self.categories.where(col("predictor") == predictor).select(
                col("category").alias(predictor)
            )
            # Categories with their own bin are the frequent ones, so the input needs no scan to find the hot keys.
            hot_keys = [
                xxhash64(lit(category).cast("string"))
                for category in (None, *(bin_.category for bin_ in bins))
            ]
            flagged_df = lookup_join(
                flagged_df,
                seen_df.withColumn(_seen_column_name(predictor), lit(True)),
                [predictor],
                row_id,
                hot=hot_keys,
            )
        extra_cols = {}
        if bins_into:
            bin_numbers = array(*self._looked_up("bin_no", NO_BIN).values())
            extra_cols[bins_into] = map_from_arrays(lit(list(self.bins)), bin_numbers)
        return flagged_df.withColumns(self._evidence | extra_cols).select(
            *df.columns, *extra_cols
        )

    def transform_fitted(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`transform` to the training data, skipping the joins because all its categories were seen."""
        flagged_df = df.select(
            "*",
            *(
                lit(True).alias(_seen_column_name(predictor))
                for predictor in self.categorical
            ),
        )
        return flagged_df.withColumns(self._evidence).select(*df.columns)

    @cached_property
    def _evidence(self) -> dict[str, Column]:
        return self._looked_up("woe", 0.0)

    def _looked_up(self, field: str, default: float) -> dict[str, Column]:
        """Build an expression per predictor that returns ``field`` of the matching bin, or ``default`` if none."""

        def matches_bin(bin_: Bin) -> Column:
            value = col(bin_.predictor)
            if bin_.predictor in self.numeric:
                return (
                    value.isNotNull()
                    if bin_.upper_bound is None
                    else value <= bin_.upper_bound
                )
            return (
                col(_seen_column_name(bin_.predictor))
                if bin_.bin_no == POOLED_BIN
                else value == bin_.category
            )

        return {
            name: first_match(
                ((matches_bin(bin_), getattr(bin_, field)) for bin_ in bins), default
            )
            for name, bins in self.bins.items()
        }


def _count_classes_by_value(
    df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return the class counts per ``predictor`` and numeric ``value`` or string ``category``."""
    predictor_structs = (
        struct(
            lit(name).alias("predictor"),
            (col(name) if name in numeric else lit(None)).cast("double").alias("value"),
            (lit(None) if name in numeric else col(name))
            .cast("string")
            .alias("category"),
        )
        for name in (*numeric, *categorical)
    )
    return count_labels(
        df.select(target, inline(array(*predictor_structs))),
        ["predictor", "value", "category"],
        target,
    )


def _seen_column_name(predictor: str) -> str:
    return f"_seen_{predictor}"


class _CandidateSplit(NamedTuple):
    """A candidate split point, with the cumulative class counts up to and including it."""

    value: float | None
    positives: int
    negatives: int

    def since(self, lower: _CandidateSplit) -> ClassSizes:
        return ClassSizes(
            self.positives - lower.positives, self.negatives - lower.negatives
        )


@dataclass(frozen=True)
class _Binner:
    sizes: ClassSizes
    least_rows: int
    gain_factor: float

    def bin_numbers(
        self, counts_df: DataFrame, predictors: Sequence[str]
    ) -> dict[str, list[Bin]]:
        if not (predictors and self.sizes.has_both):
            return {predictor: [] for predictor in predictors}
        cuts = self._percentile_cuts(
            counts_df.where(col("predictor").isin(*predictors)).drop("category")
        )
        return {
            predictor: self._number_bins(
                predictor,
                sorted(
                    _CandidateSplit(*cut) for name, *cut in cuts if name == predictor
                ),
            )
            for predictor in predictors
        }

    def bin_categories(
        self, counts_df: DataFrame, predictors: Sequence[str]
    ) -> tuple[dict[str, list[Bin]], DataFrame]:
        if not (predictors and self.sizes.has_both):
            return {predictor: [] for predictor in predictors}, create_small_df(
                counts_df.sparkSession, [], CATEGORY_SCHEMA
            )
        size = col("positives") + col("negatives")
        counts_df = counts_df.where(col("predictor").isin(*predictors)).withColumn(
            "size", size
        )
        frequent_category = when(col("size") >= self.least_rows, col("category"))
        groups = (
            counts_df.groupBy("predictor", frequent_category)
            .sum("positives", "negatives")
            .collect()
        )
        counts = {predictor: {} for predictor in predictors}
        for predictor, category, positives, negatives in groups:
            counts[predictor][category] = ClassSizes(positives, negatives)
        bins = {
            predictor: self._category_bins(predictor, counts[predictor])
            for predictor in predictors
        }
        return bins, counts_df.select("predictor", "category", "size")

    def _percentile_cuts(self, counts_df: DataFrame) -> list[Row]:
        """Collect the values at which a predictor's cumulative row count reaches a new percentile."""
        cumulative_df = with_running_totals(
            counts_df, ["value"], ["positives", "negatives"], ["predictor"]
        )
        running_count = col("running_positives") + col("running_negatives")
        value_count = col("positives") + col("negatives")
        ranked_df = cumulative_df.withColumns(
            {"up_to": running_count, "below": running_count - value_count}
        )
        cuts_df = ranked_df.where(
            f"(100 * up_to) div {self.sizes.total} > (100 * below) div {self.sizes.total}"
        )
        return cuts_df.select(
            "predictor", "value", "running_positives", "running_negatives"
        ).collect()

    def _number_bins(self, predictor: str, cuts: list[_CandidateSplit]) -> list[Bin]:
        start = _CandidateSplit(None, 0, 0)
        end = _CandidateSplit(None, *self.sizes)
        bounds = [start, *self._split(start, cuts, end), end]
        return [
            self._bin(
                predictor,
                bin_no,
                upper.since(lower),
                lower_bound=lower.value,
                upper_bound=upper.value,
            )
            for bin_no, (lower, upper) in enumerate(pairwise(bounds), start=1)
        ]

    def _split(
        self,
        lower: _CandidateSplit,
        cuts: list[_CandidateSplit],
        upper: _CandidateSplit,
    ) -> Iterator[_CandidateSplit]:
        """Recursively yield, in order, the cuts between ``lower`` and ``upper`` that meet the minimum size and IV gain."""
        valid_cuts = [
            cut
            for cut in cuts
            if min(cut.since(lower).total, upper.since(cut).total) >= self.least_rows
        ]
        split_ivs = [
            self._weigh(cut.since(lower))[1] + self._weigh(upper.since(cut))[1]
            for cut in valid_cuts
        ]
        if (
            split_ivs
            and max(split_ivs) > self.gain_factor * self._weigh(upper.since(lower))[1]
        ):
            best_index = split_ivs.index(max(split_ivs))
            yield from self._split(
                lower, valid_cuts[:best_index], valid_cuts[best_index]
            )
            yield valid_cuts[best_index]
            yield from self._split(
                valid_cuts[best_index], valid_cuts[best_index + 1 :], upper
            )

    def _category_bins(
        self, predictor: str, counts: dict[str | None, ClassSizes]
    ) -> list[Bin]:
        """Return a bin per frequent category in code point order, then the pooled bin (key None in ``counts``)."""
        frequent_categories = enumerate(
            sorted(category for category in counts if category is not None), start=1
        )
        bins = [
            self._bin(predictor, bin_no, counts[category], category=category)
            for bin_no, category in frequent_categories
        ]
        return (
            [*bins, self._bin(predictor, POOLED_BIN, counts[None])]
            if None in counts
            else bins
        )

    def _bin(
        self,
        predictor: str,
        bin_no: int,
        counts: ClassSizes,
        **bin_fields: float | str | None,
    ) -> Bin:
        return Bin(predictor, bin_no, *counts, *self._weigh(counts), **bin_fields)

    def _weigh(self, counts: ClassSizes) -> tuple[float, float]:
        """Return the WOE and IV of a bin. A zero class count is smoothed to 0.5 to keep both finite."""
        p = (counts.positives or 0.5) / self.sizes.positives
        q = (counts.negatives or 0.5) / self.sizes.negatives
        woe = math.log(p / q)
        return woe, (p - q) * woe
