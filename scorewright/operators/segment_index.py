"""Fuzzy key lookup: find all indexed keys within an edit distance of a query key, without comparing all pairs.

A key is represented as the set of its overlapping segments (q-grams) of one width. An edit changes at most that many
segments, so keys within ``limit`` edits each have at most ``limit * width`` segments that the other lacks. With all
segments ordered by ascending frequency, the few rarest that both keys share are therefore in the prefix of each
(prefix filtering; Wang et al., 2016). Every such combination is a signature, and only keys that share a signature are
compared. Common substrings, such as a city or a legal form, sort last regardless of their position in the key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    zeroifnull,
)

from scorewright.operators.joins import (
    MAX_BROADCAST_ROWS,
    TILE_ROWS,
    prefilter_by_keys,
    join_in_tiles,
    semi_join,
    lookup_join,
)
from scorewright.runtime import stash

# Segments per signature, by segment width. Single characters are selective for short keys over a large alphabet,
# and wide segments for long keys over a small one.
SIGNATURE_SIZES = {1: 8, 2: 3, 4: 2}

# To collect segments per key, Spark sorts all segments in a task, at about 100 bytes each.
_SEGMENTS_PER_TASK = 500_000


@dataclass(frozen=True)
class SegmentIndex:
    """An index of the ``known`` keys with their IDs, the ``rarest`` segments of each, and the top segment counts.

    Each width finds every match on its own, so a query key uses the width with the shortest posting lists for it.
    The ``frequencies`` only order the segments and never affect the result.
    """

    known: DataFrame
    rarest: DataFrame
    frequencies: DataFrame
    limit: int
    tile_rows: int

    @classmethod
    def of(
        cls, keys: DataFrame, limit: int, tile_rows: int = TILE_ROWS
    ) -> SegmentIndex:
        """Index a string column for searches within ``limit`` edits, dropping duplicates and nulls."""
        known = _assign_key_ids(keys)
        segment_counts = _segments(known).groupBy("segment").count().where("count > 1")
        frequencies = stash(
            segment_counts.orderBy(desc("count"), "segment").limit(MAX_BROADCAST_ROWS)
        )
        return cls(
            known,
            _select_rarest_segments(known, frequencies, limit),
            frequencies,
            limit,
            tile_rows,
        )

    def within(self, limit: int) -> SegmentIndex:
        """Return the same index with a lower edit distance limit, which generates far fewer candidates."""
        if not 0 <= limit <= self.limit:
            raise ValueError(
                f"an index for {self.limit} edits cannot search within {limit}"
            )
        return replace(self, limit=limit)

    def matches(self, keys: DataFrame) -> DataFrame:
        """Return every pair of a query key from ``keys`` (``wanted``) and an indexed key (``known``) within the limit.

        ``distance`` is the Levenshtein distance between the full strings, measured in code points.
        """
        queries = _assign_key_ids(keys)
        candidates = self._candidates(queries).join(
            queries.toDF("wanted", "wanted_no"), "wanted_no"
        )
        key_pairs = candidates.join(self.known.toDF("known", "known_no"), "known_no")
        distance = levenshtein("wanted", "known", self.limit).alias("distance")
        return key_pairs.select("wanted", "known", distance).where("distance >= 0")

    def meetings(self, keys: DataFrame) -> int:
        """Count the rows of the signature join for ``keys``, which measures search cost before verification."""
        return self._meetings(_assign_key_ids(keys)).count()

    def _candidates(self, queries: DataFrame) -> DataFrame:
        length_filtered = self._meetings(queries).where(
            F.abs(col("wanted_length") - col("known_length")) <= self.limit
        )
        return length_filtered.select("wanted_no", "known_no").distinct()

    def _meetings(self, queries: DataFrame) -> DataFrame:
        query_signatures = stash(
            self._signatures(
                _select_rarest_segments(queries, self.frequencies, self.limit),
                self.limit,
            )
        )
        index_signatures = stash(
            prefilter_by_keys(
                self._signatures(self.rarest, 0).drop("width"),
                query_signatures,
                ["signature"],
            )
        )
        posting_counts = stash(
            lookup_join(
                query_signatures,
                index_signatures.groupBy("signature").count(),
                ["signature"],
                "number",
            )
        )
        costs = posting_counts.groupBy("number", "width").agg(
            zeroifnull(F.sum("count")).alias("cost")
        )
        best_widths = costs.groupBy("number").agg(
            F.min(struct("cost", "width"))["width"].alias("width")
        )
        probes = stash(
            posting_counts.where("count > 0").join(
                best_widths, ["number", "width"], "left_semi"
            )
        )
        # The longest posting lists belong to widths that no query selected, so they are only counted, never sorted.
        postings = stash(semi_join(index_signatures, probes, ["signature"], "number"))
        left, right = (
            df.selectExpr(
                "signature", f"number AS {side}_no", f"length AS {side}_length"
            )
            for df, side in ((probes, "wanted"), (postings, "known"))
        )
        return join_in_tiles(
            left, right, ["signature"], ("wanted_no", "known_no"), self.tile_rows
        )

    def _signatures(self, rarest: DataFrame, length_tolerance: int) -> DataFrame:
        """Generate each key's signatures for every length bucket within ``length_tolerance`` of its length.

        For a key with few segments, out-of-range positions are null and the hash skips them, so its signatures
        use fewer segments, as correctness requires.
        """
        first_bucket, last_bucket = (
            floor((col("length") + offset) / (4 * self.limit + 1))
            for offset in (-length_tolerance, length_tolerance)
        )
        bucketed = rarest.withColumn(
            "class", explode(sequence(first_bucket, last_bucket))
        )

        def build_signatures(width: int, size: int) -> DataFrame:
            position_sets = combinations(range(self.limit * width + size), size)
            structs_sql = ", ".join(
                f"struct{(*positions, _min_segment_count(positions))}"
                for positions in position_sets
            )
            segments_sql = ", ".join(f"get(rarest, col{i + 1})" for i in range(size))
            exploded = bucketed.where(col("width") == width).selectExpr(
                "*", f"inline(array({structs_sql}))"
            )
            signature = expr(f"xxhash64(width, class, {segments_sql})").alias(
                "signature"
            )
            return exploded.where(f"size(rarest) >= col{size + 1}").select(
                "number", "length", "width", signature
            )

        return reduce(
            DataFrame.union,
            (build_signatures(*scheme) for scheme in SIGNATURE_SIZES.items()),
        )


def _min_segment_count(positions: tuple[int, ...]) -> int:
    """Return the start of the last consecutive run in ``positions``.

    For a key with fewer segments than this, an earlier combination produces the same signature.
    """
    return max(position for position in positions if position - 1 not in positions)


def _assign_key_ids(keys: DataFrame) -> DataFrame:
    """Deduplicate the non-null keys and assign each a fixed-size surrogate ID for use in the index."""
    return stash(
        keys.toDF("key")
        .dropna()
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )


def _select_rarest_segments(
    keys: DataFrame, frequencies: DataFrame, limit: int
) -> DataFrame:
    """Select the rarest segments per key and width, each packed into an integer that sorts by frequency, then hash."""
    frequency = least(zeroifnull("count"), lit(2**31 - 1))
    segment_counts = _segments(_repartition_keys(keys)).join(
        broadcast(frequencies), "segment", "left"
    )
    sorted_segments = sort_array(collect_set(shiftleft(frequency, 32) + col("segment")))
    prefix_length = max(limit * width + size for width, size in SIGNATURE_SIZES.items())
    return stash(
        segment_counts.groupBy("number", "length", "width").agg(
            F.slice(sorted_segments, 1, prefix_length).alias("rarest")
        )
    )


def _repartition_keys(keys: DataFrame) -> DataFrame:
    """Repartition by key ID, sized by total segment count, so grouping segments by key needs no further shuffle."""
    segments_per_width = keys.agg(
        zeroifnull(F.sum(length("key") + max(SIGNATURE_SIZES)))
    ).first()[0]
    return keys.repartition(
        max(
            math.ceil(segments_per_width * len(SIGNATURE_SIZES) / _SEGMENTS_PER_TASK), 1
        ),
        "number",
    )


def _segments(keys: DataFrame) -> DataFrame:
    """Return one row per hashed ``segment`` of every width, including those that extend past either end of the key."""
    max_width = max(SIGNATURE_SIZES)
    key_chars = split("key", "").alias("characters")
    start_positions = keys.select(
        "number", length("key").alias("length"), key_chars
    ).withColumn("start", explode(sequence(lit(-max_width), col("length") - 1)))

    def hash_segment(width: int) -> Column:
        characters = (
            get("characters", col("start") + offset) for offset in range(width)
        )
        return struct(
            lit(width).alias("width"), F.hash(lit(width), *characters).alias("segment")
        )

    return start_positions.select(
        "number", "length", inline(array(*map(hash_segment, SIGNATURE_SIZES)))
    )
