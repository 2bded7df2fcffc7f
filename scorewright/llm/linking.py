"""Build verified links and connected components from posting lists, avoiding all-pairs comparison in large groups.

A *posting* assigns an item to a posting list. Its columns are:

- ``key``, which identifies the list, and ``id``, which identifies the item;
- ``size`` and ``reach``: a size filter; two items can link only if each one's size is at most the other's reach;
- ``probes``: whether the item probes this list; two non-probing postings are never compared;
- ``votes``: a pair becomes a candidate once its votes, summed over the lists it shares, reach the quorum.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from scorewright.llm.components import connected_components
from scorewright.operators.joins import broadcast_if_small, lookup_join
from scorewright.runtime import ScratchTables, stash

TILE_POSTINGS = 2048
# Candidates sampled per group in the first pass, and the growth factor for each later pass.
_FIRST_TRIES, _MORE_TRIES = 3, 32


@dataclass(frozen=True)
class SimilarityLinker:
    """Links ``(id, value)`` ``items`` using materialised ``postings`` and the exact pairwise predicate ``similar``."""

    postings: DataFrame
    items: DataFrame
    similar: Callable[[Column, Column], Column]
    quorum: int = 1
    tile_postings: int = TILE_POSTINGS

    def links(self) -> DataFrame:
        """Return the distinct similar candidate pairs ``(left, right)``. Near-duplicate groups produce many pairs."""
        singletons = self.postings.withColumn("group", col("id"))
        return self._verified(
            self._candidates(singletons, self._mixed_lists(singletons))
        )

    def components(self) -> DataFrame:
        """Return the connected components of :meth:`links`, without comparing items already known to be connected.

        Each item is compared with one leader, so connecting a near-duplicate group takes one comparison per member.
        This repeats while each pass halves the remaining cross-group pairs and those pairs outnumber the postings.
        All remaining cross-group candidates are then passed to :meth:`merged`, so no link between groups is missed.
        """
        components, grouped, mixed_lists = self._gather(
            lambda postings, _: self._leader_pairs(postings)
        )
        return self.merged(components, self._candidates(grouped, mixed_lists))

    def gathered(self) -> DataFrame:
        """Return partial components, for callers that find the remaining links and pass them to :meth:`merged`.

        Leaders are resampled for each list and pass, which also connects loose groups with no member similar to all.
        """
        return self._gather(self._drawn_pairs)[0]

    def merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge ``components`` using the additional candidate pairs ``(left, right)`` that pass verification.

        A group with many candidates verifies a small sample first, and a larger one in each later pass. A pair is
        skipped only once its endpoints are connected, so the result is the same as verifying every pair.
        """
        pairs, sample_size = stash(pairs), _FIRST_TRIES
        with ScratchTables(pairs.sparkSession) as scratch:
            while True:
                pairs = scratch.replace(_filter_unconnected_pairs(pairs, components))
                flagged = _with_sample_flag(pairs, sample_size)
                n_sampled, n_deferred = flagged.agg(
                    count_if("turn"), count_if(~col("turn"))
                ).first()
                if n_deferred <= n_sampled:
                    return connected_components(
                        self._verified(pairs.select("left", "right")).union(components)
                    )
                sampled, pairs = (
                    flagged.where(condition).select("left", "right")
                    for condition in ("turn", "NOT turn")
                )
                components, sample_size = (
                    connected_components(self._verified(sampled).union(components)),
                    sample_size * _MORE_TRIES,
                )

    def _gather(
        self, select_pairs: Callable[[DataFrame, int], DataFrame]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Iteratively link selected pairs; return the components, the postings with ``group``, and the mixed lists."""
        grouped = self.postings.withColumn("group", col("id"))
        components = None
        n_postings = self.postings.count()
        n_pairs = math.inf
        scratch = ScratchTables(self.postings.sparkSession)
        for iteration in count():
            edges = self._verified(select_pairs(grouped, iteration))
            components = connected_components(
                edges if components is None else edges.union(components)
            )
            labelled = self.postings.join(components, "id", "left").withColumn(
                "group", coalesce("component", "id")
            )
            grouped = scratch.replace(labelled.drop("component"))
            mixed_lists = self._mixed_lists(grouped)
            prev_n_pairs = n_pairs
            n_pairs = mixed_lists.agg(zeroifnull(F.sum("pairs"))).first()[0]
            if not n_postings < n_pairs <= prev_n_pairs / 2:
                return components, grouped, mixed_lists

    def _drawn_pairs(self, postings: DataFrame, seed: int) -> DataFrame:
        """Pair each group with a few random leaders from other groups, preferring those leading most of a member's lists."""
        sort_key = struct(
            xxhash64("key", "id", lit(seed)).alias("order"),
            "id",
            "size",
            "reach",
            "group",
        )
        leader_counts = (
            _join_group_leader(postings, sort_key)
            .groupBy("group", "id", col("leader.id").alias("leader"))
            .count()
        )
        order = [desc("count"), xxhash64("id", "leader", lit(seed))]
        ranked = leader_counts.withColumn(
            "rank", row_number().over(Window.partitionBy("group").orderBy(*order))
        )
        selected = ranked.where(col("rank") <= _FIRST_TRIES)
        return (
            selected.select(least("id", "leader"), greatest("id", "leader"))
            .toDF("left", "right")
            .distinct()
        )

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each item with the leader of its longest list that is led by another group.

        A list's leader is the posting with the highest ratio of ``reach`` to ``size``.
        """
        sort_key = struct(
            (-try_divide("reach", "size")).alias("order"),
            "id",
            "size",
            "reach",
            "group",
        )
        selected = (
            _join_group_leader(postings, sort_key)
            .groupBy("id")
            .agg(F.max(struct("length", "leader.id"))["id"])
        )
        return selected.toDF("left", "right")

    def _candidates(self, postings: DataFrame, mixed_lists: DataFrame) -> DataFrame:
        """Return the cross-group pairs whose votes reach the quorum.

        Lists are split into tiles to spread long ones across tasks. Members of a list's largest group get separate
        tiles, which are probed only by members of other groups.
        """
        members = stash(
            lookup_join(postings, mixed_lists.drop("pairs"), ["key"], "id", "inner")
        )
        in_main_group = col("group") == col("main")
        outer_tiles = col("outer_tiles")
        main_tiles = col("main_tiles")
        assigned_tile = when(
            in_main_group, outer_tiles + pmod(xxhash64("id"), main_tiles)
        ).otherwise(pmod(xxhash64("id"), outer_tiles))
        probed_tiles = sequence(
            lit(0), outer_tiles - 1 + when(in_main_group, 0).otherwise(main_tiles)
        )
        probe_side = (
            members.where("probes").withColumn("tile", explode(probed_tiles)).alias("a")
        )
        matches = probe_side.join(
            members.withColumn("tile", assigned_tile).alias("b"), ["key", "tile"]
        ).where(
            "a.group <> b.group AND (a.id < b.id OR NOT b.probes) AND a.size <= b.reach AND b.size <= a.reach"
        )
        pairs = matches.groupBy(
            least("a.id", "b.id").alias("left"), greatest("a.id", "b.id").alias("right")
        )
        pair_votes = pairs.agg(F.sum(greatest("a.votes", "b.votes")).alias("votes"))
        return pair_votes.where(col("votes") >= self.quorum).drop("votes")

    def _mixed_lists(self, postings: DataFrame) -> DataFrame:
        """Return each multi-group list's largest group, tile counts for it and the rest, and an upper bound on pairs."""
        group_sizes = postings.groupBy("key", "group").agg(
            F.count("*").alias("members")
        )
        n_outside_main = F.sum("members") - F.max("members")
        list_stats = group_sizes.groupBy("key").agg(
            F.max(struct("members", "group"))["group"].alias("main"),
            ceil(F.max("members") / self.tile_postings).alias("main_tiles"),
            ceil(n_outside_main / self.tile_postings).alias("outer_tiles"),
            (n_outside_main.cast("double") * F.sum("members")).alias("pairs"),
        )
        return stash(list_stats.where("outer_tiles > 0"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = stash(pairs)
        candidate_ids = pairs.select(
            explode(array("left", "right")).alias("id")
        ).distinct()
        items = stash(
            self.items.join(broadcast_if_small(candidate_ids), "id", "left_semi")
        )
        # Both sides of these joins come directly from shuffles, so Spark can split partitions skewed by a hot leader.
        pair_values = pairs.join(items.toDF("left", "one"), "left").join(
            items.toDF("right", "other"), "right"
        )
        evaluated = stash(
            pair_values.select(
                "left", "right", self.similar(col("one"), col("other")).alias("similar")
            )
        )
        return evaluated.where("similar").drop("similar")


def _join_group_leader(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Join postings to their list's ``leader`` (minimum ``sort_key``), keeping size-compatible cross-group matches."""
    leaders = postings.groupBy("key").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("length")
    )
    joined = lookup_join(postings, leaders.where("length > 1"), ["key"], "id", "inner")
    return joined.where(
        "group <> leader.group AND size <= leader.reach AND leader.size <= reach"
    )


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``pairs`` whose endpoints are not yet connected, adding ``left_group`` and ``right_group``."""
    for side in ("left", "right"):
        pairs = pairs.join(components.toDF(side, "component"), side, "left")
        pairs = pairs.withColumn(f"{side}_group", coalesce("component", side)).drop(
            "component"
        )
    return pairs.where("left_group <> right_group")


def _with_sample_flag(pairs: DataFrame, sample_size: int) -> DataFrame:
    """Add a boolean ``turn`` column that selects about ``sample_size`` pairs per group, or all if it has fewer."""
    pair_counts = (
        pairs.select(explode(array("left_group", "right_group")).alias("group"))
        .groupBy("group")
        .count()
    )
    for side in ("left", "right"):
        hot_groups = pair_counts.where(col("count") > sample_size).toDF(
            f"{side}_group", f"{side}_pairs"
        )
        pairs = pairs.join(hot_groups, f"{side}_group", "left")
    min_pair_count = least(
        *(coalesce(name, lit(1)) for name in ("left_pairs", "right_pairs"))
    )
    return pairs.withColumn(
        "turn",
        pmod(xxhash64("left", "right", lit(sample_size)), min_pair_count) < sample_size,
    )


def with_representative(digests: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``representative_id``, the smallest ``doc_id`` sharing it. Null digests never match."""
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        digests, digest_groups.where("copies > 1").drop("copies"), ["digest"], "doc_id"
    )
    return joined.withColumn("representative_id", coalesce("first", "doc_id")).drop(
        "first", "digest"
    )


def with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows with a ``representative_id``, given the components of the representatives."""
    joined = lookup_join(
        members,
        components.toDF("representative_id", "component"),
        ["representative_id"],
        "doc_id",
    )
    return joined.select(
        *members.columns,
        coalesce("component", "representative_id").alias("component_id"),
    )
