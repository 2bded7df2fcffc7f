"""An exact Jaccard self-join on word shingles, using a size-aware overlap join (Deng, Tao and Li, 2018).

1. Documents with identical sets share a representative. Those with too many shingles unique to them are pruned.
2. The remaining sets are sorted by ascending shingle frequency. Two similar sets must share ``subset_size`` shingles
   in their prefixes (the ``front`` column), which reduces the similarity join to an overlap join on those prefixes.
3. Small prefixes enumerate their subsets of that size and are joined on equal subsets. Large prefixes scan the
   inverted list of each of their shingles and count hits per candidate. A cost model picks the size boundary.
4. Candidates are verified on their full sets. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorewright.llm.arrays import map_text_batches
from scorewright.llm.identity import deduplicate_by_key
from scorewright.llm.linking import (
    TILE_POSTINGS,
    SimilarityLinker,
    with_component,
    with_representative,
)
from scorewright.llm.words import shingle_sets
from scorewright.operators.joins import broadcast_if_small, lookup_join
from scorewright.runtime import stash

# Approximate cost of shuffling one subset, measured in inverted list entries scanned.
_SUBSET_COST = 20
# Longer prefixes are always scanned, which bounds both the cost table and the number of subsets per set.
_MAX_SMALL_SET_SIZE = 64
# The prefilter samples this multiple of the fraction of shingles in which similar sets may differ.
_PREFILTER_MARGIN = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer words yields a single shingle of all
    its words; a null or blank text has no shingles and matches nothing. Rows with a null ``doc_id`` are dropped, and
    for duplicate ids the row with the minimum text is kept. Other columns are ignored, and empty input produces empty
    output.

    ``boundary`` overrides the cost-based maximum size of a small prefix. Like ``subset_size``, it does not affect
    the result.
    """

    words: int = 5
    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    tile_postings: int = TILE_POSTINGS

    def __post_init__(self) -> None:
        if self.words < 1 or self.subset_size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest id
        with an identical shingle set.
        """
        members, linker = self._prepare(docs)
        grouped = with_component(members, linker.components())
        return grouped.select(
            "doc_id", "n_shingles", "component_id", "representative_id"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all ``(left, right)`` links between representatives, and each document's ``representative_id``."""
        members, linker = self._prepare(docs)
        return linker.links(), members

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``representative_id`` and ``n_links`` (linked documents) per document.

        Identical sets are counted without generating pairs. Unlike :meth:`groups`, this verifies every link between
        distinct sets, so the cost of a near-duplicate cluster is quadratic in its number of distinct texts.
        """
        links, members = self.pairs(docs)
        group_sizes = stash(
            members.groupBy("representative_id").agg(count("*").alias("copies"))
        )
        symmetric_links = links.union(links.select("right", "left")).toDF(
            "linked", "representative_id"
        )
        neighbour_sizes = lookup_join(
            symmetric_links, group_sizes, ["representative_id"], "linked", "inner"
        ).select("linked", "copies")
        partial_counts = group_sizes.withColumn("copies", col("copies") - 1).union(
            neighbour_sizes
        )
        counts = stash(
            partial_counts.groupBy("representative_id").agg(
                F.sum("copies").alias("n_links")
            )
        )
        return lookup_join(members, counts, ["representative_id"], "doc_id").select(
            *members.columns, "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per connected component, keeping the smallest id."""
        docs = deduplicate_by_key(docs, "doc_id", "text")
        duplicate_ids = stash(
            self.groups(docs).where("doc_id <> component_id").select("doc_id")
        )
        return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
            docs.schema
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, SimilarityLinker]:
        texts = deduplicate_by_key(
            docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
        )
        summary = map_text_batches(
            partial(_summarise_shingles, self.words),
            "struct<n_shingles: bigint, digest: binary>",
            "text",
        )
        summaries = stash(
            texts.select("doc_id", summary.alias("summary")).select(
                "doc_id", "summary.*"
            )
        )
        members = stash(with_representative(summaries))
        candidate_texts = texts.join(
            broadcast_if_small(self._unsettled(texts, members)), "doc_id", "left_semi"
        )
        sets = stash(
            candidate_texts.select(
                col("doc_id").alias("id"), self._shingles().alias("value")
            )
        )
        postings = stash(self._postings(stash(self._fronts(sets))))
        return members, SimilarityLinker(
            postings, sets, self._similar, self.subset_size, self.tile_postings
        )

    def _shingles(self, sample_fraction: float = 1.0) -> Column:
        """Return each text's shingles whose hashes fall in the lowest ``sample_fraction`` of the hash range."""
        max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
        return map_text_batches(
            partial(_shingles_up_to, self.words, max_hash), "array<bigint>", "text"
        )

    def _unsettled(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the ids of representatives that pass the prefilter and so may have a link.

        A shingle unique to one document cannot be in any intersection. Counting only the shingles in one hash range,
        across all documents, gives a lower bound on a document's unique shingles, so no linked document is pruned.
        """
        sampled_shingles = self._shingles(
            _PREFILTER_MARGIN * (101 - self.percent) / 100
        )
        doc_frequencies = (
            texts.select("doc_id", explode(sampled_shingles).alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("documents"))
        )
        unique_counts = (
            doc_frequencies.where("documents = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        representatives = members.where(
            "doc_id = representative_id AND n_shingles > 0"
        ).join(unique_counts, "doc_id", "left")
        max_overlap = col("n_shingles") - coalesce("own", lit(0))
        return stash(
            representatives.where(
                max_overlap >= self._least_overlap(col("n_shingles"))
            ).select("doc_id")
        )

    def _fronts(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``size``, its count of shingles ``shared`` with other sets, and their prefix ``front``."""
        exploded = sets.select(
            "id",
            F.size("value").cast("bigint").alias("size"),
            explode("value").alias("shingle"),
        )
        frequencies = stash(
            exploded.groupBy("shingle").agg(count("*").alias("sets")).where("sets > 1")
        )
        rarest_first = sort_array(collect_list(struct("sets", "shingle")))
        ordered = (
            exploded.join(frequencies, "shingle")
            .groupBy("id", "size")
            .agg(rarest_first.alias("ordered"))
        )
        slack = F.size("ordered") - self._least_overlap(col("size"))
        prefix = F.slice("ordered", 1, (slack + self.subset_size).cast("int"))
        return ordered.where(slack >= 0).select(
            "id", "size", F.size("ordered").alias("shared"), prefix.alias("front")
        )

    def _postings(self, prefixes: DataFrame) -> DataFrame:
        """Build inverted index postings: one per prefix shingle, plus one per subset for small prefixes."""
        boundary = (
            self._cheapest_boundary(prefixes)
            if self.boundary is None
            else self.boundary
        )
        # A tiny set can match on fewer than subset_size shingles, so it uses the scan path and needs only one hit.
        is_tiny = self._least_overlap(col("size")) < self.subset_size
        is_small = (F.size("front") <= boundary) & ~is_tiny
        shingle_postings = self._subsets(
            prefixes,
            1,
            probes=~is_small,
            votes=when(is_tiny, self.subset_size).otherwise(1),
        )
        return shingle_postings.union(
            self._subsets(
                prefixes.where(is_small),
                self.subset_size,
                lit(True),
                lit(self.subset_size),
            )
        )

    def _subsets(
        self, prefixes: DataFrame, size: int, probes: Column, votes: Column
    ) -> DataFrame:
        """Return one posting per subset, with ``reach`` as the size of the largest set it can match.

        The later a subset's last shingle is in the prefix, the lower the possible overlap and therefore ``reach``.
        """
        subsets = prefixes.withColumns(
            {"key": lit(size).cast("bigint"), "place": lit(-1)}
        )
        for _ in range(size):
            next_position = explode(sequence(col("place") + 1, F.size("front") - 1))
            subsets = subsets.where(col("place") + 1 < F.size("front")).withColumn(
                "place", next_position
            )
            subsets = subsets.withColumn(
                "key", xxhash64("key", col("front")[col("place")]["shingle"])
            )
        max_overlap = col("shared").cast("bigint") - greatest(
            col("place") - (self.subset_size - 1), lit(0)
        )
        max_match_size = floor(max_overlap * (100 + self.percent) / self.percent) - col(
            "size"
        )
        return subsets.select(
            "key",
            "id",
            "size",
            max_match_size.alias("reach"),
            probes.alias("probes"),
            votes.alias("votes"),
        )

    def _cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Return the prefix size boundary that maximises the savings of subset enumeration over scanning.

        A scan costs the total length of the prefix's inverted lists. A subset costs one shuffled row plus the length
        of its own list, which is estimated from the number of prefixes that start with the same subset.
        """
        costs = prefixes.where(F.size("front") <= _MAX_SMALL_SET_SIZE).select(
            F.size("front").alias("width"),
            xxhash64(F.slice("front.shingle", 1, self.subset_size)).alias("opening"),
            aggregate(
                "front.sets", lit(0.0), lambda acc, frequency: acc + frequency
            ).alias("scan"),
        )
        first_subset_stats = costs.groupBy("opening", "width").agg(
            F.sum(lit(1.0)).alias("sets"), F.sum("scan").alias("scan")
        )
        collision_stats = first_subset_stats.withColumn(
            "met", col("sets") * F.sum("sets").over(Window.partitionBy("opening"))
        )
        stats_by_width = sorted(
            collision_stats.groupBy("width")
            .agg(F.sum("sets"), F.sum("scan"), F.sum("met"))
            .collect()
        )
        savings = accumulate(
            scan_cost
            - math.comb(width, self.subset_size)
            * (num_sets * _SUBSET_COST + collisions)
            for width, num_sets, scan_cost, collisions in stats_by_width
        )
        return max(
            [
                (0.0, 0),
                *zip(savings, (row.width for row in stats_by_width), strict=True),
            ]
        )[1]

    def _least_overlap(self, size: Column) -> Column:
        return ceil(size * self.percent / 100)

    def _similar(self, left: Column, right: Column) -> Column:
        overlap = F.size(array_intersect(left, right)).cast("bigint")
        return (
            overlap * (100 + self.percent)
            >= (F.size(left).cast("bigint") + F.size(right)) * self.percent
        )


def _summarise_shingles(words: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, words)
    digests = pa.array(
        [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets.rows()],
        pa.binary(),
    )
    return pa.StructArray.from_arrays([sets.counts, digests], ["n_shingles", "digest"])


def _shingles_up_to(words: int, highest: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, words)
    return sets.where(sets.values <= highest).to_lists()
