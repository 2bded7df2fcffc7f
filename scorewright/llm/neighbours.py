"""Approximate nearest neighbour search by inner product, using windows along shifted space-filling curves.

All vectors and queries are range-sorted along each of several curves. A query is compared with the blocks of
vectors in a window around its position on each curve, and the top hits of all blocks are merged and ranked by exact score.
The curves order vectors by direction, but a vector with a very large norm can score high from any direction. An extra
ordering therefore puts all queries first, followed by the vectors in descending order of norm. The required window size
depends on the data, so it is calibrated: a sample of queries is answered by brute force, and the cheapest windows that
reach the target recall are chosen.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from scorewright.llm.arrays import (
    Batches,
    RaggedArray,
    columns_to_numpy,
    concat_ranges,
    find_equal_runs,
)
from scorewright.llm.curves import Curves
from scorewright.llm.identity import deduplicate_by_key
from scorewright.operators.ranking import with_running_totals
from scorewright.runtime import get_shuffle_partitions, create_small_df, stash

_log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_HITS_SCHEMA = (
    "query_id bigint, heat bigint, hits array<struct<distance: double, vec_id: bigint>>"
)
_QUERIES_PER_BATCH = 256
_BLOCKS_PER_MERGE_GROUP = 512
_MIN_BLOCK_ROWS = 32
_MAX_LARGEST_NORM_SHARE = 1 / 8
# Bound on the rounding error of a matrix product, relative to the largest possible score.
_ROUNDING_TOLERANCE = 1e-12


class SearchScope(NamedTuple):
    """A query's candidates: vectors within ``window`` positions on each curve, plus the top ``longest`` vectors by norm."""

    window: int
    longest: int


@dataclass(frozen=True)
class CurveSearch:
    """Finds each query's top ``k`` vectors by inner product, excluding the vector with the query's own id.

    The curves are fitted on a sample of ``sample_rows`` vectors. ``window`` is the minimum number of vectors searched on
    either side of a query; if omitted, it is calibrated so that ``probe_queries`` sampled queries reach ``recall``. The
    block size follows the window size, capped at ``block_rows``.
    """

    k: int = 20
    curves: int = 8
    dimensions: int = 12
    recall: float = 0.96
    window: int | None = None
    block_rows: int = 2048
    sample_rows: int = 4096
    probe_queries: int = 256
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours as :data:`RESULT_SCHEMA`, nearest first, with ties going to the smaller id.

        Both inputs have columns ``(vec_id, embedding)``. A score is the inner product, summed in component order in
        double precision. A row is dropped if its id is null or its vector is null, all zeros, or has a null or
        non-finite component. Rows are deduplicated by id, keeping the vector that sorts first, and shorter vectors are
        zero-padded. Other columns are ignored, and an empty input returns no rows.
        """
        points = stash(_usable(vectors, indexed=1).union(_usable(queries, indexed=0)))
        sample = _sample_points(points.where("indexed = 1"), self.sample_rows)
        probes = _sample_points(points.where("indexed = 0"), self.probe_queries)
        if not (len(sample) and len(probes)):
            return create_small_df(vectors.sparkSession, [], RESULT_SCHEMA)
        width = points.agg(F.max(size("vector"))).first()[0]
        positions_df = stash(
            _compute_curve_positions(
                points,
                Curves.fit(
                    _to_matrix(sample, width), self.curves, self.dimensions, self.seed
                ),
            )
        )
        scope = (
            self._measured_reach(points, positions_df, probes, width)
            if self.window is None
            else SearchScope(self.window, 0)
        )
        _log.info("searching the %d longest vectors", scope.longest)
        _log.info(
            "searching %d vectors to either side on each of %d curves",
            scope.window,
            self.curves,
        )
        blocks_df = self._blocks(
            points.join(positions_df, ["id", "indexed"]),
            max(scope.window, self.k + 1),
            scope.longest,
        )
        return self._ranked(
            blocks_df.mapInArrow(partial(_search_blocks, self.k, width), _HITS_SCHEMA)
        )

    def _measured_reach(
        self, points: DataFrame, positions_df: DataFrame, probes: pa.Table, width: int
    ) -> SearchScope:
        brute_force = partial(_search_brute_force, self.k, width, probes)
        ground_truth_df = self._ranked(
            points.where("indexed = 1").mapInArrow(brute_force, _HITS_SCHEMA)
        )
        query_positions_df = positions_df.where("indexed = 0").select(
            col("id").alias("query_id"), col("places").alias("asked")
        )
        vector_positions_df = positions_df.where("indexed = 1").select(
            col("id").alias("vec_id"), col("places").alias("found")
        )
        distances = zip_with("asked", "found", lambda left, right: F.abs(left - right))
        min_distance = array_min(F.slice(distances, 1, self.curves))
        # Safe to broadcast: there are at most probe_queries * k true neighbours.
        pairs_df = broadcast(
            broadcast(ground_truth_df).join(query_positions_df, "query_id")
        ).join(vector_positions_df, "vec_id")
        gaps, norm_ranks = map(
            np.asarray,
            pairs_df.select(min_distance, col("found")[self.curves]).toArrow().columns,
        )
        if not len(gaps):
            return SearchScope(0, 0)
        rank_cutoffs = np.unique(
            np.append(
                norm_ranks[
                    norm_ranks < _MAX_LARGEST_NORM_SHARE * vector_positions_df.count()
                ]
                + 1,
                0,
            )
        ).tolist()
        windows = [
            int(
                np.quantile(gaps * (norm_ranks >= cutoff), self.recall, method="higher")
            )
            for cutoff in rank_cutoffs
        ]
        # Rounded out to whole blocks at both ends, a window covers about three times its radius.
        return min(
            map(SearchScope, windows, rank_cutoffs),
            key=lambda scope: 3 * self.curves * scope.window + scope.longest,
        )

    def _blocks(
        self, positioned_df: DataFrame, window: int, norm_rank_cutoff: int
    ) -> DataFrame:
        """Partition each ordering into blocks, with a block's vectors sorted before the queries whose window overlaps it."""
        is_norm_ordering = col("curve") == self.curves
        block_rows = min(max(window, _MIN_BLOCK_ROWS), self.block_rows)
        radius = (1 - col("indexed")) * when(
            is_norm_ordering, norm_rank_cutoff - 1
        ).otherwise(window)
        first_block, last_block = (
            floor(greatest(col("place") + offset, lit(0)) / block_rows)
            for offset in (-radius, radius)
        )
        return (
            positioned_df.select(
                "id", "indexed", "vector", posexplode("places").alias("curve", "place")
            )
            .where(~is_norm_ordering | (col("place") < norm_rank_cutoff))
            .withColumn("block", explode(sequence(first_block, last_block)))
            .select(
                (col("block") * (self.curves + 1) + col("curve")).alias("block"),
                "indexed",
                "id",
                "vector",
            )
            .repartition(get_shuffle_partitions(positioned_df.sparkSession), "block")
            .sortWithinPartitions("block", desc("indexed"))
        )

    def _ranked(self, hits: DataFrame) -> DataFrame:
        """Merge and rank each query's hit lists, pre-aggregating by ``heat``, a group of a bounded number of blocks."""
        # A vector appears at most once per ordering, so keeping k hits per ordering preserves the top k distinct ones.
        candidates = F.slice(
            sort_array(flatten(collect_list("hits"))), 1, self.k * (self.curves + 1)
        )
        top_hits = F.slice(array_distinct(candidates), 1, self.k).alias("hits")
        merged_df = (
            hits.groupBy("query_id", "heat")
            .agg(top_hits)
            .groupBy("query_id")
            .agg(top_hits)
        )
        return merged_df.select(
            "query_id", posexplode("hits").alias("place", "hit")
        ).select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0.0 - col("hit.distance")).alias("score"),
        )


def _usable(rows: DataFrame, indexed: int) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_df = rows.where(
        is_finite & exists("embedding", lambda component: component != 0)
    )
    renamed_df = valid_df.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    return deduplicate_by_key(renamed_df, "id", "vector").withColumn(
        "indexed", lit(indexed)
    )


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return points.orderBy(xxhash64("id"), "id").limit(sample_size).toArrow()


def _compute_curve_positions(points: DataFrame, curves: Curves) -> DataFrame:
    """Count the indexed vectors that precede each point on each curve and, last, in the ordering by norm."""
    keyed_df = points.select(
        "id", "indexed", posexplode(_curve_keys_column(curves)).alias("curve", "key")
    )
    running_totals_df = with_running_totals(
        keyed_df, ["key", "id", "indexed"], ["indexed"], ["curve"]
    )
    position = struct("curve", (col("running_indexed") - col("indexed")).alias("place"))
    return running_totals_df.groupBy("id", "indexed").agg(
        sort_array(collect_list(position))["place"].alias("places")
    )


def _curve_keys_column(curves: Curves) -> Column:
    @arrow_udf("array<bigint>")
    def curve_keys(vectors: pa.Array, indexed: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.table({"vector": vectors}), curves.axes.shape[-1])
        # Positive doubles keep their sort order when reinterpreted as int64.
        norm_bits = np.where(
            np.asarray(indexed), np.linalg.norm(matrix, axis=1), np.inf
        ).view(np.int64)
        keys = np.column_stack([curves.keys(matrix), -norm_bits])
        return RaggedArray(keys.ravel(), np.full(*keys.shape)).to_lists()

    return curve_keys("vector", "indexed")


def _to_matrix(points: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    mask = (
        np.arange(width) < np.asarray(pc.list_value_length(points["vector"]))[:, None]
    )
    matrix = np.zeros(mask.shape)
    matrix[mask] = np.asarray(pc.list_flatten(points["vector"]))
    return matrix


def _search_brute_force(
    k: int, width: int, queries: pa.Table, batches: Batches
) -> Batches:
    for batch in batches:
        yield from _top_k_hits(
            k,
            width,
            queries,
            batch,
            heat=hash((batch["id"][0].as_py(),)) % _BLOCKS_PER_MERGE_GROUP,
        )


def _search_blocks(k: int, width: int, batches: Batches) -> Batches:
    vector_batches, current_block = [], None
    for batch in batches:
        block_ids, indexed = columns_to_numpy(batch, ["block", "indexed"])
        for run in find_equal_runs(block_ids, indexed):
            if block_ids[run.start] != current_block:
                vector_batches = []
                current_block = block_ids[run.start]
            if indexed[run.start]:
                vector_batches.append(batch[run])
            elif vector_batches:
                yield from _top_k_hits(
                    k,
                    width,
                    batch[run],
                    pa.concat_batches(vector_batches),
                    current_block // _BLOCKS_PER_MERGE_GROUP,
                )


def _top_k_hits(
    k: int,
    width: int,
    queries: pa.Table | pa.RecordBatch,
    block: pa.RecordBatch,
    heat: int,
) -> Batches:
    """Select candidates with a matrix product, then rerank with a fixed-order sum so scores do not depend on the block."""
    vectors = _to_matrix(block, width)
    ids = np.asarray(block["id"])
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = queries.slice(start, _QUERIES_PER_BATCH)
        query_vectors = _to_matrix(query_batch, width)
        query_ids = np.asarray(query_batch["id"])
        approx_scores = query_vectors @ vectors.T
        pivot = max(len(ids) - k - 1, 0)
        thresholds = np.partition(approx_scores, pivot, axis=1)[
            :, pivot
        ] - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query_vectors, axis=1)
        rows, columns = np.nonzero(
            (approx_scores >= thresholds[:, None]) & (query_ids[:, None] != ids)
        )
        distances = np.zeros(len(rows))
        for query_axis, vector_axis in zip(query_vectors.T, vectors.T, strict=True):
            distances -= query_axis[rows] * vector_axis[columns]
        counts = np.bincount(rows, minlength=len(query_batch))
        top_indices = np.lexsort((ids[columns], distances, rows))[
            concat_ranges(np.zeros_like(counts), counts) < k
        ]
        hits = pa.StructArray.from_arrays(
            [distances[top_indices], ids[columns[top_indices]]], ["distance", "vec_id"]
        )
        hit_lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.minimum(counts, k).cumsum()), pa.int32()), hits
        )
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "heat": np.full(len(query_batch), heat),
                "hits": hit_lists,
            }
        )
