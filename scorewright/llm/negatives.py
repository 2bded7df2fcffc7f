"""Hard negative mining for contrastive training: find rows of another label that score close to an anchor's positives.

Every row is materialised once with its one-bit codes. Each block of anchors is broadcast and that table is scanned
twice, first for positives and then for negatives. The codes give a lower and an upper bound on each score, and only rows
whose interval overlaps the target range are scored exactly, in integer arithmetic. The bounds always hold, so the result
matches a brute-force scan. Only each task's top-k hits are shuffled, never the vectors, so a frequent label or vector
does not cause skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, expr, lit, size, transform
from pyspark.sql.pandas.types import from_arrow_schema

from scorewright.llm.arrays import (
    Batches,
    RaggedArray,
    to_ragged_bytes,
    use_small_batches,
)
from scorewright.llm.bit_codes import BitCodes, CodeLayer, Quantiser
from scorewright.llm.blocks import iter_query_blocks
from scorewright.llm.identity import deduplicate_by_key
from scorewright.operators.ranking import top_k
from scorewright.runtime import stash

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "id", "score"], pa.int64()
    )
)
_MAX_SCORE = 2**63 - 1
# Per requested hit, this many rows with the highest estimates are scored first to tighten the pruning threshold.
_SEEDS_PER_HIT = 16
# Up to this many rows, exact scoring is faster than reading another code layer.
_SMALL_ROW_COUNT = 64
_BYTES_PER_COMPONENT, _BYTES_PER_HIT = 8, 128


class ScoreWindow(NamedTuple):
    """The inclusive score range to search for one positive. The upper bound, ``most``, is the positive's own score."""

    positive_id: int
    least: int
    most: int


@dataclass(frozen=True)
class Shard:
    """The batch of rows that a task holds in memory at one time."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: BitCodes

    @cached_property
    def layers(self) -> list[CodeLayer]:
        """The code layers, built once and reused for all anchors."""
        return self.codes.layers()


class AnchorSearch:
    """Tracks one anchor's running top ``k`` rows per score window, as sorted ``(-score, id)`` tuples."""

    def __init__(
        self,
        quantiser: Quantiser,
        anchor: np.ndarray,
        windows: list[ScoreWindow],
        k: int,
    ) -> None:
        self.anchor = anchor
        self.probe = quantiser.probe(anchor)
        self.k = k
        self.best: dict[ScoreWindow, list[tuple[int, int]]] = {
            window: [] for window in windows
        }
        self._coarse_layers = 0

    def survivors(self, shard: Shard, row_indices: np.ndarray) -> np.ndarray:
        """Return the ``row_indices`` whose score bounds could still place them in the top ``k`` of some window.

        Once the first layers have pruned most rows, deeper layers are read only for the remaining ones. Layers that
        prove too coarse to prune that much are read together with the next layer in later calls.
        """
        bounds, layers_read, num_layers = None, 0, len(shard.layers)
        for depth in range(self._coarse_layers + 1, num_layers + 1):
            bounds = self.probe.narrow(
                bounds,
                layers_read,
                [layer.take(row_indices) for layer in shard.layers[layers_read:depth]],
            )
            if not layers_read:
                min_scores, max_scores = self._ranges_to_beat(
                    shard, row_indices, bounds.centres
                )
            lower, upper, layers_read = (
                bounds.centres - bounds.radii,
                bounds.centres + bounds.radii,
                depth,
            )
            candidates = np.flatnonzero(
                ((upper >= min_scores[:, None]) & (lower <= max_scores[:, None])).any(
                    axis=0
                )
            )
            if depth == num_layers or len(candidates) <= _SMALL_ROW_COUNT:
                break
            if len(candidates) < len(row_indices) / 2:
                row_indices, bounds = row_indices.take(candidates), bounds.take(
                    candidates
                )
            elif depth == self._coarse_layers + 1:
                self._coarse_layers = depth
        return row_indices.take(candidates)

    def offer(self, shard: Shard, row_indices: np.ndarray) -> None:
        """Prune the given rows of a shard, score the rest exactly and merge them into each window's top ``k``."""
        if not len(row_indices := self.survivors(shard, row_indices)):
            return
        ids = shard.ids[row_indices]
        scores = shard.vectors.take(row_indices, axis=0) @ self.anchor
        for (_, min_score, max_score), top_hits in self.best.items():
            in_range = np.flatnonzero((scores >= min_score) & (scores <= max_score))
            top_indices = in_range[
                np.lexsort((ids[in_range], -scores[in_range]))[: self.k]
            ]
            top_hits[:] = sorted(
                [
                    *top_hits,
                    *zip(
                        (-scores[top_indices]).tolist(),
                        ids[top_indices].tolist(),
                        strict=True,
                    ),
                ]
            )[: self.k]

    def hits(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(positive_id, positive_score, id, score)`` for each window's top hits."""
        for (positive_id, _, positive_score), top_hits in self.best.items():
            yield from (
                (positive_id, positive_score, hit_id, -negated_score)
                for negated_score, hit_id in top_hits
            )

    def _ranges_to_beat(
        self, shard: Shard, row_indices: np.ndarray, estimates: np.ndarray
    ) -> np.ndarray:
        """Return each window's lower and upper bound, raising the lower one to the ``k``-th best known score, if any."""
        if all(len(top_hits) == self.k for top_hits in self.best.values()):
            return np.array(
                [
                    (-top_hits[-1][0], window.most)
                    for window, top_hits in self.best.items()
                ],
                float,
            ).T
        pivot = len(row_indices) - self.k * _SEEDS_PER_HIT
        ranges = []
        seed_scores = (
            shard.vectors[
                (
                    row_indices[np.argpartition(estimates, pivot)[pivot:]]
                    if pivot > 0
                    else row_indices
                )
            ]
            @ self.anchor
        )
        for (_, min_score, max_score), top_hits in self.best.items():
            scores = sorted(
                [
                    *seed_scores[
                        (seed_scores >= min_score) & (seed_scores <= max_score)
                    ].tolist(),
                    *(-negated_score for negated_score, _ in top_hits),
                ]
            )
            ranges.append(
                (scores[-self.k] if len(scores) >= self.k else min_score, max_score)
            )
        return np.array(ranges, float).T


@dataclass(frozen=True)
class NegativeMiner:
    """For each of an anchor's top ``positives``, finds the top ``negatives`` that reach ``least_percent`` of its score.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a score is the inner product of those integers. More
    code ``layers`` prune more rows before exact scoring and do not affect the result. Each block holds about
    ``block_bytes`` of anchors, including their vectors and hits, and only one block at a time is collected and broadcast.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256
    layers: int = 4
    block_bytes: int = 32 << 20
    seed: int = 0

    def mine(self, vectors: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

        Both inputs have columns ``(vec_id, embedding, label)``. A positive has the anchor's label and a different id. A
        negative has a different label and scores no higher than the positive, so a positive scoring below 0 has none.
        Ties go to the smaller id. A row is dropped if its id, label or vector is null, if a component is null or not
        finite, or if its scaled norm is 2 ** 31 or more, as its scores could overflow 64 bits. Rows are deduplicated by
        id, keeping the vector that sorts first, and shorter vectors are zero-padded. Other columns are ignored, and an
        empty input returns no rows.
        """
        use_small_batches(vectors.sparkSession)
        vectors_df = self._usable(vectors)
        anchors_df = stash(self._usable(anchors))
        width = (
            vectors_df.select("vector")
            .union(anchors_df.select("vector"))
            .agg(F.max(size("vector")))
            .first()[0]
            or 1
        )
        quantiser = Quantiser.draw(width, self.layers, self.seed)
        encoded_df = stash(
            vectors_df.withColumn("coded", _quantise_vector_column(quantiser)).select(
                *vectors_df.columns, "coded.*"
            )
        )
        anchor_bytes = lit(
            width * _BYTES_PER_COMPONENT
            + self.positives * self.negatives * _BYTES_PER_HIT
        )
        block_dfs = [
            self._mine_block(encoded_df, quantiser, block)
            for block in iter_query_blocks(
                anchors_df, "id", anchor_bytes, self.block_bytes
            )
        ]
        return reduce(DataFrame.union, block_dfs).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        scaled = transform(
            "embedding", lambda component: component.cast("double") * self.scale
        )
        scaled_df = df.select(
            col("vec_id").cast("bigint").alias("id"), "label", scaled.alias("vector")
        )
        # This overflow check also rejects null, NaN and infinite components.
        fits_int64 = (
            aggregate(
                "vector", lit(0.0), lambda acc, component: acc + component * component
            )
            < 2.0**62
        )
        valid_df = scaled_df.where(col("label").isNotNull() & fits_int64)
        return deduplicate_by_key(
            valid_df.withColumn("vector", expr("transform(vector, x -> floor(x))")),
            "id",
            "vector",
        )

    def _mine_block(
        self, encoded_df: DataFrame, quantiser: Quantiser, anchors: pa.Table
    ) -> DataFrame:
        def search_top_k(
            windows: dict[int, list[tuple[int, int, int]]], k: int, same_label: bool
        ) -> DataFrame:
            anchors_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
                (anchors, windows)
            )
            hits_df = encoded_df.mapInArrow(
                partial(_search_shards, quantiser, anchors_broadcast, k, same_label),
                from_arrow_schema(_HITS_SCHEMA),
            )
            ranked_df = stash(
                top_k(hits_df, "score", "id", k, ["anchor_id", "positive_id"])
            )
            anchors_broadcast.destroy()
            return ranked_df

        unbounded_windows = {
            anchor_id: [(anchor_id, -_MAX_SCORE, _MAX_SCORE)]
            for anchor_id in anchors["id"].to_pylist()
        }
        negative_windows = defaultdict(list)
        for hit in search_top_k(
            unbounded_windows, self.positives, same_label=True
        ).collect():
            negative_windows[hit.anchor_id].append(
                (hit.id, -(-hit.score * self.least_percent // 100), hit.score)
            )
        return search_top_k(negative_windows, self.negatives, same_label=False)


def _quantise_vector_column(quantiser: Quantiser) -> Column:
    @arrow_udf("words binary, alignments binary, residual double")
    def encode(vectors: pa.Array) -> pa.Array:
        *layer_arrays, residuals = quantiser.encode(
            _to_matrix(vectors, quantiser.width)
        )
        packed = [
            RaggedArray(array.ravel(), np.full(len(array), array[0].size)).to_binary()
            for array in layer_arrays
        ]
        return pa.StructArray.from_arrays(
            [*packed, residuals], ["words", "alignments", "residual"]
        )

    return encode("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    mask = np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _build_shard(batch: pa.RecordBatch, quantiser: Quantiser) -> Shard:
    shape = (len(batch), len(quantiser.rotations))
    words = to_ragged_bytes(batch["words"]).values.view(np.uint64).reshape(*shape, -1)
    alignments = to_ragged_bytes(batch["alignments"]).values.view(float).reshape(shape)
    codes = BitCodes(words, alignments, np.asarray(batch["residual"]))
    return Shard(
        np.asarray(batch["id"]), _to_matrix(batch["vector"], quantiser.width), codes
    )


def _search_shards(
    quantiser: Quantiser, asked: Broadcast, k: int, same_label: bool, batches: Batches
) -> Batches:
    anchors, windows = asked.value
    keys = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), strict=True)
    searches = {
        (anchor_id, label): AnchorSearch(
            quantiser,
            vector,
            [ScoreWindow(*window) for window in windows[anchor_id]],
            k,
        )
        for (anchor_id, label), vector in zip(
            keys, _to_matrix(anchors["vector"], quantiser.width), strict=True
        )
        if anchor_id in windows
    }
    for batch in batches:
        shard = _build_shard(batch, quantiser)
        labels = np.asarray(batch["label"])
        for (anchor_id, label), search in searches.items():
            search.offer(
                shard,
                np.flatnonzero(
                    ((labels == label) == same_label) & (shard.ids != anchor_id)
                ),
            )
    hits = [
        (anchor_id, *hit)
        for (anchor_id, _), search in searches.items()
        for hit in search.hits()
    ]
    yield pa.record_batch(
        list(np.array(hits, np.int64).reshape(-1, len(_HITS_SCHEMA)).T),
        schema=_HITS_SCHEMA,
    )
