"""Distributed connected components, using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from scorewright.llm.arrays import Batches, columns_to_numpy
from scorewright.operators.joins import lookup_join
from scorewright.runtime import ScratchTables

LINKS_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(id, component)`` for every id connected to a smaller id by the ``(left, right)`` edges.

    ``component`` is the smallest reachable id. Edges are directed from the larger id to the smaller, so the hub of
    a large component is never a shuffle key. Each iteration reduces every partition's edges to star graphs, then
    redirects each edge to its target's smallest parent (Kiveris et al., 2014). The number of iterations is
    logarithmic in the longest path. Each is checkpointed to shared storage and deleted once the next is written.
    """
    directed_df = edges_df.select(
        greatest("left", "right").alias("id"), least("left", "right").alias("component")
    )
    parents_df = directed_df.where("id <> component")
    num_partitions = max(1, math.ceil(parents_df.count() / links_per_task))
    merge_edges = partial(_merge_links_task, 2 * links_per_task)
    scratch = ScratchTables(edges_df.sparkSession)
    while True:
        parents_df = scratch.replace(
            parents_df.repartition(num_partitions, "id").mapInArrow(
                merge_edges, "id bigint, component bigint"
            )
        )
        if _are_disjoint_stars(parents_df):
            return parents_df
        min_parents_df = (
            parents_df.groupBy("id").agg(F.min("component")).toDF("component", "onward")
        )
        joined_df = lookup_join(parents_df, min_parents_df, ["component"], "id")
        parents_df = joined_df.select(
            "id", coalesce("onward", "component").alias("component")
        )


def _are_disjoint_stars(parents_df: DataFrame) -> bool:
    """Check for convergence: every source node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = parents_df.select(
        posexplode(array("id", "component")).alias("is_target", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("uses"), F.min("is_target").alias("only_target")
    )
    return degrees_df.where("uses > 1 AND only_target = 0").count() == 0


def _merge_links_task(most_links: int, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_links:
            yield _compute_local_components(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _compute_local_components(pa.concat_batches(buffer))


def _compute_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(columns_to_numpy(edges, ["id", "component"])),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"id": nodes[is_leaf], "component": nodes[roots[is_leaf]]})
