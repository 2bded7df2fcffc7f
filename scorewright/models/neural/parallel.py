"""Distributed training by parameter averaging (McDonald et al., 2010), and inference as a column expression.

Each task processes one shard of bounded size and returns one vector, so no rows leave the executors. A task is a
pure function of its shard and the epoch, so it can be retried if its executor is lost.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from scorewright.functions.probability import SEED
from scorewright.models.neural.network import adam_step
from scorewright.models.neural.objectives import Objective
from scorewright.models.training import repartition_into_shards, shard_count

# Pickle the task code by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Blocks = Iterator[np.ndarray]

# Maximum number of vectors summed by a single task or by the driver.
FAN_IN = 64

_VECTOR_SCHEMA = "vector array<double>"


@dataclass(frozen=True)
class TrainingSchedule:
    """Epoch count, batch size and learning rate schedule, independent of the dataset size.

    An epoch is one pass over every row, in mini-batches of ``batch_size``. The learning rate is constant for
    ``steady_epochs`` and then decays linearly.
    """

    epochs: int
    batch_size: int
    rate: float
    steady_epochs: int = 5
    momentum: float = 0.9

    def rate_in(self, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch."""
        return self.rate * min(
            1.0, (self.epochs - epoch) / max(1, self.epochs - self.steady_epochs)
        )

    def batches(self, blocks: Blocks, rng: np.random.Generator) -> list[np.ndarray]:
        """Shuffle a shard's rows into mini-batches for one epoch. Only the last batch can be smaller."""
        blocks = list(blocks)
        rows = rng.permutation(np.vstack(blocks)) if blocks else []
        return [
            rows[start : start + self.batch_size]
            for start in range(0, len(rows), self.batch_size)
        ]


@dataclass(frozen=True)
class Shards:
    """A pinned DataFrame of numeric vectors in ``count`` partitions."""

    rows: DataFrame
    size: int
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, value_cols: Sequence[Column | str]
    ) -> Shards:
        """Pack ``value_cols``, which must not contain nulls, into vectors and shard them. Scans ``rows`` twice."""
        num_rows = rows.count()
        vectors_df = rows.select(
            key, array(*value_cols).cast("array<float>").alias("vector")
        )
        num_shards = shard_count(num_rows, len(value_cols))
        return cls(
            repartition_into_shards(vectors_df, [key], num_shards).select("vector"),
            num_rows,
            num_shards,
        )

    def sum(self, work: Callable[[Blocks], np.ndarray]) -> np.ndarray:
        """Run ``work`` on the blocks of each shard and sum the resulting vectors by tree aggregation."""
        return tree_sum(
            self.rows.mapInArrow(partial(_run_task, work), _VECTOR_SCHEMA), self.count
        )


def tree_sum(vectors_df: DataFrame, num_partitions: int) -> np.ndarray:
    """Sum the ``vector`` column by tree aggregation. Expects one vector in each of ``num_partitions`` partitions."""
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        vectors_df = vectors_df.repartition(num_partitions).mapInArrow(
            _add_vectors, _VECTOR_SCHEMA
        )
    return _to_matrix(vectors_df.toArrow().column(0).combine_chunks()).sum(axis=0)


def train(
    shards: Shards, objective: Objective, schedule: TrainingSchedule, seed: int = SEED
) -> np.ndarray:
    """Return the trained weights. Adam's moment estimates are averaged with them and carry over between epochs."""
    weights = objective.initial_weights(np.random.default_rng(seed))
    state = np.stack([weights, 0 * weights, 0 * weights])
    steps_per_epoch = shards.size / shards.count / schedule.batch_size
    for epoch in range(schedule.epochs if shards.size else 0):
        run_epoch = partial(
            _train_on_shard,
            objective,
            schedule,
            seed,
            epoch,
            epoch * math.ceil(steps_per_epoch),
            state,
        )
        state = (
            (shards.sum(run_epoch) / shards.size)
            .astype(np.float32)
            .reshape(state.shape)
        )
    return state[0]


def applied(
    objective: Objective, weights: np.ndarray, input_cols: Sequence[Column | str]
) -> Column:
    """Return an array column with the trained network's outputs for ``input_cols``."""

    @arrow_udf("array<double>")
    def apply_network(vectors: pa.Array) -> pa.Array:
        return _to_vectors(
            objective.apply(weights.astype(np.float64), _to_matrix(vectors))
        )

    return apply_network(array(*input_cols).cast("array<double>"))


def _train_on_shard(
    objective: Objective,
    schedule: TrainingSchedule,
    seed: int,
    epoch: int,
    steps_done: int,
    state: np.ndarray,
    blocks: Blocks,
) -> np.ndarray:
    """Train one epoch on a shard and return the updated state, weighted by the shard's row count."""
    rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
    state = state.copy()
    batches = schedule.batches(blocks, rng)
    for step, batch in enumerate(batches, start=steps_done + 1):
        gradient = objective.gradient(state[0], batch, rng) * (
            len(batch) / schedule.batch_size
        )
        adam_step(state, gradient, step, schedule.rate_in(epoch), schedule.momentum)
    return state.astype(np.float64) * sum(map(len, batches))


def _run_task(
    work: Callable[[Blocks], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _to_record_batch(
        work(_to_matrix(batch.column(0)) for batch in batches if batch.num_rows)
    )


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_sums = [
        _to_matrix(batch.column(0)).sum(axis=0) for batch in batches if batch.num_rows
    ]
    if partial_sums:
        yield _to_record_batch(np.sum(partial_sums, axis=0))


def _to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([_to_vectors(vector.reshape(1, -1))], ["vector"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
