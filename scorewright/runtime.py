"""Spark runtime utilities: shared scratch storage, reliable checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright.sources import folders

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="scorewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that partitioning and row order survive executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table is columnar, so later reads benefit from column pruning and the
    planner has accurate size statistics.
    """
    return _materialize_at(
        new_scratch_path(rows.sparkSession, "stash"), rows, partition_by
    )


class ScratchTables:
    """Context manager that deletes scratch tables after use, so they do not accumulate in long loops.

    Only tables written by this instance are deleted, either by :meth:`replace` or on leaving the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: list[str] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove_oldest(len(self._written))

    def stash(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` like :func:`stash` and track the table for cleanup."""
        return _materialize_at(self.folder(), rows, partition_by)

    def folder(self) -> str:
        """Return a unique scratch path that is cleaned up along with the tables."""
        self._written.append(path := new_scratch_path(self._spark, "stash"))
        return path

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the earlier tables, and then delete those tables."""
        materialized_df = self.stash(rows)
        self._remove_oldest(len(self._written) - 1)
        return materialized_df

    def _remove_oldest(self, count: int) -> None:
        for _ in range(count):
            file_system, hadoop_path = folders.resolve_hadoop_path(
                self._spark, self._written.pop(0)
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def _materialize_at(path: str, rows: DataFrame, partition_by: str | None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    file_system, hadoop_path = folders.resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_together(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    On failure, pending actions are cancelled and the exception is raised once the running actions finish.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as fitted coefficients, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
