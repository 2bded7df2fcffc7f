"""Streaming file I/O for tasks, on storage shared by all executors: HDFS, S3, GCS or a mounted folder."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scorewright.runtime import get_shuffle_partitions
from scorewright.sources import folders

T = TypeVar("T")


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be new or empty, and return its fully qualified URI."""
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves identically on every node."""
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in ``folder`` matching ``pattern``, evenly partitioned. No content is read."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select("path").repartition(get_shuffle_partitions(spark))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A task retry overwrites the same destination."""
    file_system, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def split_into_files(
    items: Iterable[tuple[int, T]], file_size: int
) -> Iterator[tuple[str, Iterator[T]]]:
    """Split a task's ``(size, item)`` pairs into files of about ``file_size``, with names that sort in input order.

    An item of size 0 stays in the same file as the previous item.
    """

    def assign_file_indices() -> Iterator[tuple[int, T]]:
        file_index, current_size = 0, 0
        for size, item in items:
            if size and current_size >= file_size:
                file_index, current_size = file_index + 1, 0
            current_size += size
            yield file_index, item

    for file_index, group in groupby(assign_file_indices(), itemgetter(0)):
        yield f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}", map(
            itemgetter(1), group
        )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), address.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))
