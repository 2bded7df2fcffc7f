"""Executor-side conversions between Arrow batches and flat NumPy arrays, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
# Word tokenisation needs about 30 times the text size in working memory.
WORD_SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: the first ``counts[0]`` values are row 0, and so on."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end]
            for start, end in pairwise(counts_to_offsets(self.counts).tolist())
        ]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, which may contain duplicates."""
        counts = self.counts[indices]
        return RaggedArray(
            self.values[concat_ranges(counts_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(
            self.values[indices],
            np.diff(np.searchsorted(indices, counts_to_offsets(self.counts))),
        )

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within the row."""
        sorted_rows = RaggedArray(self.values.copy(), self.counts)
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[counts_to_offsets(self.counts)] = True
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        return self.tally()[0]

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(self.counts), pa.int32()), self.values
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        return binary_array(
            self.values, counts_to_offsets(self.counts) * self.values.itemsize
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_ragged_bytes(array: pa.Array) -> RaggedArray:
    """Convert a string or binary array to a ragged array of bytes; nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert a string array with no nulls to a ragged array of Unicode code points."""
    code_points = np.frombuffer(
        to_ragged_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray(code_points, pc.utf8_length(texts).to_numpy().astype(np.int64))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets``, without copying the data."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def slice_by_bytes(array: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_bytes`` each over a string or binary array. Values are never split."""
    starts = counts_to_offsets(pc.binary_length(array).fill_null(0).to_numpy())[:-1]
    return find_equal_runs(starts // target_bytes)


def find_equal_runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows that are equal in all ``columns``."""
    boundaries = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(columns[0])])
        if end > start
    ]


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [np.asarray(batch[name]) for name in names]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a byte limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    slice_bytes: int = WORD_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in size-bounded slices with nulls replaced by empty strings."""
    use_small_batches(SparkSession.active())

    @arrow_udf(return_type)
    def from_text(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )
        release_memory()
        return results

    return from_text(text_col)
