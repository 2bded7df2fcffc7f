"""Read and write a tokenised corpus as Simple-8b encoded binary files, sorted by ascending ``doc_id``.

Every number in a ``.s8b`` file is a little-endian 64-bit integer. A file has four sections:

1. data: the encoded words of all blocks;
2. block index: each block's end offset in words and in token ids;
3. document index: each document's ``doc_id`` and end offset in token ids;
4. footer: the block count, document count, escape threshold and magic bytes ``S8BTOK01``.

The ``manifest`` Parquet table in the same folder records each file's ``doc_id`` range and token offset in the corpus.
It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewright.llm import simple8b
from scorewright.llm.arrays import (
    SLICE_BYTES,
    Batches,
    RaggedArray,
    to_ragged_bytes,
    counts_to_offsets,
    find_equal_runs,
    slice_by_bytes,
    use_small_batches,
)
from scorewright.llm.files import (
    qualify_path,
    create_empty_folder,
    open_file,
    publishing,
    split_into_files,
)
from scorewright.llm.packing import assemble_sequences
from scorewright.llm.tokens import ID_BYTES, ID_TYPE, SharedTokenizer
from scorewright.operators.ranking import with_running_totals
from scorewright.runtime import get_shuffle_partitions, stash

IDS_PER_BLOCK = 512
IDS_PER_FILE = 1 << 27

_MAGIC = b"S8BTOK01"
_FOOTER_FORMAT = "<3q8s"
_NUMBER_BYTES = 8
_FULL_DOC_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    file_ids: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenise each ``text``, write its ids plus the EOS id to a new ``folder``, and return the manifest.

    Null text is treated as empty. Rows with duplicate ``doc_id`` values are all written, sorted by text; rows with a
    null ``doc_id`` cannot be ordered and are dropped. Other columns are ignored, and empty input gives an empty
    manifest. Output rolls over to a new file after about ``file_ids`` token ids.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return _write_files(sorted_df, tokenizer.encode, folder, file_ids)


def write_sequence_files(
    packed_df: DataFrame, folder: str, file_ids: int = IDS_PER_FILE
) -> DataFrame:
    """Assemble packed chunks into training sequences, write them to a new ``folder``, and return the manifest.

    Each sequence is stored as a document, with its ``sequence_id`` as ``doc_id``. The token ids are shuffled once.
    """
    use_small_batches(packed_df.sparkSession)
    sequences_df = assemble_sequences(
        packed_df.repartitionByRange("sequence_id")
    ).selectExpr("sequence_id AS doc_id", "ids")
    return _write_files(
        sequences_df.sortWithinPartitions("doc_id"), iter, folder, file_ids
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] = _FULL_DOC_ID_RANGE
) -> DataFrame:
    """Read the ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` of each stored document.

    ``doc_ids`` filters to an inclusive range; only the files and blocks that overlap it are read.
    """
    folder = qualify_path(spark, folder)
    overlaps_range = (col("last_doc_id") >= doc_ids[0]) & (
        col("first_doc_id") <= doc_ids[1]
    )
    files_df = (
        spark.read.parquet(f"{folder}/manifest")
        .where(overlaps_range)
        .select("file", "start")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return files_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_task, folder, doc_ids), schema
    )


class TokenFile:
    """Random-access reader for an open ``.s8b`` file. Document ``i`` spans token offsets ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        n_blocks, n_docs, self.escape_from, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_end = footer_offset // _NUMBER_BYTES
        index = self._numbers(
            index_end - 2 * (n_blocks + n_docs), index_end, "<i8"
        ).reshape(-1, 2)
        self.block_words, self.block_ids = np.vstack([[0, 0], index[:n_blocks]]).T
        self.doc_ids = index[n_blocks:, 0]
        self.bounds = np.append(0, index[n_blocks:, 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the offset range ``[start, end)``."""
        first_block = np.searchsorted(self.block_ids, start, "right") - 1
        block_range = slice(first_block, np.searchsorted(self.block_ids, end) + 1)
        word_bounds = self.block_words[block_range]
        id_bounds = self.block_ids[block_range]
        words = RaggedArray(
            self._numbers(word_bounds[0], word_bounds[-1], "<u8"), np.diff(word_bounds)
        )
        ids = simple8b.decode(words, np.diff(id_bounds), self.escape_from)
        return ids[start - id_bounds[0] : end - id_bounds[0]].astype(
            ID_TYPE, copy=False
        )

    def _numbers(self, start: int, end: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self.file.read_at((end - start) * _NUMBER_BYTES, start * _NUMBER_BYTES),
            dtype,
        )


def _write_files(
    sorted_df: DataFrame,
    encode: Callable[[Batches], Batches],
    folder: str,
    file_ids: int,
) -> DataFrame:
    """Convert sorted rows to ``(doc_id, ids)`` with ``encode``, write the token files, then write the manifest."""
    spark = sorted_df.sparkSession
    folder = create_empty_folder(spark, folder)
    schema = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
    files_df = stash(
        sorted_df.mapInArrow(partial(_write_task, encode, folder, file_ids), schema)
    )
    start_offset = col("running_n_tokens") - col("n_tokens")
    manifest_df = with_running_totals(files_df, ["file"], ["n_tokens"]).select(
        *files_df.columns, start_offset.alias("start")
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _write_task(
    encode: Callable[[Batches], Batches], folder: str, file_ids: int, batches: Batches
) -> Batches:
    chunk_bytes = min(SLICE_BYTES, file_ids * ID_BYTES)
    chunks = (
        batch[chunk]
        for batch in encode(batches)
        for chunk in slice_by_bytes(batch["ids"], chunk_bytes)
    )
    for name, file_batches in split_into_files(
        ((chunk["ids"].total_values_length, chunk) for chunk in chunks),
        file_ids * ID_BYTES,
    ):
        with publishing(f"{folder}/{name}.s8b") as stream:
            file_stats = _write_file(stream, file_batches)
        yield pa.RecordBatch.from_pylist([{"file": f"{name}.s8b", **file_stats}])


def _write_file(
    stream: pa.NativeFile, batches: Iterable[pa.RecordBatch]
) -> dict[str, int]:
    block_sizes, doc_sizes = [], []
    for batch in batches:
        id_bytes = to_ragged_bytes(batch["ids"])
        ids = id_bytes.values.view(ID_TYPE)
        blocks = RaggedArray(
            ids, np.diff(np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids)))
        )
        words = simple8b.encode(blocks)
        stream.write(words.values.astype("<u8", copy=False))
        block_sizes.append(np.column_stack([words.counts, blocks.counts]))
        doc_sizes.append(
            np.column_stack([batch["doc_id"].to_numpy(), id_bytes.counts // ID_BYTES])
        )
    block_index = np.vstack(block_sizes).cumsum(axis=0)
    doc_index = np.vstack(doc_sizes)
    doc_index[:, 1] = counts_to_offsets(doc_index[:, 1])[1:]
    stream.write(np.vstack([block_index, doc_index]).astype("<i8").tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT,
            len(block_index),
            len(doc_index),
            simple8b.ESCAPE_THRESHOLD,
            _MAGIC,
        )
    )
    return {
        "first_doc_id": doc_index[0, 0],
        "last_doc_id": doc_index[-1, 0],
        "n_docs": len(doc_index),
        "n_tokens": doc_index[-1, 1],
        "n_bytes": stream.tell(),
    }


def _read_task(folder: str, doc_ids: tuple[int, int], batches: Batches) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{manifest_row['file']}") as file:
            reader = TokenFile(file)
            matching_idx = np.flatnonzero(
                (reader.doc_ids >= doc_ids[0]) & (reader.doc_ids <= doc_ids[1])
            )
            for chunk in find_equal_runs(
                reader.bounds[matching_idx] * ID_BYTES // SLICE_BYTES
            ):
                doc_idx = matching_idx[chunk]
                starts, ends = reader.bounds[doc_idx], reader.bounds[doc_idx + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_idx],
                        "start": manifest_row["start"] + starts,
                        "n_tokens": ends - starts,
                        "ids": RaggedArray(
                            reader.ids(starts[0], ends[-1]), ends - starts
                        ).to_binary(),
                    }
                )
