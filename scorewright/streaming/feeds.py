"""Incremental file ingestion in micro-batches with exactly-once processing."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from scorewright.runtime import session_defaults
from scorewright.sources import folders
from scorewright.sources.csv_files import EXPORTED_CSV_OPTIONS
from scorewright.sources.outputs import Output
from scorewright.sources.tables import SCHEMAS, Tables

FILES_PER_BATCH = 1000

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A single stream over an input table and its landing directory, with a shared checkpoint and state."""

    rows: DataFrame
    output: Output

    @classmethod
    def open(
        cls,
        tables: Tables,
        table: str,
        output: Output,
        landing_dir: str | None,
        files_per_batch: int,
    ) -> Feed:
        """Stream the files in ``table`` and ``landing_dir`` that earlier runs on ``output`` have not processed.

        Files are tracked by path, so new rows must arrive in new files. The landing directory defaults to
        ``landing`` in the output directory and need not exist yet.
        """
        spark, is_csv = tables.spark, tables.is_csv(table)
        table_format = "csv" if is_csv else "parquet"
        if not folders.exists(spark, tables.path(table, table_format)):
            raise FileNotFoundError(tables.path(table))
        if {"backfill", "arrivals"} & set(
            folders.entries(spark, output.path("progress"))
        ):
            raise ValueError(
                f"{output.folder} tracks stored rows and arrivals apart; start a new output folder"
            )

        def read_stream(path: str, file_format: str, options: dict) -> DataFrame:
            # By default Spark ignores files more than a week older than the newest one it has seen.
            reader = spark.readStream.options(
                maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **options
            )
            return reader.load(_to_glob_pattern(path), file_format, SCHEMAS[table])

        table_stream = read_stream(
            tables.path(table, table_format),
            table_format,
            EXPORTED_CSV_OPTIONS if is_csv else {},
        )
        return cls(
            table_stream.union(
                read_stream(landing_dir or output.path("landing"), "parquet", {})
            ),
            output,
        )

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a new feed with ``transform`` applied to the stream."""
        return replace(self, rows=transform(self.rows))

    def catch_up(self, process_batch: Callable[[DataFrame, str], None]) -> None:
        """Process all available data, then stop.

        ``process_batch`` receives each micro-batch and its name. After a crash Spark replays the last batch
        under the same name, which lets a ``StoredTable`` skip it if it was already committed.
        """
        writer = (
            self.rows.writeStream.foreachBatch(
                lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
            )
            .outputMode("update")
            .option("checkpointLocation", self.output.path("progress"))
            .trigger(availableNow=True)
        )
        with session_defaults(self.output.spark, _ROCKSDB_STATE_CONF):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``. The file stream source accepts a single file only as a glob."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)
