"""Output directory management for job results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from scorewright.runtime import new_scratch_path
from scorewright.sources import folders
from scorewright.sources.csv_files import csv_writer

_logger = logging.getLogger(__name__)


class Output:
    """Write named outputs under one directory, which defaults to a new one in the shared scratch space.

    Writing to the same name overwrites that output, so jobs can be rerun. Other content is left untouched:
    the write fails if the target path already exists and was not written by a job.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        self._replace(name, df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def table_partition(
        self, name: str, df: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite the ``column=value`` partition of a Parquet table, even if ``df`` is empty."""
        self._replace(f"{name}/{column}={value:d}", df.write.format("parquet"))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as CSV, partitioned by the ``partition_by`` columns."""
        self._replace(
            name,
            csv_writer(df, partition_by).option("partitionOverwriteMode", "static"),
        )

    def csv_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Like :meth:`csv`, but overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._replace(
            name,
            csv_writer(df, partition_by).option("partitionOverwriteMode", "dynamic"),
        )

    def csv_partition(self, name: str, df: DataFrame, column: str, value: int) -> None:
        """Overwrite the ``column=value`` partition of a :meth:`csv_partitions` output, even if ``df`` is empty."""
        csv_writer(df).mode("overwrite").save(f"{self._claim(name)}/{column}={value:d}")

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report as CSV under ``reports/``."""
        self.csv(f"reports/{name}", df)

    def model(self, name: str, stage: MLWritable) -> None:
        """Save a fitted MLlib stage."""
        stage.write().overwrite().save(self._claim(name))

    def _replace(self, name: str, writer: DataFrameWriter) -> None:
        writer.mode("overwrite").save(self._claim(name))

    def _claim(self, name: str) -> str:
        """Mark the path for ``name`` as job-owned and return it; raise if it exists without an ownership marker."""
        path = self.path(name)
        marker_path = self.path(f"_claims/{name}.claim")
        if not folders.exists(self.spark, marker_path):
            if folders.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not the result of an earlier run, so it is not replaced"
                )
            folders.publish_text(self.spark, marker_path)
        _logger.info("writing %s", path)
        return path
