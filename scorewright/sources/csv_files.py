"""CSV readers and writers that round-trip strings losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Use RFC 4180 quoting and disable trimming, since leading and trailing whitespace is significant in names.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_SEPARATOR = "\n"
_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    **_DIALECT_OPTIONS,
}

# Reader options for UTF-8 CSV exported by other tools: any line ending, with NA or an empty field read as null.
EXPORTED_CSV_OPTIONS = {"nullValue": "NA", **_READ_OPTIONS}

# Spark reads "" as null unless nullValue is set to something else. This Unicode noncharacter is never
# written, so an unquoted empty field is read as null and a quoted one as an empty string.
_NULL_SENTINEL = chr(0xFFFF)

# Multiline CSV files are not splittable, so file size determines the size of a read task.
_ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header. The caller sets the save mode and calls ``save``."""
    writer = df.write.format("csv").options(
        maxRecordsPerFile=_ROWS_PER_FILE, lineSep=_LINE_SEPARATOR, **_DIALECT_OPTIONS
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_empty_text: bool = True
) -> DataFrame:
    """Read a directory written by :func:`csv_writer`, failing on a header mismatch or malformed record."""
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema, lineSep=_LINE_SEPARATOR, nullValue=null_value
    )


def read_exported_csv(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read CSV exported by another tool. Without a schema, all columns in the header are read as strings."""
    return spark.read.options(**EXPORTED_CSV_OPTIONS).csv(path, schema)
