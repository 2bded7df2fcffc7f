"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "member_id_sheet": "line_no bigint, id_1 bigint, id_2 bigint, id_3 bigint, id_4 bigint",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def column_types(table: str) -> dict[str, str]:
    """Return the declared type of each column of an input table."""
    return dict(column.split() for column in ALL_SCHEMAS[table].split(","))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of ``table``. Columns missing from a row are written as null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types(table).items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``directory`` and return its path. Omitted tables are written empty."""
    for table in ALL_SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def read_rows(input_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples in a deterministic order."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB and return the column names and sorted rows."""
    connection = duckdb.connect()
    for table in ALL_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), _sort_rows(result.fetchall())


def run_sql_to_pandas(sql: str, input_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB and return the result as a pandas DataFrame."""
    columns, rows = run_sql(sql, input_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of ``sql``, within floating-point tolerance."""
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df: DataFrame, expected: list[tuple], tolerance: float = 1e-8) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, _sort_rows(expected), strict=True):
        assert actual_row == tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in expected_row
        )


def read_csv_rows(directory: Path | str) -> list[dict]:
    """Read all CSV files under ``directory`` in path order, using Python's ``csv`` module."""
    assert Path(directory).is_dir()
    records = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
