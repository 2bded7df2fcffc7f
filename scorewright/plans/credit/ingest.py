"""Parse and ingest CSV lines from incoming applicant files."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnull, lit, transform, when

from scorewright.functions.csv_records import parse_number, split_record
from scorewright.functions.points import first_match
from scorewright.plans.credit.bins import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    TEXT_PREDICTORS,
)
from scorewright.runtime import pin, run_together
from scorewright.sources.outputs import Output
from scorewright.sources.stored_table import StoredTable
from scorewright.sources.tables import SCHEMAS, Tables

STATUS_OK = "ok"
FIELDS = ("row_id", "target", *PREDICTORS)
NULL_MARKERS = ("", "NA")

_FIELD_TYPES = {
    "row_id": "bigint",
    "target": "int",
    **dict.fromkeys(NUMERIC_PREDICTORS, "double"),
    **dict.fromkeys(TEXT_PREDICTORS, "string"),
}
_APPLICANT_SCHEMA = "line_id bigint, file_name string, " + ", ".join(
    map(" ".join, _FIELD_TYPES.items())
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into a ``status`` and typed fields, skipping headers and empty lines.

    The status is ``'bad_shape'`` for a stray quote or the wrong number of fields, ``'bad_id'`` for a missing or
    invalid ``row_id``, and ``'bad_value'`` if the target or a number cannot be parsed. The fields are null unless
    the status is ``'ok'``.
    """
    line = col("raw_line")
    records = lines.where((line != "") & ~line.startswith(f"{FIELDS[0]},"))
    tokenized = records.withColumn(
        "texts",
        transform(
            split_record(line), lambda token: when(~token.isin(*NULL_MARKERS), token)
        ),
    )
    raw_fields = {field: get("texts", index) for index, field in enumerate(FIELDS)}
    typed_fields = {
        "row_id": when(
            raw_fields["row_id"].rlike(r"\A[0-9]{1,18}\z"),
            raw_fields["row_id"].try_cast("bigint"),
        ),
        "target": when(
            raw_fields["target"].isin("0", "1"), raw_fields["target"].try_cast("int")
        ),
        **{field: parse_number(raw_fields[field]) for field in NUMERIC_PREDICTORS},
        **{field: raw_fields[field] for field in TEXT_PREDICTORS},
    }
    parse_failures = (
        raw_fields[field].isNotNull() & isnull(field)
        for field in ("target", *NUMERIC_PREDICTORS)
    )
    error_rules = [
        (~array_size("texts").eqNullSafe(len(FIELDS)), "bad_shape"),
        (isnull("row_id"), "bad_id"),
        (reduce(or_, parse_failures), "bad_value"),
    ]
    validated = tokenized.withColumns(typed_fields).withColumn(
        "status", first_match(error_rules, STATUS_OK)
    )
    is_ok = col("status") == STATUS_OK
    return validated.select(
        *lines.columns,
        "status",
        *(when(is_ok, col(field)).alias(field) for field in FIELDS),
    )


def quarantine_table(output: Output) -> StoredTable:
    """Return the quarantine table, which holds the raw lines that failed parsing and the failure reason."""
    return StoredTable(
        output.spark,
        output.path("quarantine"),
        f"{SCHEMAS['credit_file_lines']}, status string",
    )


def credit_file_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming applicant lines into a typed table and quarantine the invalid ones.

    Ingestion is incremental: lines stored by an earlier run are skipped, so the job can run whenever files arrive.
    """
    output = Output(spark, output_dir)
    applicants = StoredTable(spark, output.path("applicants"), _APPLICANT_SCHEMA)
    quarantine = quarantine_table(output)

    def read_ingested_lines() -> DataFrame:
        accepted = applicants.read().withColumn("status", lit(STATUS_OK))
        return accepted.unionByName(quarantine.read(), allowMissingColumns=True)

    new_lines = Tables(spark, input_dir, strict=True).credit_lines.join(
        read_ingested_lines(), "line_id", "left_anti"
    )
    parsed = pin(parse_lines(new_lines))
    is_ok = col("status") == STATUS_OK
    run_together(
        spark,
        [
            partial(applicants.upsert, parsed.where(is_ok)),
            partial(quarantine.upsert, parsed.where(~is_ok)),
        ],
    )
    return read_ingested_lines().select("line_id", "file_name", "status", *FIELDS)
