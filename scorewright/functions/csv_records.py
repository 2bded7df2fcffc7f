"""Strict parsing of single-line CSV records.

``from_csv`` tolerates stray quotes and accepts padded or non-ASCII numbers, which would let malformed records
through. The regexes use possessive quantifiers, so matching takes linear time and constant stack space
regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def split_record(line: Column) -> Column:
    """Split ``line`` into unquoted fields, or return null if it has a stray or unclosed quote."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null for anything else."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
