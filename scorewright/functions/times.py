"""Expressions for ``timestamp_ntz`` values. No result depends on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, when

DAYS_PER_YEAR = 365

_SECONDS_PER_DAY = 86_400
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def timestamp_literal(value: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal; a date without a time is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; return null for anything else, such as a database zero date."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of elapsed 24-hour periods, floored. ``datediff`` would count calendar days instead."""
    seconds = (end - start).cast("decimal(18, 6)").cast("double")
    return floor(seconds / _SECONDS_PER_DAY).cast("int")
