"""Mixed-format timestamp parsing and date arithmetic.

Exports carry no time zone, so everything here is ``timestamp_ntz`` and ignores the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import WHITESPACE_PATTERN, empty_as_null, padded

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SPREADSHEET_EPOCH = date(1899, 12, 30)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DELIMITED_DATETIME_PATTERN = padded(
    rf"({_YEAR_PATTERN}([-/])\d\d?\2\d\d?(?:[ T]\d\d?:\d\d(?::\d\d)?)?)"
)
_DELIMITED_DATETIME_PREFIX_PATTERN = rf"\A{WHITESPACE_PATTERN}*+({_YEAR_PATTERN}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d?:\d\d?(?::\d\d?)?)?)"
_COMPACT_DATE_PATTERN = padded(rf"({_YEAR_PATTERN})(\d\d)(\d\d)")
# Spreadsheet serial dates strictly between 40000 and 60000 (years 2009 to 2064).
_SERIAL_DATE_PATTERN = padded(r"(?!40000(?!\.\d*[1-9]))([45]\d{4})(?:\.\d+)?")


def sheet_time(cell: Column) -> Column:
    """Parse a timestamp like ``2024-6-1 9:05``, ``2024/06/01``, ``20240601`` or ``45444``; return null otherwise."""
    serial_number = F.regexp_extract(cell, _SERIAL_DATE_PATTERN, 1).try_cast("int")
    serial_date = F.when(
        cell.rlike(_SERIAL_DATE_PATTERN),
        F.date_add(date_literal(SPREADSHEET_EPOCH), serial_number),
    )
    iso_text = F.coalesce(
        _normalise_delimited_datetime(cell, _DELIMITED_DATETIME_PATTERN),
        _normalise_compact_date(cell),
        serial_date.cast("string"),
    )
    return iso_text.try_cast("timestamp_ntz")


def lenient_time(cell: Column) -> Column:
    """Parse ``yyyyMMdd`` or a leading date and optional time, ignoring fractional seconds and time zone suffixes."""
    return F.coalesce(
        _normalise_delimited_datetime(cell, _DELIMITED_DATETIME_PREFIX_PATTERN),
        _normalise_compact_date(cell),
    ).try_cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal, built from a string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def day_of(time_col: str) -> Column:
    """Return the date part of a timestamp column."""
    return F.col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Format a timestamp or date column as ``yyyy-MM``."""
    return F.substring(day_of(time_col).cast("string"), 1, 7)


def epoch_seconds(time_col: str) -> Column:
    """Return wall-clock seconds since 1970-01-01."""
    return (F.col(time_col) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``."""
    return (F.col(end_col) - F.col(start_col)).cast("long")


def days_between(start_col: str, end_col: str) -> Column:
    """Return elapsed 24-hour days, rounded down: 23 hours is 0 and minus one hour is -1."""
    return F.floor(seconds_between(start_col, end_col) / SECONDS_PER_DAY)


def _normalise_delimited_datetime(cell: Column, pattern: str) -> Column:
    return F.replace(
        empty_as_null(F.regexp_extract(cell, pattern, 1)), F.lit("/"), F.lit("-")
    )


def _normalise_compact_date(cell: Column) -> Column:
    return F.when(
        cell.rlike(_COMPACT_DATE_PATTERN),
        F.regexp_replace(cell, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )
