"""Numeric parsing for exported text. Unparseable values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import WHITESPACE_CHARS, padded

_PLAIN_INTEGER_PATTERN = r"\A-?+\d++\z"
_PLAIN_NUMBER_PATTERN = r"\A-?+\d++\.?+\d*+\z"
_NUMBER_PATTERN = padded(r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)")

# Currency symbols, thousands separators and units to strip before parsing.
_MONEY_STRIP_CHARS = "¥,元"
_UPLOAD_STRIP_CHARS = "¥￥$€£,元天"


def plain_number(cell: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding whitespace.

    Stricter than a cast, which would also accept ``19.9f``, ``NaN`` or ``0x1p3``.
    """
    return _parse_finite_number(cell, cell)


def money(cell: Column) -> Column:
    """Parse a number with an optional yuan sign and thousands separators, such as ``¥ 1,299.50``."""
    return _parse_finite_number(cell, F.translate(cell, _MONEY_STRIP_CHARS, ""))


def lenient_number(cell: Column) -> Column:
    """Parse a number, ignoring currency symbols, commas, day units and whitespace. Units are not converted."""
    return _parse_finite_number(
        cell, F.translate(cell, _UPLOAD_STRIP_CHARS + WHITESPACE_CHARS, "")
    )


def whole_count(cell: Column) -> Column:
    """Parse a number and truncate it toward zero, returning 0 if it is unparseable or overflows 64 bits."""
    # Cast plain integers directly, since going through a double would lose precision beyond 2**53.
    is_plain_integer = cell.rlike(_PLAIN_INTEGER_PATTERN)
    truncated = _parse_double(cell, cell).try_cast("decimal(38, 18)").try_cast("long")
    return F.coalesce(
        F.when(is_plain_integer, cell.try_cast("long")).otherwise(truncated), F.lit(0)
    )


def _parse_finite_number(cell: Column, stripped: Column) -> Column:
    value = _parse_double(cell, stripped)
    # x - x == 0 only for finite values. The repeated reference also triggers subexpression elimination,
    # so Spark parses the cell only once.
    return F.when(value - value == 0, value)


def _parse_double(cell: Column, stripped: Column) -> Column:
    # Most values are plain numbers that need no cleaning.
    fast_path = F.when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell)
    return fast_path.when(
        stripped.rlike(_NUMBER_PATTERN), F.regexp_extract(stripped, _NUMBER_PATTERN, 1)
    ).cast("double")
