"""Text trimming and normalisation. "Whitespace" always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import UNKNOWN

# The characters with the Unicode property White_Space, and the same set as a Java regex class.
WHITESPACE_CHARS = (
    " \t\n\v\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def padded(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z"


def trimmed(cell: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(cell, F.lit(WHITESPACE_CHARS))


def empty_as_null(cell: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(cell, F.lit(""))


def trimmed_or_null(cell: Column | str) -> Column:
    """Trim the value, returning null if it is blank."""
    return empty_as_null(trimmed(cell))


def product_key(name: Column | str) -> Column:
    """Lowercase a product name and remove its whitespace so that name variants compare equal."""
    return F.lower(F.regexp_replace(name, f"{WHITESPACE_PATTERN}+", ""))


def header_key(header: Column | str) -> Column:
    """Lowercase a column header and remove whitespace, underscores, hyphens, parentheses and colons."""
    return F.regexp_replace(F.lower(header), rf"[{WHITESPACE_PATTERN}_\-():（）：]", "")


def is_known(dimension: str) -> Column:
    """Check that a dimension is not the ``UNKNOWN`` placeholder. Null input yields null, which filters treat as false."""
    return F.col(dimension) != UNKNOWN
