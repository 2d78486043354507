"""Column expressions for parsing delimited files held in a binary column.

Spark's CSV reader requires the same encoding, delimiter and header for every file it reads. Submitted files
vary in all three, so each file (one per row) is parsed with its own settings. Quoting follows RFC 4180.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.storage import Materialiser

UTF_8 = "utf-8"
GB18030 = "gb18030"

# Listed in priority order, which breaks ties when delimiters are equally frequent in the header line.
DELIMITERS = {"comma": ",", "tab": "\t", "semicolon": ";"}

# "<D>" is a placeholder for the delimiter. All quantifiers are possessive, so matching takes linear time and
# cannot overflow the stack on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^<D>\r\n]++|\r(?!\n))*+'
_QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:<D>{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def decode_content(
    files: DataFrame, materialise: Materialiser = lambda df: df
) -> DataFrame:
    """Decode ``content``, replacing it with ``bytes`` (the file size), ``encoding`` and ``text``.

    ``encoding`` and ``text`` are null unless the file is valid UTF-8 or GB18030. Only non-UTF-8 files go through
    the Python UDF. If ``materialise`` persists its input, the raw files are read and decoded only once, however
    often the result is used.
    """

    # Spark has no GB18030 decoder. A nested UDF is serialised with the job, so executors do not need this package.
    @F.pandas_udf("string")
    def decode_gb18030(contents: pd.Series) -> pd.Series:
        def decode(content: bytes) -> str | None:
            try:
                return content.decode(GB18030)
            except UnicodeDecodeError:
                return None

        return contents.map(decode, na_action="ignore")

    utf8_text = F.col("content").cast("string")
    is_utf8 = F.is_valid_utf8(utf8_text).eqNullSafe(True)
    files = materialise(
        files.withColumns(
            {"bytes": F.octet_length("content").cast("long"), "_is_utf_8": is_utf8}
        )
    )
    utf8_df = files.where("_is_utf_8").withColumns(
        {"text": utf8_text, "encoding": F.lit(UTF_8)}
    )
    # Mark the UDF nondeterministic so that Spark does not inline it into every filter and column that uses the text.
    non_utf8_df = files.where("NOT _is_utf_8").withColumn(
        "text", decode_gb18030.asNondeterministic()("content")
    )
    non_utf8_df = materialise(
        non_utf8_df.drop("content").withColumn(
            "encoding", F.when(F.isnotnull("text"), GB18030)
        )
    )
    decoded = utf8_df.drop("content").unionByName(non_utf8_df).drop("_is_utf_8")
    return decoded.withColumn("text", strip_bom(F.col("text")))


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def ends_in_quotes(line: Column, delimiter: str) -> Column:
    """Check whether a record's first line ends inside a quoted cell. A quote opens only at the start of a cell."""
    quoted_prefix = '"(?:[^"]++|"")*+'
    return line.rlike(
        rf'\A(?:(?:{quoted_prefix}"|(?!"))[^{delimiter}]*+{delimiter})*+{quoted_prefix}\z'
    )


def infer_delimiter(text: Column) -> Column:
    """Return the most frequent delimiter character in the first line."""
    first_line = F.substring_index(text, "\n", 1)
    candidates = [
        F.struct(
            F.regexp_count(first_line, F.lit(delimiter)),
            F.lit(-priority),
            F.lit(delimiter).alias("character"),
        )
        for priority, delimiter in enumerate(DELIMITERS.values())
    ]
    return F.greatest(*candidates)["character"]


def first_record(text: Column, delimiter: Column, skip_empty_lines: bool) -> Column:
    """Extract the text of the first record, which holds the headers."""
    prefix = r"\A(?:\r?\n)*+" if skip_empty_lines else r"\A"
    return F.call_function(
        "regexp_extract",
        text,
        _build_pattern(prefix + _RECORD_PATTERN, delimiter),
        F.lit(1),
    )


def records(text: Column, delimiter: Column) -> Column:
    """Split the text into records, skipping empty lines. A quoted line break does not end a record."""
    return F.array_remove(
        F.regexp_extract_all(text, _build_pattern(_RECORD_PATTERN, delimiter), 1), ""
    )


def cells(record: Column, delimiter: Column) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged."""
    raw_cells = F.regexp_extract_all(
        F.concat(delimiter, record),
        _build_pattern(f"<D>({_CELL_PATTERN})", delimiter),
        1,
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, delimiter)
    )


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def _build_pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<D>"), delimiter)
