"""Publish the outputs of a run as Parquet, CSV, JSON and text."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.sinks.folders import SUCCESS_MARKER, list_committed_folders, next_folder
from tallyhouse.storage import stored, write_text

# RFC 4180, with whitespace trimming disabled so that cell values are preserved exactly.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

Record = dict[str, Any]


class Publication:
    """Context manager that writes a run's outputs to a new numbered folder under the output folder.

    Exiting the ``with`` block without an error commits the outputs, which then supersede those of the
    previous run. Readers never see a mix of two runs, and a failed run leaves the current outputs unchanged.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = next_folder(spark, output_dir, "run")

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            write_text(self.spark, self.path(SUCCESS_MARKER), "")

    def path(self, name: str) -> str:
        """Return the path of the output ``name`` in this run's folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return stored(df, self.path(name))

    def csv(self, name: str, df: DataFrame, quote_all: bool = False) -> DataFrame:
        """Write a folder of UTF-8 CSV files with headers and return a DataFrame that reads it back.

        Each file starts with a byte order mark (BOM), without which spreadsheet programs garble Chinese text.
        The BOM is omitted with ``quote_all``, as it would end up inside the first header's quotes.
        """
        first_col, *other_cols = df.columns
        output_df = (
            df if quote_all else df.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
        )
        output_df.write.options(**_CSV_DIALECT, quoteAll=quote_all).csv(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .options(**_CSV_DIALECT, multiLine=True)
            .csv(self.path(name))
        )

    def json(self, name: str, document: Record) -> None:
        """Write one JSON file."""
        write_json(self.spark, self.path(name), document)

    def text(self, name: str, lines: Iterable[str]) -> None:
        """Write one text file."""
        write_text(self.spark, self.path(name), "".join(f"{line}\n" for line in lines))

    def attach(self, name: str, df: DataFrame) -> Record:
        """Write a table of unbounded size as a Parquet attachment and return a reference for the JSON document."""
        relative_path = f"attachments/{name}"
        return {
            "stored_in": relative_path,
            "rows": self.table(relative_path, df).count(),
        }


def latest_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the folder of the latest committed run in ``output_dir``."""
    folders = list_committed_folders(spark, output_dir)
    if not folders:
        raise FileNotFoundError(f"No run has finished in {output_dir}.")
    return folders[-1]


def write_json(spark: SparkSession, path: str, document: Record) -> None:
    """Write ``document`` to a new pretty-printed JSON file."""
    write_text(
        spark,
        path,
        json.dumps(document, ensure_ascii=False, indent=2, default=str) + "\n",
    )


def as_records(df: DataFrame) -> list[Record]:
    """Collect rows as JSON-compatible dicts. Use only for reports whose size does not grow with order volume."""
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return [
        json.loads(text, parse_float=_round_significant)
        for (text,) in df.select(json_col).collect()
    ]


def as_record(df: DataFrame) -> Record | None:
    """Collect a DataFrame of at most one row as a JSON-compatible dict, or ``None`` if it is empty."""
    (record,) = as_records(df) or [None]
    return record


def _round_significant(number: str) -> float:
    """Round to 12 significant digits, as further digits vary with summation order. Tables keep full precision."""
    return float(f"{float(number):.12g}")
