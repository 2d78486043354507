"""Read a single export of any size from a path: a CSV file, a folder of part files, or a workbook.

The result has a string column for each field in the export, and a ``row_no`` in file order.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import BYTE_ORDER_MARK, empty_as_null
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.schema import DETAIL_OPTIONAL, DETAIL_REQUIRED, ORDER_LEVEL_REQUIRED
from tallyhouse.sources import delimited, workbooks
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.lines import with_row_numbers, merge_multiline_records
from tallyhouse.sources.order_files import load_files
from tallyhouse.sources.spellings import DETAIL, ORDER_LEVEL
from tallyhouse.storage import stored

TEXT_SUFFIXES = (".csv", ".tsv", ".txt")
WORKBOOK_SUFFIX = ".xlsx"


@dataclass(frozen=True)
class CsvExport:
    """A delimited export with its detected encoding, delimiter and headers. Records are not parsed until read."""

    spark: SparkSession
    path: str
    options: dict[str, str | bool]
    headers: list[str]

    @classmethod
    def inspect(cls, spark: SparkSession, path: str) -> "CsvExport":
        """Infer the reader options and headers for ``path``. GB18030 requires ``spark.sql.legacy.javaCharsets``."""
        lines = spark.read.text(path)
        line = F.make_valid_utf8("value")
        if (
            first_row := lines.filter("value != ''")
            .select(delimited.infer_delimiter(line))
            .first()
        ) is None:
            raise ValueError(f"{path} is empty.")
        (delimiter,) = first_row
        is_utf8, is_multiline = lines.agg(
            F.bool_and(F.is_valid_utf8("value")),
            F.bool_or(delimited.ends_in_quotes(line, delimiter)),
        ).first()
        encoding = delimited.UTF_8 if is_utf8 else delimited.GB18030
        options = {
            "encoding": encoding,
            "sep": delimiter,
            "multiLine": is_multiline,
            "escape": '"',
        }
        headers = [
            header or ""
            for header in spark.read.options(**options).csv(path).first() or ()
        ]
        headers = [header.lstrip(BYTE_ORDER_MARK) for header in headers]
        return cls(spark, path, options, headers)

    def fields(self, aliases: HeaderAliases, profile: str) -> list[str | None]:
        """Return the field that each column maps to in ``profile``, or ``None`` where unmatched."""
        headers_df = self.spark.range(1).select(
            F.lit(self.headers).cast("array<string>").alias("headers")
        )
        return aliases.with_fields(headers_df, fields=profile).first().fields

    def read(self, aliases: HeaderAliases, profile: str) -> DataFrame:
        """Read the records using the field names of ``profile`` and materialise them for downstream reuse.

        If several columns map to one field, detail sheets use the leftmost; other profiles raise ``ValueError``.
        """
        fields = self.fields(aliases, profile)
        duplicate_fields = {
            field for field, count in Counter(fields).items() if field and count > 1
        }
        if duplicate_fields and profile != DETAIL:
            conflicting_headers = [
                header
                for header, field in zip(self.headers, fields)
                if field in duplicate_fields
            ]
            raise ValueError(
                f"{self.path} has several columns for one field: {', '.join(conflicting_headers)}"
            )
        positions = {field: fields.index(field) for field in fields if field}
        return stored(
            self._read_by_lines(positions)
            if self.options["multiLine"]
            else self._read_as_csv(positions)
        )

    def _read_as_csv(self, positions: dict[str, int]) -> DataFrame:
        # Spark renames blank and duplicate headers, so it can validate part file headers only if there are none.
        has_unique_headers = len(
            {header.lower() for header in self.headers if header}
        ) == len(self.headers)
        reader = self.spark.read.options(
            **self.options, header=True, enforceSchema=not has_unique_headers
        )
        records = reader.csv(self.path)
        return with_row_numbers(
            records,
            [
                F.col(_quote_identifier(records.columns[pos])).alias(field)
                for field, pos in positions.items()
            ],
        )

    def _read_by_lines(self, positions: dict[str, int]) -> DataFrame:
        """Read multiline CSV in parallel splits, as Spark's CSV reader would use a single task per file."""
        scan = self.spark.read.text(self.path, lineSep="\n")
        delimiter = self.options["sep"]
        text = delimited.strip_bom(
            F.decode(F.col("value").cast("binary"), self.options["encoding"])
        )
        records = merge_multiline_records(
            with_row_numbers(scan, [text.alias("value"), "_metadata.file_path"]),
            delimiter,
        )
        record = F.regexp_replace("value", r"\r\z", "")
        cells = delimited.cells(record, F.lit(delimiter)).alias("cells")
        records = stored(
            records.filter(record != "").select(
                F.col("row_no").alias("line_no"), "file_path", cells
            )
        )

        header_lines = records.groupBy("file_path").agg(
            F.min("line_no").alias("line_no")
        )
        if (
            records.join(header_lines, "line_no", "left_semi")
            .select("cells")
            .distinct()
            .count()
            > 1
        ):
            raise ValueError(f"The parts of {self.path} have different headers.")
        field_cols = [
            empty_as_null(F.get("cells", pos)).alias(field)
            for field, pos in positions.items()
        ]
        data_rows = records.join(header_lines, "line_no", "left_anti").select(
            "line_no", *field_cols
        )
        return with_global_rank(data_rows, ["line_no"], "row_no").select(
            "row_no", *positions
        )


def read_orders(
    spark: SparkSession, path: str, aliases: HeaderAliases
) -> tuple[str, DataFrame]:
    """Return the profile and rows of the export at ``path``, trying the detail profile before order-level."""
    normalised_path = path.rstrip("/").lower()
    if normalised_path.endswith(WORKBOOK_SUFFIX):
        return _read_workbook(spark, path, aliases)
    if not normalised_path.endswith(TEXT_SUFFIXES):
        raise ValueError(
            f"{path} is neither delimited text nor an {WORKBOOK_SUFFIX} workbook."
        )
    export = CsvExport.inspect(spark, path)
    missing_per_profile = []
    for profile, required in (
        (DETAIL, DETAIL_REQUIRED),
        (ORDER_LEVEL, ORDER_LEVEL_REQUIRED),
    ):
        missing = sorted(set(required) - set(export.fields(aliases, profile)))
        if not missing:
            return profile, export.read(aliases, profile)
        missing_per_profile.append(",".join(missing))
    raise _profile_mismatch_error(path, *missing_per_profile)


def _read_workbook(
    spark: SparkSession, path: str, aliases: HeaderAliases
) -> tuple[str, DataFrame]:
    routed = workbooks.route_workbooks(load_files(spark, path), aliases)
    matches = routed.filter("chunk = 0").drop("records").take(2)
    if len(matches) != 1:
        raise ValueError(
            f"{path} must name exactly one workbook; a folder of them has its own command."
        )
    (workbook,) = matches
    if workbook.outcome == DETAIL:
        missing_optional = [
            field for field in DETAIL_OPTIONAL if field not in workbook.detail_fields
        ]
        records = workbooks.detail_records(routed).drop(
            "optional_supplied", *missing_optional
        )
    elif workbook.outcome == ORDER_LEVEL:
        records = workbooks.order_level_records(routed)
    elif workbook.outcome == "missing_columns":
        raise _profile_mismatch_error(
            path, workbook.missing_detail, workbook.missing_order_level
        )
    else:
        raise ValueError(f"{path} cannot be read: {workbook.outcome}")
    return workbook.outcome, records.drop("file_id").withColumnRenamed(
        "record_no", "row_no"
    )


def _profile_mismatch_error(
    path: str, missing_detail: str, missing_order_level: str
) -> ValueError:
    return ValueError(
        f"{path} lacks {missing_detail} as a detail sheet, and {missing_order_level} as an order-level export."
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
