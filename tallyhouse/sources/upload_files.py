"""Validate and read merchant uploads, supporting any file name, three delimiters, and Chinese or English headers.

``files`` always has the columns ``file_id`` and the binary ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import lenient_number
from tallyhouse.functions.text import header_key, trimmed
from tallyhouse.schema import DETAIL_FIELDS
from tallyhouse.sources import delimited
from tallyhouse.sources.headers import HeaderAliases, has_duplicate_fields, field_index
from tallyhouse.sources.order_files import read_records, with_positions
from tallyhouse.sources.spellings import UPLOAD

ACCEPTED = "accepted"

# Fields required by each optional analysis.
ANALYSIS_REQUIRED_FIELDS = {
    "can_trend": ("order_ts",),
    "can_refunds": ("status",),
    "can_products": ("product_name",),
    "can_categories": ("category",),
    "can_customers": ("user_id",),
    "can_late_rate": ("order_ts", "ship_ts", "ship_promise_days"),
    "can_overdue_rate": ("ship_ts", "delivered_ts", "delivery_promise_days"),
}


def upload_headers(files: DataFrame, aliases: HeaderAliases) -> DataFrame:
    """Return one row per header cell, with its mapped field and whether another column maps to the same field."""
    delimiter_names = F.map_from_arrays(
        F.lit([*delimited.DELIMITERS.values()]), F.lit([*delimited.DELIMITERS])
    )
    field = F.get("fields", "place")
    match_count = F.size("fields") - F.size(F.array_remove("fields", field))
    header_cells = F.posexplode(F.when(F.col("header") != "", F.col("headers"))).alias(
        "place", "cell"
    )
    return (
        _match_headers(files, aliases)
        .select("file_id", "delimiter", "fields", header_cells)
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            delimiter_names[F.col("delimiter")].alias("delimiter"),
            trimmed("cell").alias("header"),
            header_key("cell").alias("header_key"),
            field.alias("field"),
            (field.isNotNull() & (match_count > 1)).alias("ambiguous"),
        )
    )


def upload_acceptance(files: DataFrame, aliases: HeaderAliases) -> DataFrame:
    """Return each upload's validation ``verdict`` and, if it is accepted, the analyses that its columns support."""
    is_accepted = F.col("verdict") == ACCEPTED
    analysis_flags = [
        F.when(is_accepted, _has_fields(*fields)).alias(analysis)
        for analysis, fields in ANALYSIS_REQUIRED_FIELDS.items()
    ]
    row_count = F.array_size("data").cast("long").alias("data_rows")
    return _validate_files(files, aliases).select(
        "file_id", row_count, "verdict", *analysis_flags
    )


def upload_records(files: DataFrame, aliases: HeaderAliases) -> DataFrame:
    """Read the records of the accepted uploads as string columns with canonical field names."""
    uploads = with_positions(
        _validate_files(files, aliases),
        F.col("verdict") == ACCEPTED,
        "fields",
        DETAIL_FIELDS,
    )
    return read_records(uploads, DETAIL_FIELDS)


def _match_headers(files: DataFrame, aliases: HeaderAliases) -> DataFrame:
    text = F.col("text")
    delimiter = F.col("delimiter")
    parsed = (
        delimited.decode_content(files)
        .withColumn("delimiter", delimited.infer_delimiter(text))
        .withColumn(
            "header", delimited.first_record(text, delimiter, skip_empty_lines=False)
        )
        .withColumn("headers", delimited.cells(F.col("header"), delimiter))
    )
    return aliases.with_fields(parsed, fields=UPLOAD)


def _validate_files(files: DataFrame, aliases: HeaderAliases) -> DataFrame:
    first_data_index = F.when(F.col("header") == "", 1).otherwise(2)
    verdict = (
        F.when(F.isnull("encoding"), "bad_encoding")
        .when(F.size("data") == 0, "no_rows")
        .when(~_has_fields("order_id"), "no_order_id")
        .when(
            ~_has_fields("amount") & ~_has_fields("unit_price", "quantity"), "no_amount"
        )
        .when(has_duplicate_fields(F.col("fields")), "ambiguous")
        .when(~F.exists("data", _has_amount), "no_numbers")
        .otherwise(ACCEPTED)
    )
    return (
        _match_headers(files, aliases)
        .withColumn("records", delimited.records(F.col("text"), F.col("delimiter")))
        .withColumn(
            "data", F.slice("records", first_data_index, F.array_size("records"))
        )
        .withColumn("verdict", verdict)
    )


def _has_amount(record: Column) -> Column:
    """Check for a numeric amount, or price and quantity. The caller's ``exists`` short-circuits on the first match."""

    def has_numeric_values(cells: Column) -> Column:
        has_amount, has_price, has_quantity = (
            lenient_number(F.get(cells, field_index(field, "fields"))).isNotNull()
            for field in ("amount", "unit_price", "quantity")
        )
        return has_amount | (has_price & has_quantity)

    # The single-element array binds the cells to a lambda variable, so that the record is split only once.
    return F.exists(
        F.array(delimited.cells(record, F.col("delimiter"))), has_numeric_values
    )


def _has_fields(*fields: str) -> Column:
    return F.size(F.array_except(F.lit(list(fields)), "fields")) == 0
