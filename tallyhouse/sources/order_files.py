"""Route and read submitted CSV files, treating each as a separate dataset.

``files`` always has the columns ``file_id``, ``file_name`` and the binary ``content``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_as_null
from tallyhouse.operators.skew import repartition_for_compute, task_count
from tallyhouse.schema import (
    DETAIL_FIELDS,
    DETAIL_OPTIONAL,
    DETAIL_REQUIRED,
    ORDER_LEVEL_FIELDS,
    ORDER_LEVEL_REQUIRED,
)
from tallyhouse.sources import delimited
from tallyhouse.sources.headers import HeaderAliases, has_duplicate_fields, field_index
from tallyhouse.sources.spellings import DETAIL, ORDER_LEVEL
from tallyhouse.storage import Materialiser, list_input_files

ROUTING_COLUMNS = (
    "file_id",
    "encoding",
    "outcome",
    "missing_detail",
    "missing_order_level",
)
FILES_PER_TASK = 2_000


def load_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the non-hidden files under a folder or glob pattern, one per row. ``file_id`` is a hash of the path.

    By default, Spark starts a task for every 32 small files and assigns the largest files to the same task. The scan
    is coalesced so that each task reads many more, then repartitioned evenly for downstream processing.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    paths, file_count = list_input_files(scan, FILES_PER_TASK)
    contents = scan.select("path", "content").coalesce(
        max(task_count(spark), file_count // FILES_PER_TASK)
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        return repartition_for_compute(
            df.withColumn("file_id", F.xxhash64("path")), "file_id", "path"
        )

    # Spark lists zero-byte files but does not scan them. Join with the listing so that they are still reported.
    files = (
        repartition_by_file(paths)
        .hint("shuffle_hash")
        .join(repartition_by_file(contents), ["file_id", "path"], "full")
    )
    return files.select(
        "file_id",
        F.col("path").alias("file_name"),
        F.coalesce("content", F.lit(b"")).alias("content"),
    )


def route_files(
    files: DataFrame, aliases: HeaderAliases, materialise: Materialiser = lambda df: df
) -> DataFrame:
    """Add each file's ``outcome``: the matching profile or the rejection reason.

    Only order-level exports may be encoded in GB18030. The decoded text is retained for the readers below; pass
    ``materialise`` when using several of them, to avoid decoding it again.
    """
    comma = F.lit(",")
    header = delimited.first_record(F.col("text"), comma, skip_empty_lines=True)
    decoded = delimited.decode_content(files, materialise).withColumns(
        {"delimiter": comma, "header": header}
    )
    is_csv = F.col("file_name").rlike(r"(?i)\.csv\z")
    read_error = F.when(~is_csv, "bad_suffix").when(
        F.isnull("encoding"), "bad_encoding"
    )
    return with_outcome(
        decoded.withColumn("headers", delimited.cells(F.col("header"), comma)),
        aliases,
        read_error,
        may_be_detail=F.col("encoding") == delimited.UTF_8,
    )


def with_outcome(
    files: DataFrame, aliases: HeaderAliases, read_error: Column, may_be_detail: Column
) -> DataFrame:
    """Route files by their ``headers``. A non-null ``read_error`` takes precedence as the rejection reason.

    The detail profile is tried before the order-level one. For the outcome ``missing_columns``, the
    two ``missing_`` columns list the required fields that are missing for each profile.
    """
    resolved = aliases.with_fields(
        files, detail_fields=DETAIL, order_level_fields=ORDER_LEVEL
    )
    missing = {
        "missing_detail": _format_field_list(
            F.array_except(F.lit(list(DETAIL_REQUIRED)), "detail_fields")
        ),
        "missing_order_level": _format_field_list(
            F.array_except(F.lit(list(ORDER_LEVEL_REQUIRED)), "order_level_fields")
        ),
    }
    header_outcome = (
        F.when(may_be_detail & (F.col("missing_detail") == ""), DETAIL)
        .when(has_duplicate_fields(F.col("order_level_fields")), "duplicate_columns")
        .when(F.col("missing_order_level") != "", "missing_columns")
        .otherwise(ORDER_LEVEL)
    )
    routed = resolved.withColumns(missing).withColumn(
        "outcome", F.coalesce(read_error, header_outcome)
    )
    return routed.withColumns(
        {
            name: F.when(F.col("outcome") == "missing_columns", F.col(name))
            for name in missing
        }
    )


def is_accepted() -> Column:
    """Check whether a routed file matches a profile."""
    return F.col("outcome").isin(DETAIL, ORDER_LEVEL)


def file_log(routed: DataFrame) -> DataFrame:
    """Return one row per routed file with its outcome, size in ``bytes`` and data record count (0 if rejected)."""
    record_count = F.when(
        is_accepted(), F.size(delimited.records(F.col("text"), F.col("delimiter"))) - 1
    ).otherwise(0)
    return routed.select(
        *ROUTING_COLUMNS,
        "file_name",
        "bytes",
        record_count.cast("long").alias("records"),
    )


def select_detail_sheets(routed: DataFrame) -> DataFrame:
    """Mark detail sheets for reading. ``optional_supplied`` lists their optional fields, to tell blank from absent."""
    optional_supplied = _format_field_list(
        F.array_intersect(F.lit(list(DETAIL_OPTIONAL)), "detail_fields")
    )
    sheets = with_positions(
        routed, F.col("outcome") == DETAIL, "detail_fields", DETAIL_FIELDS
    )
    return sheets.withColumn("optional_supplied", optional_supplied)


def select_order_level_exports(routed: DataFrame) -> DataFrame:
    """Mark order-level exports for reading."""
    return with_positions(
        routed,
        F.col("outcome") == ORDER_LEVEL,
        "order_level_fields",
        ORDER_LEVEL_FIELDS,
    )


def detail_records(routed: DataFrame) -> DataFrame:
    """Read the records of the detail sheets, with fields as strings."""
    return read_records(
        select_detail_sheets(routed), DETAIL_FIELDS, keep=["optional_supplied"]
    )


def order_level_records(routed: DataFrame) -> DataFrame:
    """Read the records of the order-level exports, with fields as strings."""
    return read_records(select_order_level_exports(routed), ORDER_LEVEL_FIELDS)


def with_positions(
    files: DataFrame, condition: Column, fields_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add the ``positions`` of ``fields`` for files matching ``condition``; ``fields_col`` holds each column's field.

    Other files get null and so yield no records. A filter would give the same result, but predicate
    pushdown would duplicate all the header-matching expressions that it depends on.
    """
    return files.withColumn(
        "positions",
        F.when(
            condition, F.array(*[field_index(field, fields_col) for field in fields])
        ),
    )


def read_records(
    files: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the decoded ``files`` that have positions into one row per data record, with ``fields`` as strings.

    Records are repartitioned before being split into cells, so that a single huge file is spread across all tasks.
    """
    texts = F.when(
        F.isnotnull("positions"), delimited.records(F.col("text"), F.col("delimiter"))
    )
    records = files.select(
        "file_id",
        "delimiter",
        "positions",
        *keep,
        F.posexplode(texts).alias("record_no", "record"),
    )
    records = repartition_for_compute(
        records.filter("record_no > 0"), "file_id", "record_no"
    )
    return extract_fields(
        records.withColumn(
            "cells", delimited.cells(F.col("record"), F.col("delimiter"))
        ),
        fields,
        keep,
    )


def extract_fields(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract ``fields`` from each record's ``cells`` by its file's ``positions``. Empty or missing cells are null."""
    extracted = records.withColumn(
        "picked",
        F.transform("positions", lambda pos: empty_as_null(F.get("cells", pos))),
    )
    field_exprs = [
        f"get(picked, {index}) AS {name}" for index, name in enumerate(fields)
    ]
    return extracted.selectExpr(
        "file_id", "bigint(record_no) AS record_no", *field_exprs, *keep
    )


def _format_field_list(fields: Column) -> Column:
    return F.array_join(F.sort_array(fields), ",")
