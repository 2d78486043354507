"""Parse, deduplicate and validate raw uploaded lines to build the clean line table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import exceeds_cent_tolerance, ratio, total
from tallyhouse.functions.numbers import lenient_number
from tallyhouse.functions.text import trimmed_or_null
from tallyhouse.functions.times import lenient_time
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.reshape import unpivot_to_rows
from tallyhouse.schema import (
    CANCELLED,
    COMPLETED,
    DETAIL_FIELDS,
    DETAIL_OPTIONAL,
    DETAIL_REQUIRED,
    PROMISE_FIELDS,
    REFUNDED,
    TIME_FIELDS,
    UNKNOWN,
    UNPAID,
    MissingColumnsError,
    with_missing_columns,
)
from tallyhouse.session import built_once

# Keywords for each status label. The first matching label takes precedence, so "退款成功" is a refund.
STATUS_KEYWORDS = {
    REFUNDED: ("退款", "已退", "refund"),
    UNPAID: ("未付款", "未支付", "待付款", "待支付", "unpaid", "pending payment"),
    CANCELLED: ("取消", "作废", "关闭", "cancel", "void"),
    COMPLETED: (
        "完成",
        "成功",
        "已付款",
        "已支付",
        "已发货",
        "已签收",
        "complete",
        "success",
        "paid",
        "shipped",
        "delivered",
    ),
}

# Default values for blank cells.
SYNTHETIC_ID_PREFIX = "导入行-"
PLACEHOLDERS = {
    "channel": UNKNOWN,
    "product_id": UNKNOWN,
    "user_id": UNKNOWN,
    "product_name": "未提供商品名称",
    "category": "未提供品类",
}

CLEAN_COLUMNS = ("row_no", *DETAIL_REQUIRED, "is_valid", *DETAIL_OPTIONAL)

_NUMERIC_FIELDS = ("unit_price", "quantity", "stated_amount")
_TEXT_FIELDS = (
    "channel",
    "product_id",
    "product_name",
    "user_id",
    "province",
    "category",
    "carrier",
    "refund_reason",
)
_TYPED_AND_TEXT_FIELDS = (*TIME_FIELDS, *PROMISE_FIELDS)

# Columns that identify duplicate lines. A line without a source order id is never a duplicate.
_DEDUP_KEYS = (
    "order_id",
    "has_id",
    "status",
    *[f"{name}_rounded" for name in _NUMERIC_FIELDS],
    *_TEXT_FIELDS,
    *[f"{name}_text" for name in _TYPED_AND_TEXT_FIELDS],
)


def missing_fields(fields: Iterable[str]) -> list[str]:
    """Return the missing required fields. An upload needs order ids, and either amounts or prices and quantities."""
    fields = set(fields)
    missing = [] if "order_id" in fields else ["order_id"]
    if "amount" not in fields and not fields >= {"unit_price", "quantity"}:
        missing.append("amount (or unit_price and quantity)")
    return missing


def status_label(wording: Column) -> Column:
    """Map trimmed status text to its label: completed if the text is null, and null if no keyword matches."""
    label = F.when(wording.isNull(), COMPLETED)
    for status, keywords in STATUS_KEYWORDS.items():
        label = label.when(wording.rlike(f"(?i){'|'.join(keywords)}"), status)
    return label


def parse_lines(upload: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Trim text, parse typed values and normalise the status of every uploaded line, keeping duplicates.

    Timestamp and promise fields also keep their trimmed text in ``<field>_text``.
    """
    if missing := missing_fields(upload.columns):
        raise MissingColumnsError("The upload", missing)
    typed_df = with_missing_columns(upload, DETAIL_FIELDS).select(
        *within, "row_no", *_typed_columns()
    )
    return (
        typed_df.withColumn("label", status_label(F.col("status")))
        .withColumns(_derived_columns())
        .drop("label")
    )


def deduplicate_lines(upload: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse the upload and deduplicate lines that match on every field, keeping the first occurrence."""
    return keep_first(
        _with_rounded_numbers(parse_lines(upload, within)), [*within, *_DEDUP_KEYS]
    )


def clean_lines(upload: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated lines with an amount, a validity flag and placeholders for blank dimensions.

    ``within`` lists the columns that identify independent uploads, such as a file id.
    """
    amount = F.coalesce(F.col("unit_price") * F.col("quantity"), "stated_amount")
    lines = deduplicate_lines(upload, within).withColumn("amount", amount)
    is_valid = F.isnotnull("amount") & ~F.col("status").isin(
        REFUNDED, CANCELLED, UNPAID
    )
    return (
        lines.withColumn("is_valid", is_valid)
        .select(*within, *CLEAN_COLUMNS)
        .fillna(PLACEHOLDERS)
    )


def status_labels(upload: DataFrame) -> DataFrame:
    """Return each line's status label. Status text that is not ``recognised`` is left unchanged."""
    return parse_lines(upload).select("row_no", "status", "recognised")


def parsed_cells(upload: DataFrame) -> DataFrame:
    """Return each line's parsed order id, numeric fields and timestamps."""
    return parse_lines(upload).select(
        "row_no", "order_id", *_NUMERIC_FIELDS, *PROMISE_FIELDS, *TIME_FIELDS
    )


def quality_profile(upload: DataFrame) -> DataFrame:
    """Return one row per data quality metric, with its count and its share of the uploaded rows."""
    quality_checks = {
        "missing_dates": F.isnull("order_ts"),
        "missing_prices": F.isnull("unit_price"),
        "missing_quantities": F.isnull("quantity"),
        "missing_amounts": F.isnull("stated_amount"),
        "zero_quantities": F.col("quantity") == 0,
        "negative_quantities": F.col("quantity") < 0,
        "amount_mismatches": exceeds_cent_tolerance(
            F.col("stated_amount"), F.col("unit_price") * F.col("quantity")
        ),
        "missing_channels": F.isnull("channel"),
        "missing_product_ids": F.isnull("product_id"),
        "missing_user_ids": F.isnull("user_id"),
    }
    dedup_groups = _with_rounded_numbers(parse_lines(upload)).groupBy(*_DEDUP_KEYS)
    failure_counts = [
        F.count_if(condition).alias(name) for name, condition in quality_checks.items()
    ]
    dedup_groups = dedup_groups.agg(F.count("*").alias("copies"), *failure_counts)
    totals_df = dedup_groups.agg(
        total("copies").alias("rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        total(F.col("copies") - 1).alias("duplicates"),
        *[total(name).alias(name) for name in quality_checks],
    )
    metrics_df = totals_df.select(
        "rows",
        unpivot_to_rows(
            ("measure", "tally"), {name: [name] for name in totals_df.columns}
        ),
    )
    return metrics_df.select("measure", "tally", ratio("tally", "rows").alias("share"))


def _with_rounded_numbers(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {f"{name}_rounded": F.round(name, 6) for name in _NUMERIC_FIELDS}
    )


@built_once
def _typed_columns() -> tuple[Column, ...]:
    return (
        *[
            trimmed_or_null(name).alias(name)
            for name in ("order_id", "status", *_TEXT_FIELDS)
        ],
        *[
            trimmed_or_null(name).alias(f"{name}_text")
            for name in _TYPED_AND_TEXT_FIELDS
        ],
        *[
            lenient_number(F.col(name)).alias(name)
            for name in ("unit_price", "quantity", *PROMISE_FIELDS)
        ],
        lenient_number(F.col("amount")).alias("stated_amount"),
        *[lenient_time(F.col(name)).alias(name) for name in TIME_FIELDS],
    )


@built_once
def _derived_columns() -> dict[str, Column]:
    return {
        "has_id": F.isnotnull("order_id"),
        "order_id": F.coalesce(
            "order_id", F.concat(F.lit(SYNTHETIC_ID_PREFIX), "row_no")
        ),
        "stated_amount": F.coalesce(
            "stated_amount", F.col("unit_price") * F.col("quantity")
        ),
        "status": F.coalesce("label", "status"),
        "recognised": F.isnotnull("label"),
    }
