"""Parse and deduplicate the raw order sheet into the clean order table used by all detail metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money, plain_number
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import days_between, month_of, sheet_time
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.schema import (
    CANCELLED,
    DETAIL_OPTIONAL,
    DETAIL_REQUIRED,
    PROMISE_FIELDS,
    REFUNDED,
    TIME_FIELDS,
    UNKNOWN,
    require_columns,
    with_missing_columns,
)
from tallyhouse.session import built_once

DIMENSIONS = (
    "channel",
    "product_id",
    "product_name",
    "user_id",
    "province",
    "category",
    "carrier",
)

CLEAN_COLUMNS = (
    "row_no",
    "order_id",
    "order_ts_raw",
    "order_ts",
    "channel",
    "product_id",
    "product_name",
    "unit_price",
    "quantity",
    "amount_raw",
    "amount",
    "user_id",
    "province",
    "status",
    "is_valid",
    *DETAIL_OPTIONAL,
)


def parse_rows(sheet: DataFrame) -> DataFrame:
    """Parse the sheet into typed columns without deduplicating. Other columns pass through.

    The amount is recomputed as price times quantity; the source value is kept in ``amount_raw``. Null dimension
    values are filled with 未知, but columns missing from the sheet stay null, as they were never supplied.
    """
    require_columns(sheet, ("row_no", *DETAIL_REQUIRED), "The order sheet")
    filled = sheet.fillna(
        UNKNOWN, [name for name in DIMENSIONS if name in sheet.columns]
    )
    typed = with_missing_columns(filled, DETAIL_OPTIONAL).withColumns(_typed_columns())
    return typed.withColumns(_derived_columns())


def clean_orders(sheet: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse the sheet and deduplicate by order id, keeping the first row. All null ids count as one order.

    ``within`` lists the columns that identify independent sheets, such as a file id.
    Values are parsed first so that numbers are shuffled instead of strings.
    """
    return keep_first(
        parse_rows(sheet).select(*within, *CLEAN_COLUMNS), [*within, "order_id"]
    )


def parse_numeric_columns(sheet: DataFrame) -> DataFrame:
    """Return the parsed monetary, quantity and promised-days columns for each row."""
    return parse_rows(sheet).select(
        "row_no", "unit_price", "quantity", "amount_raw", *PROMISE_FIELDS
    )


def parse_time_columns(sheet: DataFrame) -> DataFrame:
    """Return the parsed timestamps for each row, with the derived order month and lags."""
    return parse_rows(sheet).select(
        "row_no",
        *TIME_FIELDS,
        month_of("order_ts").alias("order_month"),
        days_between("order_ts", "ship_ts").alias("ship_lag_days"),
        days_between("ship_ts", "delivered_ts").alias("delivery_lag_days"),
    )


def is_valid_sale() -> Column:
    """Return whether a clean order is valid: neither refunded nor cancelled, with a non-null amount."""
    return F.col("is_valid") & F.col("amount").isNotNull()


def is_refund() -> Column:
    """Return whether a clean order was refunded; false if its status is null."""
    return F.col("status").eqNullSafe(REFUNDED)


def has_order_timestamp() -> Column:
    """Return whether the order timestamp is non-null."""
    return F.col("order_ts").isNotNull()


def is_attributable() -> Column:
    """Return whether an order can be attributed to traffic, which requires a date and a known channel."""
    return has_order_timestamp() & is_known("channel")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return the clean orders that count towards GMV."""
    return orders.filter(is_valid_sale())


def filter_customer_purchases(orders: DataFrame) -> DataFrame:
    """Return valid orders with a timestamp and a known buyer, used to build customer histories."""
    return orders.filter(is_valid_sale() & has_order_timestamp() & is_known("user_id"))


@built_once
def _typed_columns() -> dict[str, Column]:
    return {
        "order_ts_raw": F.col("order_ts"),
        "unit_price": money(F.col("unit_price")),
        "amount_raw": plain_number(F.col("amount")),
        **{name: plain_number(F.col(name)) for name in ("quantity", *PROMISE_FIELDS)},
        **{name: sheet_time(F.col(name)) for name in TIME_FIELDS},
    }


@built_once
def _derived_columns() -> dict[str, Column]:
    return {
        "amount": F.col("unit_price") * F.col("quantity"),
        "is_valid": ~is_refund() & ~F.col("status").eqNullSafe(CANCELLED),
    }
