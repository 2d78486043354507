"""Parse and deduplicate raw order-level exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import alias_columns, total
from tallyhouse.functions.numbers import money
from tallyhouse.functions.text import trimmed_or_null
from tallyhouse.functions.times import sheet_time
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.reshape import concat_columns
from tallyhouse.schema import (
    ORDER_LEVEL_OPTIONAL,
    ORDER_LEVEL_REQUIRED,
    require_columns,
    with_missing_columns,
)
from tallyhouse.session import built_once

AMOUNTS = ("order_amount", "paid_amount", "refund_amount")

_COLUMN_PARSERS = {
    "order_id": trimmed_or_null,
    "order_amount": money,
    "paid_amount": money,
    "order_ts": sheet_time,
    "province": trimmed_or_null,
    "pay_ts": sheet_time,
    "refund_amount": money,
}


def clean_export(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse the columns and keep the first row per trimmed order id. Blank or unparseable values become null.

    ``within`` lists extra deduplication keys that distinguish independent exports, such as a file id.
    """
    require_columns(raw_df, ("row_no", *ORDER_LEVEL_REQUIRED), "The order-level export")
    typed_df = with_missing_columns(raw_df, ORDER_LEVEL_OPTIONAL).select(
        *within, "row_no", *_typed_columns()
    )
    return keep_first(typed_df, [*within, "order_id"])


def cleaning_counts() -> dict[str, Column]:
    """Return aggregate expressions for the null counts and amount totals of the cleaned rows."""
    return {
        "missing_order_ids": F.count_if(F.isnull("order_id")),
        "missing_order_ts": F.count_if(F.isnull("order_ts")),
        "missing_pay_ts": F.count_if(F.isnull("pay_ts")),
        **{f"missing_{amount}s": F.count_if(F.isnull(amount)) for amount in AMOUNTS},
        **{f"total_{amount}": total(amount) for amount in AMOUNTS},
    }


def cleaning_log(raw_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single-row summary of raw and cleaned row counts, duplicates removed, null counts and totals."""
    metrics = cleaning_counts()
    raw_stats_df = raw_df.agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("order_id").alias("raw_unique_ids"),
    )
    clean_stats_df = orders.agg(
        F.count("*").alias("clean_rows"), *alias_columns(metrics)
    )
    duplicates_removed = (F.col("raw_rows") - F.col("clean_rows")).alias(
        "duplicates_removed"
    )
    return concat_columns(raw_stats_df, clean_stats_df).select(
        "raw_rows", "raw_unique_ids", "clean_rows", duplicates_removed, *metrics
    )


@built_once
def _typed_columns() -> tuple[Column, ...]:
    return tuple(
        parse(F.col(name)).alias(name) for name, parse in _COLUMN_PARSERS.items()
    )
