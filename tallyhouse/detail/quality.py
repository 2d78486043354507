"""Data quality reports for order sheets: raw data profiling, cleaning audits and metric availability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import has_order_timestamp, is_refund, is_valid_sale
from tallyhouse.functions.measures import (
    resolve_aggregates,
    alias_columns,
    exceeds_cent_tolerance,
)
from tallyhouse.functions.numbers import money, plain_number
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import sheet_time
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.schema import DETAIL_FIELDS, DETAIL_OPTIONAL, with_missing_columns
from tallyhouse.storage import checkpoint_to_shared_folder, stored

PROFILED_DEFECTS = (
    "missing_dates",
    "bad_prices",
    "missing_quantities",
    "zero_quantities",
    "negative_quantities",
    "missing_amounts",
    "amount_mismatches",
    "missing_channels",
    "missing_product_ids",
    "missing_user_ids",
    "missing_provinces",
)

UNAVAILABLE_REASONS = {
    "traffic": "No traffic table with a readable day was supplied.",
    "catalog": "No product list was supplied.",
    "monthly": "No valid order has a readable order time.",
    "category": "No valid order has a known category.",
    "region": "No valid order has a known province.",
    "customers": "No valid order has a known buyer.",
    "rfm": "No valid order has both a known buyer and a readable order time.",
    "fulfilment": "No order has a readable shipping time.",
    "refund_reasons": "No refunded order gives a reason.",
}


def flag_defects(
    sheet: DataFrame, defects: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and a boolean flag for each of ``defects``, for every raw row."""
    parsed = sheet.withColumns(
        {
            "_price": money(F.col("unit_price")),
            "_units": plain_number(F.col("quantity")),
            "_stated": plain_number(F.col("amount")),
        }
    )
    flags = {
        "missing_ids": F.isnull("order_id"),
        "missing_dates": F.isnull("order_ts"),
        "unreadable_dates": F.isnotnull("order_ts")
        & sheet_time(F.col("order_ts")).isNull(),
        "bad_prices": F.isnull("_price"),
        "missing_quantities": F.isnull("_units"),
        "zero_quantities": F.col("_units") == 0,
        "negative_quantities": F.col("_units") < 0,
        "missing_amounts": F.isnull("_stated"),
        "amount_mismatches": exceeds_cent_tolerance(
            F.col("_stated"), F.col("_price") * F.col("_units")
        ),
        "missing_channels": F.isnull("channel"),
        "missing_product_ids": F.isnull("product_id"),
        "missing_user_ids": F.isnull("user_id"),
        "missing_provinces": F.isnull("province"),
    }
    return parsed.select(
        *passthrough_cols, *[flags[defect].alias(defect) for defect in defects]
    )


def raw_quality_profile(sheet: DataFrame) -> DataFrame:
    """Return one row of defect counts for the raw sheet, including duplicate rows."""
    flags = flag_defects(sheet, PROFILED_DEFECTS)
    defect_counts = flags.agg(
        F.count("*").alias("row_count"),
        *[F.count_if(name).alias(name) for name in PROFILED_DEFECTS],
    )
    # Count distinct ids separately from the defects so that only the ids are shuffled.
    distinct_ids = sheet.select("order_id").distinct()
    id_counts = distinct_ids.agg(
        F.count("order_id").alias("unique_orders"), F.count("*").alias("kept")
    )
    duplicate_rows = (F.col("row_count") - F.col("kept")).alias("duplicate_rows")
    return concat_columns(defect_counts, id_counts).select(
        "row_count", "unique_orders", duplicate_rows, *PROFILED_DEFECTS
    )


def cleaning_counts() -> dict[str, Column]:
    """Return aggregate expressions that count remaining defects, statuses and populated fields in cleaned orders."""
    return {
        "undated_rows": F.count_if(~has_order_timestamp()),
        "unpriced_rows": F.count_if(F.isnull("unit_price")),
        "unresolved_amounts": F.count_if(F.isnull("amount")),
        "valid_status_rows": F.count_if("is_valid"),
        "refund_or_cancel_rows": F.count_if(~F.col("is_valid")),
        "rows_with_ship_ts": F.count("ship_ts"),
        "rows_with_delivered_ts": F.count("delivered_ts"),
        "rows_with_refund_reason": F.count("refund_reason"),
    }


def cleaning_log_counts() -> dict[str, Column]:
    """Return the cleaned-order aggregates for :func:`cleaning_log`, which also accepts them pre-aggregated."""
    return {"clean_rows": F.count("*"), **cleaning_counts()}


def cleaning_log(
    sheet: DataFrame, orders: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return one row summarising the duplicates removed from ``sheet`` and the defects remaining in ``orders``.

    Pass the sheet's quality ``profile`` to reuse its row count instead of rescanning the sheet.
    """
    raw_counts = (
        sheet.agg(F.count("*").alias("raw_rows"))
        if profile is None
        else profile.selectExpr("row_count AS raw_rows")
    )
    clean_counts = orders.agg(
        *alias_columns(resolve_aggregates(orders, cleaning_log_counts()))
    )
    duplicates_removed = (F.col("raw_rows") - F.col("clean_rows")).alias(
        "duplicates_removed"
    )
    return concat_columns(raw_counts, clean_counts).select(
        "raw_rows", "clean_rows", duplicates_removed, *cleaning_counts()
    )


def duplicate_order_audit(sheet: DataFrame) -> DataFrame:
    """Return each row dropped by deduplication, listing the raw fields that differ from the kept row."""
    fields = sorted(set(DETAIL_FIELDS) - {"order_id"})
    id_stats = sheet.groupBy("order_id").agg(
        F.min("row_no").alias("kept_row_no"), F.count("*").alias("copies")
    )
    raw_rows = with_missing_columns(sheet, DETAIL_OPTIONAL).select(
        "row_no", "order_id", *fields
    )
    duplicates = checkpoint_to_shared_folder(
        salted_lookup(
            raw_rows,
            stored(id_stats.filter("copies > 1")),
            "order_id",
            "copies",
            "row_no",
        )
    )

    is_kept = F.col("row_no") == F.col("kept_row_no")
    kept_rows = duplicates.filter(is_kept).select(
        "order_id", "copies", F.struct(*fields).alias("kept")
    )
    pairs = salted_lookup(
        duplicates.filter(~is_kept).drop("copies"),
        kept_rows,
        "order_id",
        "copies",
        "row_no",
    )
    changed_fields = F.concat_ws(
        ",", *[F.expr(f"if({name} <=> kept.{name}, NULL, '{name}')") for name in fields]
    )
    return pairs.select(
        "row_no",
        "order_id",
        "kept_row_no",
        changed_fields.alias("changed_fields"),
        (changed_fields == "").alias("is_exact_copy"),
        F.col("kept.status").alias("kept_status"),
        F.col("status").alias("dropped_status"),
    )


def metric_availability(
    orders: DataFrame, traffic: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report the usable row count for each source and analysis, with the reason it is unavailable if that is 0."""
    source_counts = (
        traffic.agg(F.count("*").alias("traffic")),
        catalog.agg(F.count("*").alias("catalog")),
    )
    return availability(
        concat_columns(*source_counts, orders.agg(*usable_order_counts()))
    )


def usable_order_counts() -> list[Column]:
    """Return aggregate expressions that count the cleaned orders usable by each analysis."""
    conditions = {
        "monthly": is_valid_sale() & has_order_timestamp(),
        "category": is_valid_sale() & is_known("category"),
        "region": is_valid_sale() & is_known("province"),
        "customers": is_valid_sale() & is_known("user_id"),
        "rfm": is_valid_sale() & has_order_timestamp() & is_known("user_id"),
        "fulfilment": F.isnotnull("ship_ts"),
        "refund_reasons": is_refund() & F.isnotnull("refund_reason"),
    }
    return [
        F.count_if(condition).alias(topic) for topic, condition in conditions.items()
    ]


def availability(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unpivot per-topic count columns into the output format of :func:`metric_availability`."""
    topics = {
        topic: (F.zeroifnull(topic), F.lit(reason))
        for topic, reason in UNAVAILABLE_REASONS.items()
    }
    is_available = F.col("support_rows") > 0
    reason = F.when(~is_available, F.col("reason")).alias("reason")
    unpivoted = counts.select(
        *within, unpivot_to_rows(("topic", "support_rows", "reason"), topics)
    )
    return unpivoted.select(
        *within, "topic", "support_rows", is_available.alias("available"), reason
    )
