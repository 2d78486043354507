"""Payment, refund, daily and regional metrics for a cleaned order-level export.

Exports have no status column, so "paid" is reported two ways: by payment timestamp and by positive amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import ratio, round_to_cents, total
from tallyhouse.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    month_of,
    seconds_between,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns
from tallyhouse.order_level.cleaning import AMOUNTS
from tallyhouse.schema import ALL
from tallyhouse.storage import checkpoint_to_shared_folder

# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000

# Topic -> (required column, reason if unavailable). The column is None for topics no export can support.
_TOPIC_REQUIREMENTS = {
    "day_trend": ("order_ts", "No order has a readable order time."),
    "regions": ("province", "No order has a province."),
    "payment_timing": ("pay_ts", "No order has a readable payment time."),
    "products": (
        None,
        "An order-level export has no product ids, names, categories or quantities.",
    ),
    "customers": (None, "An order-level export has no buyer ids."),
    "traffic": (None, "An order-level export has no exposure, visitor or cart counts."),
    "fulfilment": (None, "An order-level export has no shipping or delivery times."),
}


def headline_figures(orders: DataFrame) -> DataFrame:
    """Return the export's totals and rates as one row. Refund metrics are null, not 0, if all refund amounts are null."""
    totals_df = orders.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("order_ts")).alias("undated_rows"),
        F.count("order_id").alias("orders"),
        total("order_amount").alias("order_amount"),
        total("paid_amount").alias("paid_amount"),
        *_payment_counts(),
        F.sum((F.col("refund_amount") > 0).cast("int")).alias("refund_orders"),
        F.sum("refund_amount").alias("refund_amount"),
        F.min(day_of("order_ts")).alias("first_order_day"),
        F.max(day_of("order_ts")).alias("last_order_day"),
    )
    return totals_df.select(
        "row_count",
        "undated_rows",
        "orders",
        "order_amount",
        "paid_amount",
        "pay_time_orders",
        "positive_paid_orders",
        ratio("pay_time_orders", "orders").alias("pay_time_rate"),
        ratio("positive_paid_orders", "orders").alias("positive_paid_rate"),
        ratio("paid_amount", "positive_paid_orders").alias("paid_aov"),
        "refund_orders",
        "refund_amount",
        ratio("refund_amount", "order_amount").alias("refund_to_order_amount"),
        "first_order_day",
        "last_order_day",
    )


def daily(orders: DataFrame) -> DataFrame:
    """Aggregate orders, payments and refunds by order date, regardless of the payment or refund date."""
    grouped_by_day = orders.filter(F.isnotnull("order_ts")).groupBy(
        day_of("order_ts").alias("order_day")
    )
    return grouped_by_day.agg(*_order_aggregates(), *_payment_counts())


def region_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by province."""
    return (
        orders.filter(F.isnotnull("province"))
        .groupBy("province")
        .agg(*_order_aggregates())
    )


def regions(orders: DataFrame) -> DataFrame:
    """Rank provinces by paid amount, then by order count.

    Some platforms put the full delivery address in this column, so it may have high cardinality.
    """
    order_by = [round_to_cents("paid_amount").desc(), F.desc("orders"), "province"]
    return with_global_rank(region_totals(orders), order_by, "paid_rank").select(
        "province", "paid_rank", "orders", *AMOUNTS
    )


def amount_structure(orders: DataFrame) -> DataFrame:
    """Unpivot the order, paid and refund totals into rows, each with its ratio to the order total."""
    totals_df = headline_figures(orders)
    unpivoted_df = totals_df.select(
        "order_amount",
        unpivot_to_rows(("measure", "amount"), {name: [name] for name in AMOUNTS}),
    )
    return unpivoted_df.select(
        "measure", "amount", ratio("amount", "order_amount").alias("of_order_amount")
    )


def payment_lag(orders: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the order-to-payment lag in hours.

    Negative lags (payment before order) are counted but excluded from the quantiles.
    """
    timestamped_df = orders.filter("order_ts IS NOT NULL AND pay_ts IS NOT NULL")
    lag_histogram_df = checkpoint_to_shared_folder(
        timestamped_df.groupBy(_hours_to_payment().alias("hours")).agg(
            F.count("*").alias("orders")
        )
    )
    is_negative = F.col("hours") < 0
    counts_df = lag_histogram_df.agg(
        total("orders").alias("timed_orders"),
        total(F.when(is_negative, F.col("orders"))).alias("negative_lags"),
    )
    quantiles_df = exact_quantiles(
        lag_histogram_df.filter(~is_negative),
        "hours",
        "orders",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return concat_columns(counts_df, quantiles_df)


def approx_payment_lag_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 payment lag in hours, per month and overall (``*``)."""
    paid_df = orders.filter("pay_ts >= order_ts")
    lags_df = paid_df.select(
        month_of("order_ts").alias("order_month"), _hours_to_payment().alias("hours")
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(f"p{percentile}_hours")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        lags_df.rollup("order_month")
        .agg(F.count("*").alias("lag_count"), *quantile_cols)
        .fillna(ALL)
    )


def availability(orders: DataFrame) -> DataFrame:
    """Report which analyses the export supports, with a reason for each unavailable one."""
    has_values_df = orders.agg(
        *[
            (F.count(column) > 0).alias(column)
            for column, _ in _TOPIC_REQUIREMENTS.values()
            if column
        ]
    )
    topics = {
        topic: (column or F.lit(False), F.lit(reason))
        for topic, (column, reason) in _TOPIC_REQUIREMENTS.items()
    }
    topics_df = has_values_df.select(
        unpivot_to_rows(("topic", "available", "reason"), topics)
    )
    return topics_df.withColumn("reason", F.when(~F.col("available"), F.col("reason")))


def _hours_to_payment() -> Column:
    return seconds_between("order_ts", "pay_ts") / SECONDS_PER_HOUR


def _order_aggregates() -> list[Column]:
    return [
        F.count("order_id").alias("orders"),
        *[total(amount).alias(amount) for amount in AMOUNTS],
    ]


def _payment_counts() -> list[Column]:
    return [
        F.count("pay_ts").alias("pay_time_orders"),
        F.count_if(F.col("paid_amount") > 0).alias("positive_paid_orders"),
    ]
