"""Shipping and delivery SLA metrics, computed over orders of any status.

An order is *shipped* if it has order and shipping timestamps, and *delivered* if it has shipping and delivery
timestamps. It is *late* (shipping) or *overdue* (delivery) if the lag in whole days exceeds the promised days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    resolve_aggregates,
    is_preaggregated,
    ratio,
    total,
)
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import days_between, month_of
from tallyhouse.operators.ranking import report_rank, report_share

# The late-shipment rate that marketplaces commonly tolerate.
LATE_RATE_THRESHOLD = 0.04
# Minimum sample size for a reliable rate.
MIN_SHIPMENTS = 5


def with_lags(orders: DataFrame) -> DataFrame:
    """Add ``ship_lag``, ``delivery_lag``, ``is_late`` and ``is_overdue``. A null SLA never counts as a breach."""
    lags = {
        "ship_lag": days_between("order_ts", "ship_ts"),
        "delivery_lag": days_between("ship_ts", "delivered_ts"),
    }
    breach_flags = {
        "is_late": F.expr("(ship_lag > ship_promise_days) IS TRUE"),
        "is_overdue": F.expr("(delivery_lag > delivery_promise_days) IS TRUE"),
    }
    return orders.withColumns(lags).withColumns(breach_flags)


def shipped_orders(orders: DataFrame) -> DataFrame:
    """Filter to shipped orders and add the lag columns."""
    return with_lags(orders.filter("order_ts IS NOT NULL AND ship_ts IS NOT NULL"))


def lag_aggregates() -> dict[str, Column]:
    """Return the counts and sums over :func:`with_lags` output that :func:`fulfilment_measures` needs."""
    return {
        "shipped_orders": F.count("ship_lag"),
        "ship_days": total("ship_lag"),
        "late_orders": F.count_if("is_late"),
        "delivered_orders": F.count("delivery_lag"),
        "delivery_days": total("delivery_lag"),
        "overdue_orders": F.count_if("is_overdue"),
    }


def fulfilment_measures(aggregates: dict[str, Column] | None = None) -> list[Column]:
    """Return counts, mean lags and SLA breach rates for shipping and delivery.

    ``aggregates`` defaults to :func:`lag_aggregates` and must have the same keys.
    """
    aggregates = aggregates or lag_aggregates()
    shipped = aggregates["shipped_orders"]
    late = aggregates["late_orders"]
    delivered = aggregates["delivered_orders"]
    overdue = aggregates["overdue_orders"]
    return [
        shipped.alias("shipped_orders"),
        ratio(aggregates["ship_days"], shipped).alias("mean_ship_lag"),
        late.alias("late_orders"),
        ratio(late, shipped).alias("late_rate"),
        delivered.alias("delivered_orders"),
        ratio(aggregates["delivery_days"], delivered).alias("mean_delivery_lag"),
        overdue.alias("overdue_orders"),
        ratio(overdue, delivered).alias("overdue_rate"),
    ]


def aggregate_fulfilment(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute :func:`fulfilment_measures` grouped by ``keys``, from orders or :func:`lag_aggregates` subtotals."""
    aggregates = lag_aggregates()
    df = orders if is_preaggregated(orders, aggregates) else with_lags(orders)
    return df.groupBy(*keys).agg(
        *fulfilment_measures(resolve_aggregates(df, aggregates))
    )


def funnel_aggregates() -> dict[str, Column]:
    """Return aggregates that count the ordered, shipped and delivered order ids."""
    return {
        "ordered_ids": F.count("order_id"),
        "shipped_ids": F.count_if(
            F.isnotnull("order_id") & F.isnotnull("order_ts") & F.isnotnull("ship_ts")
        ),
        "delivered_ids": F.count_if(
            F.isnotnull("order_id")
            & F.isnotnull("ship_ts")
            & F.isnotnull("delivered_ts")
        ),
    }


def funnel_counts(aggregates: dict[str, Column] | None = None) -> list[Column]:
    """Return the funnel stage counts and a flag that is true if no stage exceeds the previous one.

    ``aggregates`` defaults to :func:`funnel_aggregates` and must have the same keys.
    """
    aggregates = aggregates or funnel_aggregates()
    ordered = aggregates["ordered_ids"]
    shipped = aggregates["shipped_ids"]
    delivered = aggregates["delivered_ids"]
    return [
        ordered.alias("ordered_ids"),
        shipped.alias("shipped_ids"),
        delivered.alias("delivered_ids"),
        shipped.between(delivered, ordered).alias("funnel_narrows"),
    ]


def ship_lag_summary(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of days from order to shipment, and whether the late rate exceeds the threshold."""
    # An exact percentile stores a count per distinct value, which is cheap for low-cardinality whole-day lags.
    quantiles = F.percentile("ship_lag", [0.5, 0.9])
    late_rate = ratio(F.count_if("is_late"), F.count("*"))
    return (
        shipped_orders(orders)
        .groupBy(*within)
        .agg(
            F.count("*").alias("shipped_orders"),
            F.avg("ship_lag").alias("mean_lag"),
            quantiles[0].alias("median_lag"),
            quantiles[1].alias("p90_lag"),
            F.max("ship_lag").alias("max_lag"),
            F.count_if("is_late").alias("late_orders"),
            late_rate.alias("late_rate"),
            F.coalesce(late_rate > LATE_RATE_THRESHOLD, F.lit(False)).alias(
                "above_line"
            ),
        )
    )


def ship_lag_histogram(orders: DataFrame) -> DataFrame:
    """Count shipped orders by whole days from order to shipment."""
    histogram = (
        shipped_orders(orders)
        .groupBy(F.col("ship_lag").alias("lag_days"))
        .agg(F.count("*").alias("orders"))
    )
    return histogram.withColumn("share", report_share("orders"))


def delivery_summary(orders: DataFrame) -> DataFrame:
    """Return a one-row summary of delivery lag, overdue rate and the ordered, shipped and delivered funnel counts."""
    summary = with_lags(orders).agg(*fulfilment_measures(), *funnel_counts())
    return summary.selectExpr(
        "delivered_orders",
        "mean_delivery_lag AS mean_lag",
        "overdue_orders",
        "overdue_rate",
        "ordered_ids",
        "shipped_ids",
        "delivered_ids",
        "funnel_narrows",
    )


def carrier_scorecard(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank known carriers with at least one shipped order by ascending late rate."""
    carriers = aggregate_fulfilment(
        orders.filter(is_known("carrier")), *within, "carrier"
    )
    return carriers.filter("shipped_orders > 0").select(
        *within,
        "carrier",
        report_rank(["late_rate", "carrier"], within).alias("late_rank"),
        "shipped_orders",
        "mean_ship_lag",
        "late_orders",
        "late_rate",
        "delivered_orders",
        "mean_delivery_lag",
        "overdue_rate",
    )


def fulfilment_monthly(orders: DataFrame) -> DataFrame:
    """Compute late and overdue rates by order month, flagging months with too few shipments as small samples."""
    monthly_rates = (
        shipped_orders(orders)
        .groupBy(month_of("order_ts").alias("order_month"))
        .agg(*fulfilment_measures())
    )
    small_sample = (F.col("shipped_orders") < MIN_SHIPMENTS).alias("small_sample")
    return monthly_rates.select(
        "order_month",
        "shipped_orders",
        "late_rate",
        "delivered_orders",
        "overdue_rate",
        small_sample,
    )
