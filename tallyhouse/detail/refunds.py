"""Refund metrics, computed over all orders because valid orders exclude refunds by definition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import is_refund
from tallyhouse.functions.measures import (
    resolve_aggregates,
    alias_columns,
    ratio,
    total,
)
from tallyhouse.operators.ranking import grand_total
from tallyhouse.schema import ALL


def refund_amount() -> Column:
    """Sum absolute refund amounts, since exports may record them as positive or negative."""
    return total(F.when(is_refund(), F.abs("amount"))).alias("refund_amount")


def refund_aggregates() -> dict[str, Column]:
    """Return the aggregates for :func:`refunds_by_channel`, which also accepts them pre-aggregated."""
    return {
        "orders": F.count("order_id"),
        "refunds": F.count_if(is_refund()),
        "refund_amount": refund_amount(),
    }


def refunds_by_channel(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute refund count, rate and amount per channel, always including a total row with channel ``*``."""
    channels = orders.groupBy(*within, "channel").agg(
        *alias_columns(resolve_aggregates(orders, refund_aggregates()))
    )
    sum_exprs = [
        total(name).alias(name) for name in ("orders", "refunds", "refund_amount")
    ]
    totals = (
        channels.groupBy(*within)
        .agg(*sum_exprs)
        .withColumns({"channel": F.lit(ALL), "is_total": F.lit(True)})
    )
    refund_rate = ratio("refunds", "orders").alias("refund_rate")
    report = channels.withColumn("is_total", F.lit(False)).unionByName(totals)
    return report.select(
        *within,
        "is_total",
        "channel",
        "orders",
        "refunds",
        refund_rate,
        "refund_amount"
    )


def refund_reasons(orders: DataFrame) -> DataFrame:
    """Count refunded orders by reason, with shares relative to the refunds that have a reason."""
    with_reason = orders.filter(is_refund() & F.isnotnull("refund_reason"))
    reason_counts = with_reason.groupBy("refund_reason").agg(
        F.count("*").alias("refunds")
    )
    return reason_counts.withColumn(
        "share", ratio("refunds", grand_total(reason_counts, "refunds"))
    )
