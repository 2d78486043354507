"""Channel-reported funnel metrics and their reconciliation with the order sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import is_attributable, valid_orders
from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.numbers import whole_count
from tallyhouse.functions.times import day_of, month_of, sheet_time
from tallyhouse.operators.ranking import report_share
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.schema import FUNNEL_STEPS, TRAFFIC_FIELDS, UNKNOWN, require_columns
from tallyhouse.session import built_once

# Rate name -> (numerator, denominator). The order rate is per visitor because some orders skip the cart.
RATES = {
    "visit_rate": ("visitors", "exposure"),
    "cart_rate": ("carts", "visitors"),
    "order_rate": ("orders", "visitors"),
    "carts_per_exposure": ("carts", "exposure"),
    "end_to_end_rate": ("orders", "exposure"),
}


def load_traffic(counts: DataFrame) -> DataFrame:
    """Parse raw traffic into typed columns, dropping rows without a parseable day. Unparseable counts become 0."""
    require_columns(counts, TRAFFIC_FIELDS, "The traffic table")
    return counts.select(*_typed_columns()).filter(F.isnotnull("day"))


def traffic_funnel(traffic: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return funnel step totals and conversion rates as one row, or one row per ``within`` group."""
    return (
        traffic.groupBy(*within)
        .agg(*_funnel_step_totals())
        .select("*", *_conversion_rates(*RATES))
    )


def traffic_monthly(traffic: DataFrame) -> DataFrame:
    """Compute funnel counts and the order conversion rate by month."""
    monthly_totals = traffic.groupBy(month_of("day").alias("traffic_month")).agg(
        *_funnel_step_totals()
    )
    return monthly_totals.select("*", *_conversion_rates("order_rate"))


def traffic_channel_quality(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute conversion rates and compare GMV share with exposure share for each channel with traffic.

    GMV shares are relative to all valid orders, so they sum to less than 1 if a channel has sales but no traffic.
    """
    by_channel = union_by_name(
        [traffic, valid_orders(orders).select("channel", "amount")]
    ).groupBy("channel")
    channel_totals = by_channel.agg(
        *_funnel_step_totals(),
        total("amount").alias("gmv"),
        F.count("day").alias("reports"),
    )
    shares = channel_totals.withColumns(
        {"exposure_share": report_share("exposure"), "gmv_share": report_share("gmv")}
    )
    return shares.filter("reports > 0").select(
        "channel",
        *FUNNEL_STEPS,
        *_conversion_rates("visit_rate", "cart_rate", "order_rate"),
        "exposure_share",
        "gmv",
        "gmv_share",
        (F.col("gmv_share") - F.col("exposure_share")).alias("share_gap"),
    )


def traffic_cell_reconciliation(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile channel-reported order counts with the order sheet by day and channel."""
    attributable_orders = orders.filter(is_attributable())
    attributable_orders = attributable_orders.select(
        day_of("order_ts").alias("day"), "channel", F.lit(1).alias("placed")
    )
    daily_counts = union_by_name([traffic, attributable_orders]).groupBy(
        "day", "channel"
    )
    daily_counts = daily_counts.agg(
        F.count("orders").alias("traffic_rows"),
        total("orders").alias("traffic_orders"),
        F.count("placed").alias("attributable_orders"),
    )
    return daily_counts.withColumn(
        "difference", F.col("traffic_orders") - F.col("attributable_orders")
    )


@built_once
def _typed_columns() -> tuple[Column, ...]:
    return (
        sheet_time(F.col("day")).cast("date").alias("day"),
        F.coalesce("channel", F.lit(UNKNOWN)).alias("channel"),
        *[whole_count(F.col(step)).alias(step) for step in FUNNEL_STEPS],
    )


def _funnel_step_totals() -> list[Column]:
    return [total(step).alias(step) for step in FUNNEL_STEPS]


def _conversion_rates(*names: str) -> list[Column]:
    return [ratio(*RATES[name]).alias(name) for name in names]
