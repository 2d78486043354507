"""GMV of valid orders: in total, and by channel, month, category and region.

``within`` lists grouping columns that identify independent sheets, such as a file id; each is reported separately.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import has_order_timestamp, valid_orders
from tallyhouse.functions.measures import ratio, round_to_cents, total
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import month_of
from tallyhouse.operators.ranking import report_aggregate, report_rank, report_share
from tallyhouse.operators.skew import repartition_for_compute
from tallyhouse.schema import ALL, UNKNOWN

CUBE_DIMENSIONS = ("order_month", "channel", "category", "province")
ORDER_COUNT_COLUMN = "orders_in_cell"


def sales_measures(orders: DataFrame) -> list[Column]:
    """Return GMV, order count and unit aggregates for order-level or pre-aggregated input.

    Order ids are unique after cleaning, so no distinct count is needed.
    """
    order_count = (
        total(ORDER_COUNT_COLUMN)
        if ORDER_COUNT_COLUMN in orders.columns
        else F.count("order_id")
    )
    return [
        total("amount").alias("gmv"),
        order_count.alias("orders"),
        total("quantity").alias("quantity"),
    ]


def known_buyer_id() -> Column:
    """Return the buyer's id, or null if the buyer is unknown."""
    return F.when(is_known("user_id"), F.col("user_id"))


def headline_kpis(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row with GMV, orders, average order value, units, customers and units per order."""
    customer_count = F.count_distinct(known_buyer_id()).alias("customers")
    totals = (
        valid_orders(orders)
        .groupBy(*within)
        .agg(*sales_measures(orders), customer_count)
    )
    items_per_order = ratio("quantity", "orders").alias("items_per_order")
    return totals.select(
        *within, "gmv", "orders", _aov(), "quantity", "customers", items_per_order
    )


def channel_gmv(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank sales channels by GMV, including 未知 (unknown) so that the shares sum to 1."""
    channels = (
        valid_orders(orders).groupBy(*within, "channel").agg(*sales_measures(orders))
    )
    return _rank_by_gmv(channels, within, "channel", "quantity")


def monthly_gmv(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute GMV, orders, units and average order value by month, excluding undated orders."""
    by_month = (
        valid_orders(orders)
        .filter(has_order_timestamp())
        .groupBy(*within, month_of("order_ts").alias("order_month"))
    )
    return by_month.agg(*sales_measures(orders)).select("*", _aov())


def category_gmv(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank product categories by GMV. The result is empty if no category is known."""
    categories = (
        valid_orders(orders).groupBy(*within, "category").agg(*sales_measures(orders))
    )
    return _rank_by_gmv(
        _drop_if_all_unknown(categories, within, "category"),
        within,
        "category",
        "quantity",
    )


def region_gmv(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank delivery regions by GMV. The result is empty if no region is known.

    ``customers`` counts all unknown buyers as one customer; ``known_customers`` excludes them.
    """
    customer_count = F.count_distinct("user_id")
    known_customer_count = customer_count - F.max((~is_known("user_id")).cast("int"))
    count_exprs = [
        customer_count.alias("customers"),
        known_customer_count.alias("known_customers"),
    ]
    regions = (
        valid_orders(orders)
        .groupBy(*within, "province")
        .agg(*sales_measures(orders), *count_exprs)
    )
    regions = _drop_if_all_unknown(regions, within, "province")
    return _rank_by_gmv(regions, within, "province", "customers", "known_customers")


def gmv_cube(orders: DataFrame) -> DataFrame:
    """Compute GMV, units, orders and exact distinct customers for every grouping set of the four cube dimensions.

    ``grain`` is a bit string with a 1 for each grouped dimension; rolled-up dimension columns hold ``*``.

    A built-in cube with a distinct count would shuffle sixteen copies of every order. Instead, orders
    are pre-aggregated per buyer at the finest grain, which bounds the row count of even the largest buyer.
    Repartitioning by buyer then lets the sixteen copies be aggregated within the task that creates them.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("gmv", "quantity", "orders")]
    buyer_subtotals = (
        valid_orders(orders)
        .withColumns(
            {
                "order_month": F.coalesce(month_of("order_ts"), F.lit(UNKNOWN)),
                "buyer": known_buyer_id(),
            }
        )
        .groupBy("buyer", *CUBE_DIMENSIONS)
        .agg(*sales_measures(orders))
    )
    grains = ["".join(bits) for bits in product("01", repeat=len(CUBE_DIMENSIONS))]
    dimension_exprs = {
        name: F.when(F.substring("grain", position, 1) == "1", F.col(name)).otherwise(
            ALL
        )
        for position, name in enumerate(CUBE_DIMENSIONS, start=1)
    }
    return (
        repartition_for_compute(buyer_subtotals, "buyer")
        .withColumn("grain", F.explode(F.lit(grains)))
        .withColumns(dimension_exprs)
        .groupBy("buyer", "grain", *CUBE_DIMENSIONS)
        .agg(*sum_exprs)
        .groupBy("grain", *CUBE_DIMENSIONS)
        .agg(*sum_exprs, F.count("buyer").alias("customers"))
    )


def _aov() -> Column:
    return ratio("gmv", "orders").alias("aov")


def _rank_by_gmv(
    report: DataFrame, within: Sequence[str], dimension: str, *measures: str
) -> DataFrame:
    rank = report_rank([round_to_cents("gmv").desc(), dimension], within).alias(
        "gmv_rank"
    )
    share = report_share("gmv", within).alias("gmv_share")
    return report.select(
        *within, dimension, rank, "gmv", "orders", *measures, _aov(), share
    )


def _drop_if_all_unknown(
    report: DataFrame, within: Sequence[str], dimension: str
) -> DataFrame:
    any_known = report_aggregate(F.bool_or(is_known(dimension)), within)
    return (
        report.withColumn("_any_known", any_known)
        .filter("_any_known")
        .drop("_any_known")
    )
