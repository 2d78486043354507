"""Consistency checks for the detail analysis. Failures are reported as rows rather than raised."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail import sales
from tallyhouse.detail.cleaning import (
    is_attributable,
    has_order_timestamp,
    is_refund,
    is_valid_sale,
)
from tallyhouse.detail.fulfilment import funnel_counts, funnel_aggregates
from tallyhouse.detail.products import sell_through
from tallyhouse.functions.measures import (
    resolve_aggregates,
    exact,
    alias_columns,
    outsize,
    exceeds_cent_tolerance,
    total,
)
from tallyhouse.functions.times import day_of
from tallyhouse.operators.reconcile import AmountComponent, reconcile_totals
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns, union_by_name
from tallyhouse.schema import CANCELLED, TIME_FIELDS

MONEY_TOLERANCE = 0.01

INTEGRITY_COLUMNS = (
    "order_id",
    "channel",
    "product_id",
    "unit_price",
    "quantity",
    "amount",
    "is_valid",
    *TIME_FIELDS,
)

_AMOUNT_COMPONENTS = {exact: "exact", outsize: "outsize"}


def preaggregate_orders(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate orders by month, channel, category, region and status flags.

    The output uses the order column names, so the same functions that build the reports can roll
    it up, and all additive reports and their checks share a single scan of the orders.
    """
    month = F.trunc(day_of("order_ts"), "month").alias("order_ts")
    preaggregated = _aggregate_orders(
        orders, *within, "channel", "category", "province", month
    )
    return preaggregated.withColumn("user_id", F.lit(None).cast("string"))


def gmv_reconciliation(
    cells: DataFrame, orders: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Reconcile each monetary rollup of ``cells`` against the headline GMV.

    ``cells`` is the checkpointed output of :func:`preaggregate_orders`. If the materialized ``orders``
    are given, the expected totals are computed from them, which also validates the pre-aggregation.
    Sums use decimals, because floating-point error alone would exceed a cent on a large sheet.
    The category and region checks are skipped when the corresponding report is empty.
    """
    totals = (
        cells
        if orders is None
        else _aggregate_orders(
            orders, *within, F.when(has_order_timestamp(), True).alias("order_ts")
        )
    )
    has_outsize = not cells.filter("outsize.absolute != 0").isEmpty()
    results = reconcile_totals(
        partial(_build_comparisons, cells, totals, within),
        has_outsize,
        [*within, "check_name"],
    )
    return results.select(
        *within,
        "check_name",
        "actual",
        "expected",
        (F.col("gap") <= MONEY_TOLERANCE).alias("passed"),
    )


def integrity_counts() -> dict[str, Column]:
    """Return the clean-order counts that :func:`integrity_checks` needs in addition to :func:`funnel_aggregates`."""
    amount = F.col("amount")
    recomputed = F.col("unit_price") * F.col("quantity")
    miscalculated = ~amount.eqNullSafe(recomputed) & F.coalesce(
        exceeds_cent_tolerance(amount, recomputed), F.lit(True)
    )
    return {
        "clean_rows": F.count("*"),
        "miscalculated": F.count_if(miscalculated),
        "attributable": F.count_if(is_attributable()),
        "rows_with_ship_ts": F.count("ship_ts"),
    }


def integrity_checks(
    profile: DataFrame,
    orders: DataFrame,
    traffic: DataFrame,
    catalog: DataFrame,
    product_sales: DataFrame | None = None,
) -> DataFrame:
    """Check that row counts, amounts, funnels and sell-through are consistent.

    ``profile`` is the raw sheet's quality profile. Checks with missing input are skipped. The
    :data:`INTEGRITY_COLUMNS` of ``orders`` are scanned twice and should be materialized. If per-product
    pre-aggregates are passed as ``product_sales``, ``orders`` may be subtotals of :func:`integrity_counts`
    and :func:`funnel_aggregates`.
    """
    counts = concat_columns(
        profile.selectExpr("row_count AS raw_rows", "unique_orders AS raw_ids"),
        orders.agg(
            *alias_columns(resolve_aggregates(orders, integrity_counts())),
            *funnel_counts(resolve_aggregates(orders, funnel_aggregates())),
        ),
        traffic.agg(
            F.count_if(
                F.expr("visitors > exposure OR carts > visitors OR orders > carts")
            ).alias("widening"),
            total("orders").alias("traffic_orders"),
            (F.count("*") > 0).alias("has_traffic"),
        ),
        catalog.agg((F.count("*") > 0).alias("has_catalog")),
        sell_through(
            orders if product_sales is None else product_sales, catalog
        ).select("on_sale_skus", "sold_skus"),
    ).withColumn("has_shipping", F.col("rows_with_ship_ts") > 0)
    checks = {
        "raw_rows": _build_check("raw_rows", ">=", "clean_rows"),
        "deduplication": _build_check("clean_rows", "=", "raw_ids"),
        "recalculation": _build_check("miscalculated", "=", "0L"),
        "traffic_funnel": _build_check("widening", "=", "0L", applies="has_traffic"),
        "traffic_conservation": _build_check(
            "traffic_orders", "=", "attributable", applies="has_traffic"
        ),
        "shipped_within_ordered": _build_check(
            "ordered_ids", ">=", "shipped_ids", applies="has_shipping"
        ),
        "delivered_within_shipped": _build_check(
            "shipped_ids", ">=", "delivered_ids", applies="has_shipping"
        ),
        "sell_through": _build_check(
            "on_sale_skus",
            ">=",
            "sold_skus",
            applies="has_catalog",
            also="on_sale_skus > 0",
        ),
    }
    results = counts.select(
        unpivot_to_rows(
            ("check_name", "actual", "expected", "passed", "applies"), checks
        )
    )
    return results.filter("applies").drop("applies")


def _build_check(
    actual: str, operator: str, expected: str, applies: str = "true", also: str = "true"
) -> list[Column]:
    return [
        F.expr(sql)
        for sql in (
            actual,
            expected,
            f"{actual} {operator} {expected} AND {also}",
            applies,
        )
    ]


def _sum_amount_if(condition: Column) -> Column:
    return total(F.when(condition, F.col("amount")))


def _aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    def sum_component(part: AmountComponent) -> Column:
        amount = part(F.col("amount"))
        recomputed = part(F.col("unit_price") * F.col("quantity"))
        values = {"amount": amount, "absolute": F.abs(amount), "recomputed": recomputed}
        return F.struct(*[F.sum(value).alias(name) for name, value in values.items()])

    status_flags = {
        "refunded": is_refund(),
        "cancelled": F.col("status").eqNullSafe(CANCELLED),
        "sale": is_valid_sale(),
    }
    base_aggs = {
        "amount": F.sum("amount"),
        "quantity": F.sum("quantity"),
        sales.ORDER_COUNT_COLUMN: F.count("order_id"),
    }
    component_aggs = {
        name: sum_component(part) for part, name in _AMOUNT_COMPONENTS.items()
    }
    return orders.groupBy(*keys, "is_valid", *alias_columns(status_flags)).agg(
        *alias_columns(base_aggs), *alias_columns(component_aggs)
    )


def _build_comparisons(
    cells: DataFrame, totals: DataFrame, within: Sequence[str], part: AmountComponent
) -> DataFrame:
    cells, totals = (
        df.drop("amount").select("*", f"{_AMOUNT_COMPONENTS[part]}.*")
        for df in (cells, totals)
    )
    grand_totals = totals.groupBy(*within).agg(
        _sum_amount_if(is_valid_sale()).alias("gmv"),
        total(F.when(is_valid_sale(), F.col("recomputed"))).alias("recomputed"),
        _sum_amount_if(is_valid_sale() & ~has_order_timestamp()).alias("undated"),
        total("absolute").alias("absolute"),
        total(F.when(F.col("refunded"), F.col("absolute"))).alias("refunded"),
        _sum_amount_if(F.col("cancelled")).alias("cancelled"),
    )
    reports = {
        "by_channel": sales.channel_gmv,
        "by_month": sales.monthly_gmv,
        "by_category": sales.category_gmv,
        "by_region": sales.region_gmv,
    }
    rollups = {
        name: report(cells, within).select(*within, F.col("gmv").alias(name))
        for name, report in reports.items()
    }
    if within:
        # Union and aggregate once. Grouped separately, each report would hold its own hash table in the same task.
        combined = union_by_name([grand_totals, *rollups.values()])
        sums = combined.groupBy(*within).agg(
            *[
                F.sum(name).alias(name)
                for name in combined.columns
                if name not in within
            ]
        )
    else:
        sums = concat_columns(
            grand_totals,
            *[df.agg(F.sum(name).alias(name)) for name, df in rollups.items()],
        )
    comparisons = {
        "price_times_quantity": ("recomputed", "gmv"),
        "channel": (F.zeroifnull("by_channel"), "gmv"),
        "month": (F.zeroifnull("by_month") + F.col("undated"), "gmv"),
        "category": ("by_category", "gmv"),
        "region": ("by_region", "gmv"),
        "refund_cancel_split": (
            F.col("gmv") + F.col("refunded") + F.col("cancelled"),
            "absolute",
        ),
    }
    return sums.select(
        *within, unpivot_to_rows(("check_name", "actual", "expected"), comparisons)
    ).filter("actual IS NOT NULL")
