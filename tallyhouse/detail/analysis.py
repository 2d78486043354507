"""The full detail analysis, exposed as a set of named result tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail import (
    checks,
    customers,
    fulfilment,
    products,
    quality,
    refunds,
    rfm,
    sales,
    traffic,
)
from tallyhouse.detail.notes import SUMMARY_METRICS
from tallyhouse.functions.measures import alias_columns
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns
from tallyhouse.session import run_concurrently
from tallyhouse.storage import checkpoint_to_shared_folder


@dataclass(frozen=True)
class DetailAnalysis:
    """Inputs to the detail reports: the raw sheet, its quality profile, clean orders, traffic and product catalog.

    ``traffic`` and ``catalog`` may be empty. Additive reports read the pre-aggregated orders in ``cells`` and the
    other reports read ``orders``, so both should be materialized.
    """

    sheet: DataFrame
    profile: DataFrame
    orders: DataFrame
    cells: DataFrame
    traffic: DataFrame
    catalog: DataFrame
    subtotals: DataFrame | None = None
    product_cells: DataFrame | None = None

    def with_subtotals(self) -> "DetailAnalysis":
        """Return a copy with shared aggregates checkpointed, to avoid rescanning the orders for each table."""
        jobs = {
            "subtotals": lambda: checkpoint_to_shared_folder(
                _aggregate_subtotals(self.orders)
            ),
            "product_cells": lambda: checkpoint_to_shared_folder(
                products.product_cells(self.orders)
            ),
        }
        return replace(self, **run_concurrently(self.orders.sparkSession, jobs))

    @property
    def counted(self) -> DataFrame:
        """Subtotals per channel and carrier if available, otherwise the orders."""
        return self.orders if self.subtotals is None else self.subtotals

    @property
    def sold(self) -> DataFrame:
        """Pre-aggregates per product id if available, otherwise the orders."""
        return self.orders if self.product_cells is None else self.product_cells

    @property
    def buyers(self) -> DataFrame:
        """Valid order count and spend per buyer."""
        return customers.buyer_totals(self.orders)

    def table(self, name: str) -> DataFrame:
        """Build the named table from :data:`RESULT_TABLES`."""
        return RESULT_TABLES[name](self)

    def summary(self) -> DataFrame:
        """Return the ten summary metrics with their definitions, and a reason for any that are unavailable."""
        metrics_df = concat_columns(
            # The pre-aggregates have no buyer ids, so take the equivalent customer count from the repurchase summary.
            sales.headline_kpis(self.cells).drop("customers"),
            self.table("traffic_funnel").select("order_rate"),
            fulfilment.aggregate_fulfilment(self.counted).select(
                "late_rate", "overdue_rate"
            ),
            self.table("sell_through").select("sell_through_rate"),
            self.table("repurchase_summary").select("customers", "repeat_rate"),
        )
        return unpivot_summary(metrics_df)


def unpivot_summary(metrics_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unpivot the summary metric columns into one row per metric."""
    metrics = {
        name: [F.col(name).cast("double"), *map(F.lit, notes)]
        for name, notes in SUMMARY_METRICS.items()
    }
    unpivoted = metrics_df.select(
        *within,
        unpivot_to_rows(("metric", "metric_value", "definition", "reason"), metrics)
    )
    available = F.isnotnull("metric_value")
    reason = F.when(~available, F.col("reason")).alias("reason")
    return unpivoted.select(
        *within,
        "metric",
        "metric_value",
        available.alias("available"),
        "definition",
        reason
    )


def _aggregate_subtotals(orders: DataFrame) -> DataFrame:
    aggregates = {
        **quality.cleaning_log_counts(),
        **checks.integrity_counts(),
        **refunds.refund_aggregates(),
        **fulfilment.lag_aggregates(),
        **fulfilment.funnel_aggregates(),
    }
    return (
        fulfilment.with_lags(orders)
        .groupBy("channel", "carrier")
        .agg(*alias_columns(aggregates))
    )


RESULT_TABLES: dict[str, Callable[[DetailAnalysis], DataFrame]] = {
    "summary": DetailAnalysis.summary,
    "raw_quality_profile": lambda data: data.profile,
    "cleaning_log": lambda data: quality.cleaning_log(
        data.sheet, data.counted, data.profile
    ),
    "metric_availability": lambda data: quality.metric_availability(
        data.orders, data.traffic, data.catalog
    ),
    "headline_kpis": lambda data: sales.headline_kpis(data.orders),
    "channel_gmv": lambda data: sales.channel_gmv(data.cells),
    "monthly_gmv": lambda data: sales.monthly_gmv(data.cells),
    "category_gmv": lambda data: sales.category_gmv(data.cells),
    "region_gmv": lambda data: sales.region_gmv(data.orders),
    "product_pareto": lambda data: products.product_pareto(data.orders),
    "top_products": lambda data: products.top_products(data.orders),
    "brand_top10": lambda data: products.top_brands(data.sold, data.catalog),
    "sell_through": lambda data: products.sell_through(data.sold, data.catalog),
    "sku_exceptions": lambda data: products.sku_exceptions(data.orders, data.catalog),
    "refunds_by_channel": lambda data: refunds.refunds_by_channel(data.counted),
    "refund_reasons": lambda data: refunds.refund_reasons(data.orders),
    "rfm_segments": lambda data: rfm.rfm_segments(rfm.rfm_customers(data.orders)),
    "repurchase_summary": lambda data: customers.repurchase_summary(data.buyers),
    "purchase_frequency_buckets": lambda data: customers.purchase_frequency_buckets(
        data.buyers
    ),
    "customer_concentration": lambda data: customers.customer_concentration(
        data.buyers
    ),
    "customer_acquisition": lambda data: customers.customer_acquisition(data.orders),
    "traffic_funnel": lambda data: traffic.traffic_funnel(data.traffic),
    "traffic_channel_quality": lambda data: traffic.traffic_channel_quality(
        data.traffic, data.cells
    ),
    "traffic_monthly": lambda data: traffic.traffic_monthly(data.traffic),
    "ship_lag_summary": lambda data: fulfilment.ship_lag_summary(data.orders),
    "ship_lag_histogram": lambda data: fulfilment.ship_lag_histogram(data.orders),
    "delivery_summary": lambda data: fulfilment.delivery_summary(data.orders),
    "carrier_scorecard": lambda data: fulfilment.carrier_scorecard(data.counted),
    "fulfilment_monthly": lambda data: fulfilment.fulfilment_monthly(data.orders),
    "gmv_reconciliation": lambda data: checks.gmv_reconciliation(
        data.cells, data.orders
    ),
    "integrity_checks": lambda data: checks.integrity_checks(
        data.profile, data.counted, data.traffic, data.catalog, data.sold
    ),
}
