"""Sales, product and refund queries on the order sheet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import findings, identity, products, refunds, rfm, sales, traffic
from tallyhouse.detail.cleaning import valid_orders
from tallyhouse.queries.inputs import clean_orders, load_catalog, load_traffic
from tallyhouse.storage import checkpoint_to_shared_folder, new_work_folder, stored


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV, orders, average order value, units, customers and units per order."""
    return sales.headline_kpis(clean_orders(spark, data_dir))


def channel_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales channels by GMV."""
    return sales.channel_gmv(clean_orders(spark, data_dir))


def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV, orders, units and average order value by month."""
    return sales.monthly_gmv(clean_orders(spark, data_dir))


def category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by GMV."""
    return sales.category_gmv(clean_orders(spark, data_dir))


def region_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delivery regions by GMV, with distinct customer counts."""
    return sales.region_gmv(clean_orders(spark, data_dir))


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the GMV cube over month, channel, category and region so that any slice is a lookup."""
    return stored(
        sales.gmv_cube(clean_orders(spark, data_dir)),
        new_work_folder(spark, "gmv-cube"),
    )


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by GMV, with cumulative share."""
    return products.product_pareto(clean_orders(spark, data_dir))


def brand_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by GMV."""
    return products.top_brands(
        clean_orders(spark, data_dir), load_catalog(spark, data_dir)
    )


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active products with at least one sale."""
    return products.sell_through(
        clean_orders(spark, data_dir), load_catalog(spark, data_dir)
    )


def sku_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active products with no sales and products sold without an active listing."""
    return products.sku_exceptions(
        clean_orders(spark, data_dir), load_catalog(spark, data_dir)
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed and relisted products into identity groups."""
    return identity.product_identity_groups(clean_orders(spark, data_dir))


def refunds_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund counts, rates and amounts per channel and overall."""
    return refunds.refunds_by_channel(clean_orders(spark, data_dir))


def refund_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunded orders by refund reason."""
    return refunds.refund_reasons(clean_orders(spark, data_dir))


def monthly_trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the peak and trough months, and whether order count or order value drives GMV."""
    return findings.monthly_trend_drivers(monthly_gmv(spark, data_dir))


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products' GMV share and the number of products that account for 80% of GMV."""
    return findings.pareto_summary(product_pareto(spark, data_dir))


def report_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom channels, categories and customer segments."""
    required_columns = (
        "order_id",
        "order_ts",
        "channel",
        "category",
        "user_id",
        "quantity",
        "amount",
        "is_valid",
    )
    orders_df = checkpoint_to_shared_folder(
        valid_orders(clean_orders(spark, data_dir)).select(*required_columns)
    )
    return findings.report_highlights(
        sales.channel_gmv(orders_df),
        sales.category_gmv(orders_df),
        traffic.traffic_channel_quality(load_traffic(spark, data_dir), orders_df),
        rfm.rfm_segments(rfm.rfm_customers(orders_df)),
    )
