"""Traffic funnel queries and comparisons with the order sheet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import traffic
from tallyhouse.queries.inputs import clean_orders, load_traffic


def traffic_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure-to-order funnel and its conversion rates."""
    return traffic.traffic_funnel(load_traffic(spark, data_dir))


def traffic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and order conversion by month."""
    return traffic.traffic_monthly(load_traffic(spark, data_dir))


def traffic_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's conversion rate and compare its exposure share with its GMV share."""
    return traffic.traffic_channel_quality(
        load_traffic(spark, data_dir), clean_orders(spark, data_dir)
    )


def traffic_cell_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts in the traffic data against the order sheet by day and channel."""
    return traffic.traffic_cell_reconciliation(
        load_traffic(spark, data_dir), clean_orders(spark, data_dir)
    )
