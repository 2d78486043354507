"""Shipping and delivery performance queries on the order sheet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import findings, fulfilment
from tallyhouse.queries.inputs import clean_orders


def ship_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from order to shipment and compare the late rate with the 4% threshold."""
    return fulfilment.ship_lag_summary(clean_orders(spark, data_dir))


def ship_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped orders by whole days from order to shipment."""
    return fulfilment.ship_lag_histogram(clean_orders(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery time, the overdue rate and the order-to-delivery funnel."""
    return fulfilment.delivery_summary(clean_orders(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers by lead time and on-time performance."""
    return fulfilment.carrier_scorecard(clean_orders(spark, data_dir))


def fulfilment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late and overdue rates by order month."""
    return fulfilment.fulfilment_monthly(clean_orders(spark, data_dir))


def fulfilment_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly rates, the worst month and the months above the 4% threshold."""
    return findings.fulfilment_trend_summary(fulfilment_monthly(spark, data_dir))
