"""Customer value and loyalty queries over the order sheet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import customers, estimates, rfm
from tallyhouse.plans.exports import export_segment
from tallyhouse.queries.inputs import clean_orders
from tallyhouse.storage import new_work_folder

MIGRATION_SINCE = date(2025, 1, 1)


def rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM) and assign a segment."""
    return rfm.rfm_customers(clean_orders(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, GMV and average metrics for each RFM segment."""
    return rfm.rfm_segments(rfm_customers(spark, data_dir))


def rfm_drilldown_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win-back customers ranked by descending spend, and export them as CSV."""
    return export_segment(
        clean_orders(spark, data_dir),
        rfm.WIN_BACK,
        new_work_folder(spark, "win-back-list"),
    ).summary


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer migration between RFM segments since the end of 2024."""
    return rfm.segment_migration(clean_orders(spark, data_dir), MIGRATION_SINCE)


def repurchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise repeat customers and orders per customer."""
    return customers.repurchase_summary(
        customers.buyer_totals(clean_orders(spark, data_dir))
    )


def purchase_frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four buckets by order count."""
    return customers.purchase_frequency_buckets(
        customers.buyer_totals(clean_orders(spark, data_dir))
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of GMV from the top 10% of customers."""
    return customers.customer_concentration(
        customers.buyer_totals(clean_orders(spark, data_dir))
    )


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by the month of their first valid order."""
    return customers.customer_acquisition(clean_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-order cohort."""
    return customers.cohort_retention(clean_orders(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by month and channel, with subtotals."""
    return estimates.approx_distinct_customers(clean_orders(spark, data_dir))


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tertile cut points for the customer RFM metrics."""
    return estimates.approx_rfm_cut_points(clean_orders(spark, data_dir))
