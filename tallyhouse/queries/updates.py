"""Incremental batch loads and streaming jobs. Each query returns the final state of its table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads import order_table, product_table
from tallyhouse.queries.inputs import header_aliases
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.storage import new_work_folder
from tallyhouse.streaming.customers import CustomerTotals
from tallyhouse.streaming.intake import FileIntake
from tallyhouse.streaming.orders import CleanOrders, QualityMonitor
from tallyhouse.streaming.totals import (
    ChannelDailyGmv,
    LateShipmentAlerts,
    TrafficConservation,
)


def incremental_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order sheet in quarterly batches and return the cleaned orders."""
    table = order_table(spark, new_work_folder(spark, "orders"))
    orders_df = table.load_by_quarter(read_table(spark, data_dir, "order_sheet"))
    output_columns = (
        "row_no",
        "order_id",
        "order_ts",
        "channel",
        "user_id",
        "status",
        "amount",
        "is_valid",
    )
    return orders_df.select(*output_columns, "times_seen", "first_received_at")


def product_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product catalog in quarterly batches and return each product's current listing."""
    table = product_table(spark, new_work_folder(spark, "products"))
    return table.load_by_quarter(read_table(spark, data_dir, "product_master"))


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a raw order stream that contains duplicates and late-arriving rows."""
    orders_df = CleanOrders(spark, new_work_folder(spark, "clean-orders")).catch_up(
        _stream_order_sheet(spark, data_dir)
    )
    output_columns = (
        "row_no",
        "order_id",
        "order_ts",
        "channel",
        "product_id",
        "user_id",
        "status",
    )
    return orders_df.select(
        *output_columns, "unit_price", "quantity", "amount", "is_valid"
    )


def stream_channel_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV, orders and refunds by day and channel."""
    return ChannelDailyGmv(spark, new_work_folder(spark, "channel-days")).catch_up(
        _stream_order_sheet(spark, data_dir)
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's order count, spend, and first and last order."""
    return CustomerTotals(spark, new_work_folder(spark, "customer-totals")).catch_up(
        _stream_order_sheet(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in incoming rows by arrival date."""
    return QualityMonitor(spark, new_work_folder(spark, "quality-monitor")).catch_up(
        _stream_order_sheet(spark, data_dir)
    )


def stream_late_shipment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier and week whose late-shipment rate exceeds the 4% threshold."""
    return LateShipmentAlerts(spark, new_work_folder(spark, "late-alerts")).catch_up(
        _stream_order_sheet(spark, data_dir)
    )


def stream_traffic_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts in the traffic stream against the order stream by month and channel."""
    job = TrafficConservation(spark, new_work_folder(spark, "traffic-conservation"))
    return job.catch_up(
        stream_table(spark, data_dir, "traffic_counts"),
        _stream_order_sheet(spark, data_dir),
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files and count files, bytes and stored records by routing outcome."""
    job = FileIntake(
        spark, new_work_folder(spark, "file-intake"), header_aliases(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "order_files"))


def _stream_order_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_sheet")
