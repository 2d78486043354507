"""Loaders for the cleaned input tables that the other queries build on."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import cleaning, products, traffic
from tallyhouse.order_level.cleaning import clean_export
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.tables import read_table
from tallyhouse.upload.cleaning import clean_lines


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per order with typed columns, recomputed amount, validity flag and filled dimensions."""
    return cleaning.clean_orders(read_table(spark, data_dir, "order_sheet"))


def order_level_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and deduplicate the order-level export, keeping the first row per order."""
    return clean_export(read_table(spark, data_dir, "platform_orders"))


def upload_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed upload lines with exact duplicates removed."""
    return clean_lines(read_table(spark, data_dir, "upload_lines"))


def load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic rows with numeric counts, dropping rows whose date cannot be parsed."""
    return traffic.load_traffic(read_table(spark, data_dir, "traffic_counts"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every product catalog listing with a numeric list price."""
    return products.load_catalog(read_table(spark, data_dir, "product_master"))


def header_aliases(spark: SparkSession, data_dir: str) -> HeaderAliases:
    """Load the accepted column header aliases."""
    return HeaderAliases(read_table(spark, data_dir, "header_aliases"))
