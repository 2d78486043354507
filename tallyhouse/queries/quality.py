"""Parsing, data quality and reconciliation queries on the order sheet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import views
from tallyhouse.detail import checks, cleaning, quality
from tallyhouse.plans.detail_run import publish_cleaning_log
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.queries.inputs import (
    clean_orders,
    order_level_clean,
    upload_clean_lines,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import checkpoint_to_shared_folder, new_work_folder


def parse_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monetary, quantity and promised-days strings as numbers; invalid values become null."""
    return cleaning.parse_numeric_columns(read_table(spark, data_dir, "order_sheet"))


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format timestamps and derive the month and the lags in whole days."""
    return cleaning.parse_time_columns(read_table(spark, data_dir, "order_sheet"))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality issues in the raw order sheet."""
    return quality.raw_quality_profile(read_table(spark, data_dir, "order_sheet"))


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of dropped rows and unresolved issues, and publish it as JSON with the cleaning rules."""
    sheet_df = read_table(spark, data_dir, "order_sheet")
    return publish_cleaning_log(
        sheet_df, new_work_folder(spark, "cleaning-log")
    ).summary


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dropped duplicate and how it differs from the retained row, to trace lost status changes."""
    return quality.duplicate_order_audit(read_table(spark, data_dir, "order_sheet"))


def metric_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources and analyses are available, with a reason for each unavailable one."""
    inputs = DetailInputs.from_folder(spark, data_dir)
    return quality.metric_availability(
        cleaning.clean_orders(inputs.sheet), inputs.traffic, inputs.catalog
    )


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels, regions and date bounds available as view filters."""
    return views.filter_choices(
        detail=(clean_orders(spark, data_dir), "channel"),
        order_level=(order_level_clean(spark, data_dir), "province"),
        upload=(upload_clean_lines(spark, data_dir), "channel"),
    )


def gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every monetary rollup against the headline GMV."""
    return checks.gmv_reconciliation(
        checkpoint_to_shared_folder(
            checks.preaggregate_orders(clean_orders(spark, data_dir))
        )
    )


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts, amounts, funnels, traffic and sell-through for consistency."""
    inputs = DetailInputs.from_folder(spark, data_dir)
    profile_df = quality.raw_quality_profile(inputs.sheet)
    orders_df = checkpoint_to_shared_folder(
        cleaning.clean_orders(inputs.sheet).select(*checks.INTEGRITY_COLUMNS)
    )
    return checks.integrity_checks(
        profile_df, orders_df, inputs.traffic, inputs.catalog
    )
