"""Queries on the order-level export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.order_level import checks, cleaning, metrics
from tallyhouse.plans.entry_points import analyse_order_level
from tallyhouse.plans.view_run import summarise_order_level_views
from tallyhouse.queries.inputs import order_level_clean
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import checkpoint_to_shared_folder, new_work_folder
from tallyhouse.views import View

_QUARTER = (date(2024, 10, 1), date(2024, 12, 31))
REGION_VIEWS = (
    View("all_regions", *_QUARTER),
    View("three_regions", *_QUARTER, choices=("岚川省", "澜屿省", "沅浦市")),
    View("no_regions", *_QUARTER, choices=()),
)


def order_level_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-level pipeline and return its headline metrics."""
    return analyse_order_level(
        spark, data_dir, new_work_folder(spark, "order-level-run")
    ).summary


def order_level_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped rows, missing values and amount totals after cleaning."""
    export_df = read_table(spark, data_dir, "platform_orders")
    return cleaning.cleaning_log(export_df, cleaning.clean_export(export_df))


def order_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, payments and refunds by order date."""
    return metrics.daily(order_level_clean(spark, data_dir))


def order_level_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by amount paid."""
    return metrics.regions(order_level_clean(spark, data_dir))


def order_level_amount_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the paid and refunded amounts with the ordered amount."""
    return metrics.amount_structure(order_level_clean(spark, data_dir))


def order_level_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which analyses the export supports, with a reason for each unsupported one."""
    return metrics.availability(order_level_clean(spark, data_dir))


def payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of hours from order to payment."""
    return metrics.payment_lag(order_level_clean(spark, data_dir))


def approx_payment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hours from order to payment, per month and overall."""
    return metrics.approx_payment_lag_quantiles(order_level_clean(spark, data_dir))


def order_level_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily and regional aggregates against the cleaned rows."""
    return checks.order_level_checks(
        checkpoint_to_shared_folder(order_level_clean(spark, data_dir))
    )


def order_level_filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q4 2024 metrics for each region filter: all regions, three regions and none."""
    summary_df = summarise_order_level_views(
        order_level_clean(spark, data_dir), REGION_VIEWS
    )
    count_columns = ("row_count", "undated_rows", "orders")
    return summary_df.select(
        "view_name",
        *count_columns,
        *cleaning.AMOUNTS,
        "pay_time_rate",
        "positive_paid_rate"
    )
