"""Queries on the upload, which has one row per order line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import traffic
from tallyhouse.plans.entry_points import analyse_upload
from tallyhouse.plans.exports import export_upload_view
from tallyhouse.plans.view_run import summarise_upload_views
from tallyhouse.queries.inputs import load_catalog, load_traffic, upload_clean_lines
from tallyhouse.schema import UNKNOWN
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_work_folder
from tallyhouse.upload import baskets, cleaning, metrics
from tallyhouse.views import UNFILTERED_VIEW, View

SECOND_HALF = View(
    "second_half",
    date(2024, 7, 1),
    date(2024, 12, 31),
    choices=("雀屿购", "萤汀直播", UNKNOWN),
)


def upload_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upload pipeline and return its sales, refund and fulfilment metrics."""
    return analyse_upload(spark, data_dir, new_work_folder(spark, "upload-run")).summary


def upload_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text statuses to refunded, unpaid, cancelled or completed."""
    return cleaning.status_labels(read_table(spark, data_dir, "upload_lines"))


def upload_parse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IDs, numbers and timestamps leniently."""
    return cleaning.parsed_cells(read_table(spark, data_dir, "upload_lines"))


def upload_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the upload's data quality issues as counts and as shares of its rows."""
    return cleaning.quality_profile(read_table(spark, data_dir, "upload_lines"))


def upload_channel_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV and refund rate per channel, counting each multi-line order once."""
    return metrics.refunds_and_gmv(upload_clean_lines(spark, data_dir))


def upload_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by channel, category, month, brand and refund reason."""
    return metrics.breakdowns(
        upload_clean_lines(spark, data_dir), load_catalog(spark, data_dir)
    )


def upload_folded_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel and category GMV in at most six groups each, combining the smallest as needed."""
    return metrics.top_shares_with_others(upload_clean_lines(spark, data_dir))


def upload_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by GMV, with cumulative share."""
    return metrics.top_products(upload_clean_lines(spark, data_dir))


def upload_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and GMV for each of the four RFM segments."""
    return metrics.rfm_segments(upload_clean_lines(spark, data_dir))


def upload_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent order lines."""
    return metrics.get_latest_lines(upload_clean_lines(spark, data_dir))


def upload_report_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channel, category and month, plus repurchase and customer concentration metrics."""
    return metrics.report_observations(upload_clean_lines(spark, data_dir))


def upload_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active catalog products that appear in a valid order line."""
    return metrics.sell_through(
        upload_clean_lines(spark, data_dir), load_catalog(spark, data_dir)
    )


def upload_traffic_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's traffic funnel alongside its GMV from the upload."""
    return traffic.traffic_channel_quality(
        load_traffic(spark, data_dir), upload_clean_lines(spark, data_dir)
    )


def upload_filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload metrics and the traffic funnel, both unfiltered and for three channels in H2 2024."""
    return summarise_upload_views(
        upload_clean_lines(spark, data_dir),
        load_traffic(spark, data_dir),
        [UNFILTERED_VIEW, SECOND_HALF],
    )


def upload_filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export H2 2024 order lines for three channels to CSV and return the rows read back from it."""
    upload_df = read_table(spark, data_dir, "upload_lines")
    lines_df = export_upload_view(
        upload_df, SECOND_HALF, new_work_folder(spark, "upload-export")
    ).summary
    output_columns = (
        "order_id",
        "order_ts",
        "channel",
        "product_name",
        "quantity",
        "stated_amount",
        "status",
        "refund_reason",
    )
    return lines_df.withColumnRenamed("amount", "stated_amount").select(
        "row_no", *output_columns
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought in the same order."""
    return baskets.frequent_product_sets(upload_clean_lines(spark, data_dir))
