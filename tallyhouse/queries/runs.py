"""End-to-end pipeline runs on the order sheet and its related tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.entry_points import (
    analyse,
    analyse_filtered,
    document,
    export_analysis,
)
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.view_run import run_filtered_views
from tallyhouse.storage import new_work_folder
from tallyhouse.views import View

_CHANNELS = ("岚禾商城", "Vornle Mall")
QUARTER = View("quarter", date(2024, 10, 1), date(2024, 12, 31), choices=_CHANNELS)
CHANNEL_VIEWS = (View("default"), View("channels", choices=_CHANNELS), QUARTER)


def detail_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, analyse, publish and validate the order data, then return the published summary."""
    return analyse(spark, data_dir, new_work_folder(spark, "detail-run")).summary.drop(
        "reason"
    )


def analysis_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full analysis as one JSON document and return its entries."""
    return document(
        spark, data_dir, new_work_folder(spark, "analysis-document")
    ).summary


def filtered_view_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and export three views: the default, two channels, and those channels in Q4 2024."""
    inputs = DetailInputs.from_folder(spark, data_dir)
    return run_filtered_views(
        inputs, CHANNEL_VIEWS, new_work_folder(spark, "filtered-views")
    ).summary


def filtered_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full analysis for two channels in Q4 2024 and return all published metrics."""
    return analyse_filtered(
        spark, data_dir, new_work_folder(spark, "filtered-analysis"), QUARTER
    ).summary


def analysis_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned orders and the analysis as workbooks, and return the orders read back from them."""
    return export_analysis(
        spark, data_dir, new_work_folder(spark, "workbook-export")
    ).summary
