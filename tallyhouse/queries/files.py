"""Queries that classify and read submitted order files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.entry_points import report_files
from tallyhouse.plans.files_run import run_order_files
from tallyhouse.queries.inputs import header_aliases
from tallyhouse.sources import order_files, upload_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_work_folder
from tallyhouse.upload.cleaning import clean_lines
from tallyhouse.upload.metrics import refunds_and_gmv


def order_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order file pipeline and return the outcome and totals for each file."""
    files_df = read_table(spark, data_dir, "order_files")
    result = run_order_files(
        files_df, header_aliases(spark, data_dir), new_work_folder(spark, "files-run")
    )
    return result.summary.drop("file_name", "last_order_ts")


def detail_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse each detail sheet separately and return its key metrics and limitations."""
    return report_files(spark, data_dir, new_work_folder(spark, "file-reports")).summary


def route_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as a detail sheet, an order-level export or unusable, and list its missing fields."""
    return _load_routed_files(spark, data_dir).select(*order_files.ROUTING_COLUMNS)


def read_detail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all detail sheets into one DataFrame of raw string records."""
    return order_files.detail_records(_load_routed_files(spark, data_dir))


def read_order_level_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order-level exports into one DataFrame of raw string records."""
    return order_files.order_level_records(_load_routed_files(spark, data_dir))


def upload_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's delimiter and header-to-field mapping."""
    return upload_files.upload_headers(
        read_table(spark, data_dir, "order_files"), header_aliases(spark, data_dir)
    )


def upload_file_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is a valid upload and which analyses its columns support."""
    return upload_files.upload_acceptance(
        read_table(spark, data_dir, "order_files"), header_aliases(spark, data_dir)
    )


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid upload files into one DataFrame of raw string records."""
    return upload_files.upload_records(
        read_table(spark, data_dir, "order_files"), header_aliases(spark, data_dir)
    )


def upload_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, refunds and GMV separately for each valid upload file."""
    lines_df = read_upload_files(spark, data_dir).withColumnRenamed(
        "record_no", "row_no"
    )
    return refunds_and_gmv(clean_lines(lines_df, within=["file_id"]), by="file_id")


def _load_routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_files.route_files(
        read_table(spark, data_dir, "order_files"), header_aliases(spark, data_dir)
    )
