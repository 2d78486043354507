"""Job entry points that take an input path and an output directory.

The input is either a directory of raw Parquet tables or an exported file.
"""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.detail_run import run_detail_analysis
from tallyhouse.plans.document import publish_analysis_document
from tallyhouse.plans.file_reports import run_file_reports
from tallyhouse.plans.files_run import run_order_files, run_workbooks
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.order_level_run import run_order_level_analysis
from tallyhouse.plans.outcome import RunResult
from tallyhouse.plans.upload_run import run_upload_analysis
from tallyhouse.plans.view_analysis import run_view_analysis
from tallyhouse.plans.view_run import run_filtered_views
from tallyhouse.plans.workbook_export import export_workbooks
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.order_files import load_files
from tallyhouse.sources.sheets import CsvExport, read_orders
from tallyhouse.sources.spellings import CATALOG, DETAIL, ORDER_LEVEL, TRAFFIC, UPLOAD
from tallyhouse.sources.tables import read_optional_table, read_table
from tallyhouse.storage import glob_paths
from tallyhouse.views import UNFILTERED_VIEW, View

_COMPANION_PROFILES = {"traffic_counts": TRAFFIC, "product_master": CATALOG}


def analyse(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Analyse an order sheet, falling back to order-level analysis if an exported file is not a detail sheet.

    For a file input, the optional traffic_counts.csv and product_master.csv are read from the same directory.
    """
    profile, raw_df = _orders(spark, source, "order_sheet", DETAIL)
    if profile == ORDER_LEVEL:
        return run_order_level_analysis(raw_df, output_dir)
    return run_detail_analysis(_load_detail_inputs(raw_df, source), output_dir)


def document(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Publish the complete analysis of an order sheet as one JSON document."""
    _, sheet = _orders(spark, source, "order_sheet", DETAIL)
    return publish_analysis_document(_load_detail_inputs(sheet, source), output_dir)


def analyse_view(
    spark: SparkSession, source: str, output_dir: str, view: View
) -> RunResult:
    """Recompute and export an order sheet's metrics, filtered by date range and channel."""
    _, sheet = _orders(spark, source, "order_sheet", DETAIL)
    return run_filtered_views(_load_detail_inputs(sheet, source), [view], output_dir)


def analyse_filtered(
    spark: SparkSession,
    source: str,
    output_dir: str,
    view: View,
    segment: str | None = None,
) -> RunResult:
    """Publish the full analysis filtered by date range and channel, listing all customers or one RFM segment."""
    _, sheet = _orders(spark, source, "order_sheet", DETAIL)
    return run_view_analysis(
        _load_detail_inputs(sheet, source), view, output_dir, segment
    )


def export_analysis(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Publish an order sheet's cleaned orders and analysis as spreadsheet workbooks with live formulas."""
    _, sheet = _orders(spark, source, "order_sheet", DETAIL)
    return export_workbooks(
        _load_detail_inputs(sheet, source), _aliases(spark, source), output_dir
    )


def analyse_order_level(
    spark: SparkSession, source: str, output_dir: str, view: View = UNFILTERED_VIEW
) -> RunResult:
    """Analyse an order-level export, which contains payments but no product or buyer data."""
    _, raw_df = _orders(spark, source, "platform_orders", ORDER_LEVEL)
    return run_order_level_analysis(raw_df, output_dir, view)


def analyse_upload(
    spark: SparkSession, source: str, output_dir: str, view: View = UNFILTERED_VIEW
) -> RunResult:
    """Analyse a merchant's upload, in which an order may have multiple line items."""
    if _is_csv_export(spark, source):
        return run_upload_analysis(_read_csv(spark, source, UPLOAD), output_dir, view)
    return run_upload_analysis(
        read_table(spark, source, "upload_lines"), output_dir, view
    )


def analyse_files(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Route and aggregate order files from a directory's order_files table, falling back to the files it contains."""
    return run_order_files(
        _load_files(spark, source), _aliases(spark, source), output_dir
    )


def report_files(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Publish the full analysis of each detail sheet in a batch of order files."""
    return run_file_reports(
        _load_files(spark, source), _aliases(spark, source), output_dir
    )


def analyse_workbooks(spark: SparkSession, source: str, output_dir: str) -> RunResult:
    """Route and aggregate a directory of .xlsx workbooks, and report corrupt and rejected files."""
    return run_workbooks(
        load_files(spark, source), HeaderAliases.built_in(spark), output_dir
    )


def _load_files(spark: SparkSession, source: str) -> DataFrame:
    files_df = read_optional_table(spark, source, "order_files")
    return load_files(spark, source) if files_df is None else files_df


def _aliases(spark: SparkSession, source: str) -> HeaderAliases:
    aliases_df = read_optional_table(spark, source, "header_aliases")
    return (
        HeaderAliases.built_in(spark)
        if aliases_df is None
        else HeaderAliases(aliases_df)
    )


def _is_csv_export(spark: SparkSession, source: str) -> bool:
    return not glob_paths(spark, source, "*.parquet")


def _orders(
    spark: SparkSession, source: str, table_name: str, table_profile: str
) -> tuple[str, DataFrame]:
    if _is_csv_export(spark, source):
        return read_orders(spark, source, HeaderAliases.built_in(spark))
    return table_profile, read_table(spark, source, table_name)


def _read_csv(spark: SparkSession, path: str, profile: str) -> DataFrame:
    return CsvExport.inspect(spark, path).read(HeaderAliases.built_in(spark), profile)


def _load_detail_inputs(sheet: DataFrame, source: str) -> DetailInputs:
    spark = sheet.sparkSession
    if not _is_csv_export(spark, source):
        return DetailInputs.of(sheet, partial(read_optional_table, spark, source))

    def read_companion_csv(name: str) -> DataFrame | None:
        paths = glob_paths(
            spark, posixpath.dirname(source.rstrip("/")) or ".", f"{name}.csv"
        )
        return _read_csv(spark, paths[0], _COMPANION_PROFILES[name]) if paths else None

    return DetailInputs.of(sheet, read_companion_csv)
