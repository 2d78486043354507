"""Batch job for analysing a detail order sheet."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.detail.analysis import DetailAnalysis
from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.detail.notes import CLEANING_RULES, DEFINITIONS
from tallyhouse.detail.quality import cleaning_log
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.outcome import RunResult, publish_validation
from tallyhouse.schema import DETAIL_OPTIONAL
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, Record, as_record, as_records

PUBLISHED_TABLES = (
    "summary",
    "rfm_segments",
    "top_products",
    "brand_top10",
    "channel_gmv",
    "monthly_gmv",
    "category_gmv",
    "region_gmv",
    "traffic_channel_quality",
    "refunds_by_channel",
    "carrier_scorecard",
)
_RECORDED_TABLES = (
    "gmv_reconciliation",
    "integrity_checks",
    "raw_quality_profile",
    "cleaning_log",
)


def run_detail_analysis(inputs: DetailInputs, output_dir: str) -> RunResult:
    """Clean the sheet and publish the cleaned orders, result tables, logs and validation results.

    A sheet missing required columns is rejected. Failed checks are recorded but do not fail the job.
    """
    spark = inputs.sheet.sparkSession
    with Publication(spark, output_dir) as publication:
        analysis = inputs.cleaned_into(publication).with_subtotals()
        jobs = {
            **{
                name: partial(_collect_records, analysis, name)
                for name in _RECORDED_TABLES
            },
            **{
                name: partial(_publish_table, analysis, name, publication)
                for name in PUBLISHED_TABLES
            },
            "clean_orders_csv": partial(
                publication.csv, "clean_orders_csv", analysis.orders
            ),
            "limitations": inputs.limitations,
        }
        results = run_concurrently(spark, jobs)
        cleaning_document = build_cleaning_document(
            inputs.sheet, *results["cleaning_log"]
        )
        publication.json(
            "cleaning_log.json",
            {
                "raw_quality_profile": results["raw_quality_profile"][0],
                **cleaning_document,
            },
        )
        publication.json(
            "notes.json",
            {"definitions": DEFINITIONS, "limitations": results["limitations"]},
        )
        passed = publish_validation(
            publication, results["gmv_reconciliation"] + results["integrity_checks"]
        )
    return RunResult(publication.folder, results["summary"], passed)


def publish_cleaning_log(sheet: DataFrame, output_dir: str) -> RunResult:
    """Publish only the cleaning log of a sheet, as a table and as JSON."""
    with Publication(sheet.sparkSession, output_dir) as publication:
        log_df = publication.table(
            "cleaning_log", cleaning_log(sheet, clean_orders(sheet))
        )
        publication.json(
            "cleaning_log.json", build_cleaning_document(sheet, as_record(log_df))
        )
    return RunResult(publication.folder, log_df)


def build_cleaning_document(sheet: DataFrame, counts: Record) -> Record:
    """Combine the cleaning counts with the rules applied and the optional columns present or missing."""
    present_cols = [name for name in DETAIL_OPTIONAL if name in sheet.columns]
    missing_cols = [name for name in DETAIL_OPTIONAL if name not in present_cols]
    return {
        **counts,
        "optional_columns_supplied": present_cols,
        "optional_columns_absent": missing_cols,
        "rules": CLEANING_RULES,
    }


def _publish_table(
    analysis: DetailAnalysis, name: str, publication: Publication
) -> DataFrame:
    return publication.table(name, analysis.table(name))


def _collect_records(analysis: DetailAnalysis, name: str) -> list[Record]:
    return as_records(analysis.table(name))
