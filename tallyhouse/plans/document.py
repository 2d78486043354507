"""Publish the complete detail analysis as a single nested JSON document."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail import findings
from tallyhouse.detail.analysis import DetailAnalysis
from tallyhouse.detail.notes import DEFINITIONS
from tallyhouse.detail.products import TOP_PRODUCTS
from tallyhouse.plans.detail_run import build_cleaning_document
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.outcome import RunResult, publish_validation, verdict
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, Record, as_record, as_records
from tallyhouse.storage import checkpoint_to_shared_folder

# Section -> {table name: sort expression}. None marks a single-row table.
LAYOUT = {
    "overview": {"headline_kpis": None, "metric_availability": "topic"},
    "sales": {
        "channel_gmv": "gmv_rank",
        "monthly_gmv": "order_month",
        "category_gmv": "gmv_rank",
        "top_products": "gmv_rank",
        "brand_top10": "gmv_rank",
        "sell_through": None,
        "sku_exceptions": "struct(finding, product_id)",
        "refunds_by_channel": "struct(is_total, -refund_rate, channel)",
        "refund_reasons": "struct(-refunds, refund_reason)",
    },
    "customers": {
        "rfm_segments": "struct(-gmv, segment)",
        "repurchase_summary": None,
        "purchase_frequency_buckets": "bucket",
        "customer_acquisition": "first_month",
        "customer_concentration": None,
        "region_gmv": "gmv_rank",
    },
    "traffic": {
        "traffic_funnel": None,
        "traffic_channel_quality": "struct(-exposure, channel)",
        "traffic_monthly": "traffic_month",
    },
    "fulfilment": {
        "ship_lag_summary": None,
        "ship_lag_histogram": "lag_days",
        "delivery_summary": None,
        "carrier_scorecard": "late_rank",
        "fulfilment_monthly": "order_month",
    },
    "findings": {
        "report_highlights": "finding",
        "monthly_trend_drivers": None,
        "pareto_summary": None,
        "fulfilment_trend_summary": None,
    },
    "quality": {"raw_quality_profile": None, "cleaning_log": None},
    "validation": {
        "gmv_reconciliation": "check_name",
        "integrity_checks": "check_name",
    },
}

# Product and free-text tables grow with the data, so the document references them instead of embedding them.
ATTACHED_TABLES = ("sku_exceptions", "refund_reasons")

_FINDING_SOURCE_TABLES = (
    "channel_gmv",
    "category_gmv",
    "traffic_channel_quality",
    "rfm_segments",
)


def publish_analysis_document(inputs: DetailInputs, output_dir: str) -> RunResult:
    """Write ``analysis.json``. The returned summary has one row per entry, with its ``content`` as JSON.

    :data:`ATTACHED_TABLES` are written in full alongside the document and referenced from it, regardless of size.
    """
    spark = inputs.sheet.sparkSession
    with Publication(spark, output_dir) as publication:
        document = analysis_document(inputs.cleaned_into(publication), publication)
        document["notes"] = {
            "definitions": DEFINITIONS,
            "limitations": inputs.limitations(),
        }
        validation = document["validation"]
        passed = publish_validation(
            publication,
            validation["gmv_reconciliation"] + validation["integrity_checks"],
        )
        validation["status"] = verdict(passed)
        publication.json("analysis.json", document)
    return RunResult(
        publication.folder, _entries(spark, publication.path("analysis.json")), passed
    )


def analysis_document(
    analysis: DetailAnalysis, publication: Publication
) -> dict[str, Record]:
    """Build the document, nesting each table in :data:`LAYOUT` under its section."""
    prepared_tables = _tables_with_findings(analysis)

    def build_entry(name: str, sort_expr: str | None) -> list[Record] | Record | None:
        df = prepared_tables[name] if name in prepared_tables else analysis.table(name)
        if sort_expr is None:
            return as_record(df)
        sorted_df = df.orderBy(F.expr(sort_expr))
        return (
            publication.attach(name, sorted_df)
            if name in ATTACHED_TABLES
            else as_records(sorted_df)
        )

    jobs = {
        name: partial(build_entry, name, sort_expr)
        for tables in LAYOUT.values()
        for name, sort_expr in tables.items()
    }
    entries = run_concurrently(publication.spark, jobs)
    entries["cleaning_log"] = build_cleaning_document(
        analysis.sheet, entries["cleaning_log"]
    )
    return {
        section: {name: entries[name] for name in tables}
        for section, tables in LAYOUT.items()
    }


def _tables_with_findings(analysis: DetailAnalysis) -> dict[str, DataFrame]:
    """Return the findings and their source tables, checkpointing the sources to avoid recomputation."""

    def checkpoint_table(name: str) -> DataFrame:
        return checkpoint_to_shared_folder(analysis.table(name))

    source_names = (
        *_FINDING_SOURCE_TABLES,
        "product_pareto",
        "monthly_gmv",
        "fulfilment_monthly",
    )
    tables = run_concurrently(
        analysis.orders.sparkSession,
        {name: partial(checkpoint_table, name) for name in source_names},
    )
    return {
        **tables,
        "top_products": tables["product_pareto"].filter(
            F.col("gmv_rank") <= TOP_PRODUCTS
        ),
        "report_highlights": findings.report_highlights(
            *[tables[name] for name in _FINDING_SOURCE_TABLES]
        ),
        "monthly_trend_drivers": findings.monthly_trend_drivers(tables["monthly_gmv"]),
        "pareto_summary": findings.pareto_summary(tables["product_pareto"]),
        "fulfilment_trend_summary": findings.fulfilment_trend_summary(
            tables["fulfilment_monthly"]
        ),
    }


def _entries(spark: SparkSession, path: str) -> DataFrame:
    document = F.from_json("value", "map<string, map<string, variant>>")
    sections_df = spark.read.text(path, wholetext=True).select(
        F.explode(document).alias("section", "entries")
    )
    entries_df = sections_df.select(
        "section", F.explode("entries").alias("entry", "content")
    )
    return entries_df.withColumn("content", F.to_json("content"))
