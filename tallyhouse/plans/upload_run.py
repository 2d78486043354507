"""Batch analysis of an upload with one row per order line."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import concat_columns
from tallyhouse.plans.outcome import RunResult
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, Record, as_record, as_records
from tallyhouse.sources.upload_files import ANALYSIS_REQUIRED_FIELDS
from tallyhouse.upload import metrics
from tallyhouse.upload.cleaning import clean_lines, quality_profile
from tallyhouse.views import UNFILTERED_VIEW, View

_MISSING_AUXILIARY_REASONS = {
    "conversion": "An upload comes without a traffic table.",
    "sell_through": "An upload comes without a product list.",
}
_METRICS_BY_ANALYSIS = {
    "refunds": ("refund_orders", "refund_amount", "refund_rate"),
    "late_rate": ("late_rate",),
    "overdue_rate": ("overdue_rate",),
}


def run_upload_analysis(
    upload: DataFrame, output_dir: str, view: View = UNFILTERED_VIEW
) -> RunResult:
    """Clean the upload and publish its quality profile, plus the order lines and a JSON summary for ``view``.

    An upload is rejected unless it has order ids and either amounts or both prices and quantities.
    Metrics that depend on missing columns are null, with the reason recorded in the summary.
    """
    unavailable = _find_unavailable_analyses(upload)

    def nullify_unavailable_metrics(report: DataFrame) -> DataFrame:
        unavailable_metrics = {
            metric
            for analysis in unavailable
            for metric in _METRICS_BY_ANALYSIS.get(analysis, ())
        }
        return report.withColumns(
            {
                name: F.when(F.lit(False), F.col(name))
                for name in unavailable_metrics & set(report.columns)
            }
        )

    with Publication(upload.sparkSession, output_dir) as publication:
        lines = publication.table(
            "clean_lines",
            clean_lines(upload).filter(view.keeps("channel", undated=True)),
        )
        headline_metrics = concat_columns(
            upload.agg(F.count("*").alias("raw_rows")), metrics.headline_figures(lines)
        )
        channel_metrics = metrics.refunds_and_gmv(lines).orderBy(F.desc("gmv"))
        jobs = {
            "quality_profile": lambda: as_records(
                publication.table("quality_profile", quality_profile(upload))
            ),
            "figures": lambda: publication.table(
                "headline_figures", nullify_unavailable_metrics(headline_metrics)
            ),
            "channels": lambda: as_records(
                nullify_unavailable_metrics(channel_metrics)
            ),
            "top_products": lambda: as_records(
                metrics.top_products(lines).orderBy("gmv_rank")
            ),
            "rfm_segments": lambda: as_records(
                metrics.rfm_segments(lines).orderBy(F.desc("gmv"))
            ),
        }
        results = run_concurrently(upload.sparkSession, jobs)
        summary = {
            "filters": asdict(view),
            **results,
            "figures": as_record(results["figures"]),
        }
        publication.json("summary.json", {**summary, "unavailable": unavailable})
    return RunResult(publication.folder, results["figures"])


def _find_unavailable_analyses(upload: DataFrame) -> Record:
    """Map each analysis that is unavailable for this upload to the reason."""
    reasons = dict(_MISSING_AUXILIARY_REASONS)
    for analysis, required_fields in ANALYSIS_REQUIRED_FIELDS.items():
        if missing_fields := [
            field for field in required_fields if field not in upload.columns
        ]:
            reasons[analysis.removeprefix("can_")] = (
                f"The upload lacks {', '.join(missing_fields)}."
            )
    return reasons
