"""Batch analysis of an order-level export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.order_level import metrics
from tallyhouse.order_level.checks import order_level_checks
from tallyhouse.order_level.cleaning import clean_export, cleaning_log
from tallyhouse.plans.outcome import RunResult, publish_validation
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, as_record, as_records
from tallyhouse.views import UNFILTERED_VIEW, View

METRIC_DEFINITIONS = {
    "orders": "Distinct order ids.",
    "pay_time_rate": "Share of orders with a payment time. It is no completion rate.",
    "positive_paid_rate": "Share of orders with a paid amount above 0.",
    "paid_aov": "Paid amount per order with a paid amount above 0.",
    "refund_orders": "Orders with a refund amount above 0.",
    "refund_to_order_amount": "Refunded over ordered amount: a ratio of two source columns, not a loss rate.",
    "payment_lag": "Hours from order to payment, over orders that were not paid before they were placed.",
}


def run_order_level_analysis(
    export: DataFrame, output_dir: str, view: View = UNFILTERED_VIEW
) -> RunResult:
    """Clean the export and publish its cleaning log, plus the rows, metrics, availability and validation for ``view``.

    An export with missing required columns is rejected. Failed checks are recorded but do not abort the run.
    """
    with Publication(export.sparkSession, output_dir) as publication:
        all_orders = publication.table("clean_orders", clean_export(export))
        orders = all_orders.filter(view.keeps("province", undated=True))
        jobs = {
            "payment_lag": lambda: publication.table(
                "payment_lag", metrics.payment_lag(orders)
            ),
            "headline": lambda: publication.table(
                "headline_figures", metrics.headline_figures(orders)
            ),
            "daily": lambda: publication.table("daily", metrics.daily(orders)),
            "regions": lambda: publication.table("regions", metrics.regions(orders)),
            "csv": lambda: publication.csv("clean_orders_csv", orders),
            "log": lambda: publication.json(
                "cleaning_log.json", as_record(cleaning_log(export, all_orders))
            ),
            "availability": lambda: as_records(metrics.availability(orders)),
            "checks": lambda: as_records(order_level_checks(orders)),
        }
        results = run_concurrently(export.sparkSession, jobs)
        publication.json(
            "notes.json",
            {
                "availability": results["availability"],
                "definitions": METRIC_DEFINITIONS,
            },
        )
        passed = publish_validation(publication, results["checks"])
    summary = (
        results["headline"]
        .drop("row_count", "undated_rows")
        .withColumn("checks_passed", F.lit(passed))
    )
    return RunResult(publication.folder, summary, passed)
