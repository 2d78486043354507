"""Run the full detail analysis for one date range and channel selection."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.detail import rfm
from tallyhouse.detail.analysis import DetailAnalysis
from tallyhouse.detail.checks import preaggregate_orders
from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.detail.quality import raw_quality_profile
from tallyhouse.functions.times import day_of
from tallyhouse.operators.reshape import unpivot_to_rows, union_by_name
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.outcome import RunResult, publish_validation
from tallyhouse.schema import ALL
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, as_records
from tallyhouse.storage import checkpoint_to_shared_folder, scratch_tables
from tallyhouse.views import View

# Maps each published table to its row label column, or to None for single-row tables.
VIEW_TABLES = {
    "rfm_customers": "user_id",
    "rfm_segments": "segment",
    "headline_kpis": None,
    "channel_gmv": "channel",
    "monthly_gmv": "order_month",
    "product_pareto": "product_key",
    "category_gmv": "category",
    "brand_top10": "brand",
    "sell_through": None,
    "region_gmv": "province",
    "repurchase_summary": None,
    "purchase_frequency_buckets": "bucket",
    "customer_acquisition": "first_month",
    "customer_concentration": None,
    "refunds_by_channel": "channel",
    "refund_reasons": "refund_reason",
    "traffic_funnel": None,
    "traffic_channel_quality": "channel",
    "traffic_monthly": "traffic_month",
    "ship_lag_summary": None,
    "ship_lag_histogram": "lag_days",
    "delivery_summary": None,
    "carrier_scorecard": "carrier",
    "fulfilment_monthly": "order_month",
}


def run_view_analysis(
    inputs: DetailInputs, view: View, output_dir: str, segment: str | None = None
) -> RunResult:
    """Publish the result tables, orders and customers for ``view``. An RFM ``segment`` filters the customer export.

    Orders are cleaned before filtering; all totals, ranks and tiers use only the filtered orders. The catalog is
    not filtered, and the product ranking is limited to the top ranks. The summary has one row per metric value.
    """
    spark = inputs.sheet.sparkSession
    segment_filter = rfm.in_segment(segment)
    with Publication(spark, output_dir) as publication:
        analysis, bounded_view = _build_view_analysis(inputs, view, publication)

        def publish_table(name: str) -> dict[str, DataFrame]:
            return {
                name: publication.table(
                    name,
                    analysis.table(
                        "top_products" if name == "product_pareto" else name
                    ),
                )
            }

        def publish_rfm_tables() -> dict[str, DataFrame]:
            customers = publication.table(
                "rfm_customers", rfm.rfm_customers(analysis.orders)
            )
            publication.csv(
                "customers_csv",
                rfm.rank_segment_customers(
                    customers.filter(segment_filter), None
                ).orderBy("spend_rank"),
            )
            segments = publication.table("rfm_segments", rfm.rfm_segments(customers))
            return {"rfm_customers": customers, "rfm_segments": segments}

        non_rfm_tables = [
            name
            for name in (*VIEW_TABLES, "sku_exceptions", "gmv_reconciliation")
            if not name.startswith("rfm")
        ]
        results = run_concurrently(
            spark,
            {
                "rfm": publish_rfm_tables,
                **{name: partial(publish_table, name) for name in non_rfm_tables},
            },
        )
        tables = {
            name: table
            for job_tables in results.values()
            for name, table in job_tables.items()
        }
        publication.csv("orders_csv", analysis.orders)
        filters = {**asdict(bounded_view), "segment": segment}
        metadata = {
            "filters": filters,
            "empty": analysis.orders.isEmpty(),
            "limitations": inputs.limitations(),
        }
        publication.json("view.json", metadata)
        passed = publish_validation(
            publication, as_records(tables["gmv_reconciliation"])
        )
    summary = union_by_name(
        _unpivot_metrics(name, tables[name], label_column)
        for name, label_column in VIEW_TABLES.items()
    )
    return RunResult(publication.folder, summary, passed)


def _build_view_analysis(
    inputs: DetailInputs, view: View, publication: Publication
) -> tuple[DetailAnalysis, View]:
    """Return the analysis of the filtered rows, and the view with open date bounds resolved from the order dates."""
    with scratch_tables(publication.spark, "view") as store:
        all_orders = store(clean_orders(inputs.sheet))
        full_range = all_orders.agg(
            F.min(day_of("order_ts")), F.max(day_of("order_ts"))
        ).first()
        effective_view = view.without_defaults(*full_range)
        orders = publication.table(
            "clean_orders", all_orders.filter(effective_view.keeps("channel"))
        )
    order_aggregates = checkpoint_to_shared_folder(preaggregate_orders(orders))
    traffic = checkpoint_to_shared_folder(
        inputs.traffic.filter(effective_view.keeps("channel", time="day"))
    )
    analysis = DetailAnalysis(
        inputs.sheet,
        raw_quality_profile(inputs.sheet),
        orders,
        order_aggregates,
        traffic,
        inputs.catalog,
    )
    return analysis, view.closed(*full_range)


def _unpivot_metrics(
    table_name: str, df: DataFrame, label_column: str | None
) -> DataFrame:
    numeric_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != label_column
    ]
    return df.select(
        F.lit(table_name).alias("result_table"),
        (
            "is_total"
            if "is_total" in df.columns
            else F.lit(label_column is None).alias("is_total")
        ),
        (F.col(label_column).cast("string") if label_column else F.lit(ALL)).alias(
            "label"
        ),
        unpivot_to_rows(
            ("measure", "measure_value"),
            {measure: [F.col(measure).cast("double")] for measure in numeric_columns},
        ),
    )
