"""Run the detail analysis independently for each input order sheet in a single job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail import (
    checks,
    customers,
    fulfilment,
    products,
    quality,
    refunds,
    rfm,
    sales,
)
from tallyhouse.detail.analysis import unpivot_summary
from tallyhouse.operators.reshape import concat_columns, union_by_name
from tallyhouse.plans.files_run import clean_sheets
from tallyhouse.plans.outcome import RunResult, verdict
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.order_files import ROUTING_COLUMNS, detail_records, route_files
from tallyhouse.sources.spellings import DETAIL
from tallyhouse.storage import scratch_tables, stored

_FILE_ID_COLUMN = "file_id"
_FILE_GROUP_KEYS = [_FILE_ID_COLUMN]


def run_file_reports(
    files: DataFrame, aliases: HeaderAliases, output_dir: str
) -> RunResult:
    """Publish the result tables, summary, limitations and validation for each detail sheet, keyed by ``file_id``.

    Each sheet is analysed independently, without traffic data or a product catalog. The returned summary
    has one row of headline metrics per sheet, including empty sheets. Other files are only logged.
    """
    spark = files.sparkSession
    with Publication(spark, output_dir) as publication:
        with scratch_tables(spark, "file-reports") as store:
            routed = route_files(files, aliases, store)
            routing_log = publication.table(
                "files", routed.select(*ROUTING_COLUMNS, "file_name")
            )
            orders = publication.table(
                "clean_orders", clean_sheets(detail_records(routed))
            )
        file_ids = routing_log.filter(F.col("outcome") == DETAIL).select(
            _FILE_ID_COLUMN
        )

        def publish_table(name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
            return publication.table(name, build_table())

        builders = _report_builders(file_ids, orders)
        tables = run_concurrently(
            spark,
            {
                name: partial(publish_table, name, builder)
                for name, builder in builders.items()
            },
        )
        metrics = publication.table("figures", _headline_metrics(tables))
        summary_metrics = metrics.withColumns(
            dict.fromkeys(("order_rate", "sell_through_rate"), F.lit(None))
        )
        publication.table("summary", unpivot_summary(summary_metrics, _FILE_GROUP_KEYS))
        statuses = (
            tables["gmv_reconciliation"]
            .groupBy(_FILE_ID_COLUMN)
            .agg(F.bool_and("passed").alias("passed"))
        )
        failed_count = (
            publication.table("validation", statuses).filter("NOT passed").count()
        )
        publication.json(
            "validation.json",
            {
                "status": verdict(not failed_count),
                "files_with_failed_checks": failed_count,
            },
        )
    return RunResult(
        publication.folder,
        metrics.drop("orders", "items_per_order"),
        passed=not failed_count,
    )


def _report_builders(
    file_ids: DataFrame, orders: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    # Add a placeholder row per sheet so that empty sheets also get check results.
    order_aggregates = stored(
        union_by_name([checks.preaggregate_orders(orders, _FILE_GROUP_KEYS), file_ids])
    )
    buyers = stored(customers.buyer_totals(orders, _FILE_GROUP_KEYS))
    usable_counts = concat_columns(
        file_ids,
        orders.groupBy(_FILE_ID_COLUMN).agg(*quality.usable_order_counts()),
        within=_FILE_GROUP_KEYS,
    )
    usable_counts = usable_counts.withColumns(
        {"traffic": F.lit(0), "catalog": F.lit(0)}
    )
    return {
        "rfm_segments": lambda: rfm.rfm_segments(
            rfm.rfm_customers_by_sheet(orders, _FILE_ID_COLUMN), _FILE_GROUP_KEYS
        ),
        "gmv_reconciliation": lambda: checks.gmv_reconciliation(
            order_aggregates, within=_FILE_GROUP_KEYS
        ),
        "top_products": lambda: products.top_products_by_sheet(orders, _FILE_ID_COLUMN),
        "customer_concentration": lambda: customers.top_gmv_share_by_sheet(
            buyers, _FILE_ID_COLUMN
        ),
        "headline_kpis": lambda: sales.headline_kpis(orders, _FILE_GROUP_KEYS),
        "channel_gmv": lambda: sales.channel_gmv(order_aggregates, _FILE_GROUP_KEYS),
        "monthly_gmv": lambda: sales.monthly_gmv(order_aggregates, _FILE_GROUP_KEYS),
        "category_gmv": lambda: sales.category_gmv(order_aggregates, _FILE_GROUP_KEYS),
        "region_gmv": lambda: sales.region_gmv(orders, _FILE_GROUP_KEYS),
        "repurchase_summary": lambda: customers.repurchase_summary(
            buyers, _FILE_GROUP_KEYS
        ),
        "refunds_by_channel": lambda: refunds.refunds_by_channel(
            orders, _FILE_GROUP_KEYS
        ),
        "ship_lag_summary": lambda: fulfilment.ship_lag_summary(
            orders, _FILE_GROUP_KEYS
        ),
        "fulfilment": lambda: fulfilment.with_lags(orders)
        .groupBy(_FILE_ID_COLUMN)
        .agg(*fulfilment.fulfilment_measures()),
        "carrier_scorecard": lambda: fulfilment.carrier_scorecard(
            orders, _FILE_GROUP_KEYS
        ),
        "limitations": lambda: (
            quality.availability(usable_counts, _FILE_GROUP_KEYS)
            .filter("NOT available")
            .select(_FILE_ID_COLUMN, "topic", "reason")
        ),
    }


def _headline_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    def select_metrics(
        table_name: str, *columns: str, where: str = "true"
    ) -> DataFrame:
        return tables[table_name].filter(where).selectExpr(_FILE_ID_COLUMN, *columns)

    topics = F.array_join(F.sort_array(F.collect_list("topic")), ",")
    metrics = concat_columns(
        select_metrics(
            "headline_kpis", "gmv", "orders", "aov", "customers", "items_per_order"
        ),
        select_metrics("channel_gmv", "channel AS top_channel", where="gmv_rank = 1"),
        select_metrics(
            "category_gmv", "category AS top_category", where="gmv_rank = 1"
        ),
        select_metrics(
            "top_products", "product_key AS top_product", where="gmv_rank = 1"
        ),
        select_metrics("repurchase_summary", "repeat_rate"),
        select_metrics("customer_concentration", "top_gmv_share"),
        select_metrics(
            "rfm_segments",
            "customers AS key_customers",
            where=f"segment = '{rfm.HIGH_VALUE}'",
        ),
        select_metrics(
            "rfm_segments",
            "customers AS winback_customers",
            where=f"segment = '{rfm.WIN_BACK}'",
        ),
        select_metrics("refunds_by_channel", "refund_rate", where="is_total"),
        select_metrics("ship_lag_summary", "p90_lag"),
        select_metrics("fulfilment", "late_rate", "overdue_rate"),
        tables["limitations"].groupBy(_FILE_ID_COLUMN).agg(topics.alias("limitations")),
        within=_FILE_GROUP_KEYS,
    )
    return metrics.fillna(
        0, ["gmv", "orders", "customers", "key_customers", "winback_customers"]
    )
