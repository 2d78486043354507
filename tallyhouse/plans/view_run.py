"""Recompute the analyses for filtered views."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.checks import gmv_reconciliation, preaggregate_orders
from tallyhouse.detail.cleaning import (
    clean_orders,
    is_attributable,
    has_order_timestamp,
    valid_orders,
)
from tallyhouse.detail.fulfilment import funnel_counts, funnel_aggregates
from tallyhouse.detail.sales import headline_kpis, known_buyer_id
from tallyhouse.detail.traffic import traffic_funnel
from tallyhouse.functions.measures import resolve_aggregates, alias_columns
from tallyhouse.functions.times import day_of
from tallyhouse.operators.reshape import concat_columns, union_by_name
from tallyhouse.order_level import metrics as order_level
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.outcome import RunResult, verdict
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication, Record, as_record, as_records
from tallyhouse.storage import checkpoint_to_shared_folder, stored
from tallyhouse.upload import metrics as upload
from tallyhouse.views import View

VIEW_METRICS = (
    "row_count",
    "undated_rows",
    "attributable_orders",
    "gmv",
    "orders",
    "aov",
    "customers",
    "visitors",
    "traffic_orders",
    "order_rate",
)

_VIEW_COLUMN = "view_name"
_VIEW_KEYS = [_VIEW_COLUMN]
_OTHER_SUMS = (
    "gmv",
    "orders",
    "quantity",
    "customers",
    "traffic_rows",
    "visitors",
    "traffic_orders",
)


def run_filtered_views(
    inputs: DetailInputs, views: Sequence[View], output_dir: str
) -> RunResult:
    """Publish the orders, metrics and checks for each view, filtering by date range and channel.

    Orders and traffic use the same filters so they stay comparable. An empty channel selection matches all channels.
    A date range excludes undated orders, unless it is the full range of order dates, which counts as no filter.
    Metrics and checks for all views are computed in shared scans of the orders.
    """
    spark = inputs.sheet.sparkSession
    views = list({view.name: view for view in views}.values())
    with Publication(spark, output_dir) as publication:
        all_orders = stored(clean_orders(inputs.sheet))
        all_traffic = checkpoint_to_shared_folder(inputs.traffic)
        daily_counts = checkpoint_to_shared_folder(_daily_counts(all_orders))
        full_range = daily_counts.agg(F.min("day"), F.max("day")).first()
        effective_views = [view.without_defaults(*full_range) for view in views]
        metrics, checks = _analyse_views(
            effective_views, all_orders, daily_counts, all_traffic
        )
        jobs = {}
        for view, effective_view in zip(views, effective_views):
            orders = all_orders.filter(effective_view.keeps("channel"))
            jobs[view.name] = partial(
                _publish_view,
                publication,
                view.closed(*full_range),
                orders,
                metrics,
                checks,
            )
        results = run_concurrently(spark, jobs).values()
    summary = union_by_name(result.summary for result in results)
    return RunResult(
        publication.folder, summary, all(result.passed for result in results)
    )


def summarise_order_level_views(orders: DataFrame, views: Sequence[View]) -> DataFrame:
    """Return headline metrics per view for a cleaned order-level export, filtering by date range and province.

    Undated orders pass every date filter. An empty province selection matches no rows.
    """
    orders = checkpoint_to_shared_folder(orders)
    return union_by_name(
        _with_view_name(
            view,
            order_level.headline_figures(
                orders.filter(view.keeps("province", undated=True))
            ),
        )
        for view in views
    )


def summarise_upload_views(
    lines: DataFrame, traffic: DataFrame, views: Sequence[View]
) -> DataFrame:
    """Return an upload's headline metrics and the traffic funnel per view, filtering by date range and channel.

    Undated lines pass every date filter. An empty channel selection matches no rows.
    """
    lines, traffic = stored(lines), checkpoint_to_shared_folder(traffic)

    def compute_metrics(view: View) -> DataFrame:
        funnel = traffic_funnel(traffic.filter(view.keeps("channel", time="day")))
        return concat_columns(
            upload.headline_figures(lines.filter(view.keeps("channel", undated=True))),
            funnel.selectExpr(
                "exposure",
                "visitors",
                "carts",
                "orders AS traffic_orders",
                "order_rate",
            ),
        )

    return union_by_name(_with_view_name(view, compute_metrics(view)) for view in views)


def _order_counts() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "undated_rows": F.count_if(~has_order_timestamp()),
        "attributable_orders": F.count_if(is_attributable()),
        "rows_with_ship_ts": F.count("ship_ts"),
    }


def _daily_counts(orders: DataFrame) -> DataFrame:
    """Aggregate counts by day and channel, so each group is either fully included in a view or fully excluded."""
    return orders.groupBy(day_of("order_ts").alias("day"), "channel").agg(
        *alias_columns(_order_counts() | funnel_aggregates())
    )


def _with_view_flags(
    df: DataFrame, views_by_flag: Mapping[str, View], time: str = "order_ts"
) -> DataFrame:
    """Filter to rows that match at least one view and add a boolean flag column per view."""
    predicates = {
        flag: view.keeps("channel", time) for flag, view in views_by_flag.items()
    }
    return df.filter(reduce(or_, predicates.values())).withColumns(predicates)


def _explode_by_view(df: DataFrame, views_by_flag: Mapping[str, View]) -> DataFrame:
    """Explode each flagged row into one row per matching view, labelled with the view name."""
    view_names = F.array(
        *[F.when(F.col(flag), view.name) for flag, view in views_by_flag.items()]
    )
    return (
        df.withColumn(_VIEW_COLUMN, F.explode(view_names))
        .filter(F.isnotnull(_VIEW_COLUMN))
        .drop(*views_by_flag)
    )


def _placeholder_rows(
    spark: SparkSession, views_by_flag: Mapping[str, View]
) -> DataFrame:
    """Return one row per view containing only its name, so that empty views also get metrics and checks."""
    view_names = F.lit([view.name for view in views_by_flag.values()])
    return spark.range(1, numPartitions=1).select(
        F.explode(view_names).alias(_VIEW_COLUMN)
    )


def _analyse_views(
    views: Sequence[View],
    orders: DataFrame,
    daily_counts: DataFrame,
    traffic: DataFrame,
) -> tuple[DataFrame, list[Record]]:
    """Return the metrics and GMV reconciliation for all views, with each row labelled by view name."""
    views_by_flag = {f"in_view_{index}": view for index, view in enumerate(views)}
    orders = _with_view_flags(orders, views_by_flag)
    # Pre-aggregate before exploding by view so that overlapping views do not multiply the shuffle size.
    order_aggregates = _explode_by_view(
        checkpoint_to_shared_folder(preaggregate_orders(orders, list(views_by_flag))),
        views_by_flag,
    )
    view_orders = union_by_name(
        [
            _explode_by_view(orders, views_by_flag),
            _placeholder_rows(orders.sparkSession, views_by_flag),
        ]
    )
    jobs = {
        "figures": lambda: checkpoint_to_shared_folder(
            _compute_view_metrics(
                views_by_flag, orders, order_aggregates, daily_counts, traffic
            )
        ),
        "reconciliation": lambda: as_records(
            gmv_reconciliation(order_aggregates, view_orders, _VIEW_KEYS)
        ),
    }
    results = run_concurrently(orders.sparkSession, jobs)
    return results["figures"], results["reconciliation"]


def _publish_view(
    publication: Publication,
    view: View,
    orders: DataFrame,
    all_figures: DataFrame,
    reconciliation: list[Record],
) -> RunResult:
    publication.csv(f"{view.name}/orders_csv", orders)
    metrics_df = publication.table(
        f"{view.name}/figures",
        all_figures.filter(F.col(_VIEW_COLUMN) == view.name).drop(_VIEW_COLUMN),
    )
    metrics = as_record(metrics_df)
    passed_by_check = {
        check["check_name"]: check["passed"]
        for check in reconciliation
        if check[_VIEW_COLUMN] == view.name
    }
    checks = {
        "price": passed_by_check["price_times_quantity"],
        "channel": passed_by_check["channel"],
        "month": passed_by_check["month"],
        "traffic": (
            metrics["traffic_orders"] == metrics["attributable_orders"]
            if metrics["traffic_rows"]
            else None
        ),
        "fulfilment": (
            metrics["funnel_narrows"] if metrics["rows_with_ship_ts"] else None
        ),
    }
    statuses = {name: verdict(passed) for name, passed in checks.items()}
    publication.json(
        f"{view.name}/view.json",
        {"filters": asdict(view), "figures": metrics, "checks": statuses},
    )
    summary = _with_view_name(view, metrics_df.select(*VIEW_METRICS))
    return RunResult(publication.path(view.name), summary, False not in checks.values())


def _compute_view_metrics(
    views_by_flag: Mapping[str, View],
    orders: DataFrame,
    order_aggregates: DataFrame,
    daily_counts: DataFrame,
    traffic: DataFrame,
) -> DataFrame:
    daily_counts, traffic = (
        _explode_by_view(_with_view_flags(df, views_by_flag, time="day"), views_by_flag)
        for df in (daily_counts, traffic)
    )
    count_exprs = [
        *alias_columns(resolve_aggregates(daily_counts, _order_counts())),
        *funnel_counts(resolve_aggregates(daily_counts, funnel_aggregates())),
    ]
    # The aggregates have no buyer ids, so count customers separately: one row per buyer, with a flag per view.
    buyers = valid_orders(orders).groupBy(known_buyer_id().alias("buyer"))
    buyers = buyers.agg(*[F.bool_or(flag).alias(flag) for flag in views_by_flag])
    metrics = concat_columns(
        _placeholder_rows(orders.sparkSession, views_by_flag),
        daily_counts.groupBy(_VIEW_COLUMN).agg(*count_exprs),
        headline_kpis(order_aggregates, _VIEW_KEYS),
        _explode_by_view(buyers, views_by_flag)
        .groupBy(_VIEW_COLUMN)
        .agg(F.count("buyer").alias("buyers")),
        traffic.groupBy(_VIEW_COLUMN).agg(F.count("*").alias("traffic_rows")),
        traffic_funnel(traffic, _VIEW_KEYS).selectExpr(
            _VIEW_COLUMN, "visitors", "orders AS traffic_orders", "order_rate"
        ),
        within=_VIEW_KEYS,
    )
    metrics = (
        metrics.withColumn("customers", F.col("buyers"))
        .drop("buyers")
        .fillna({"funnel_narrows": True})
    )
    return metrics.withColumns(
        {
            name: F.zeroifnull(name)
            for name in (*_order_counts(), *funnel_aggregates(), *_OTHER_SUMS)
        }
    )


def _with_view_name(view: View, metrics: DataFrame) -> DataFrame:
    return metrics.select(F.lit(view.name).alias(_VIEW_COLUMN), "*")
