"""Test that runs share order scans across reports and publish the same results as the standalone reports."""

import uuid
from datetime import date

import pytest

from tallyhouse.detail import checks, fulfilment, products, quality, refunds, sales
from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.plans.detail_run import run_detail_analysis
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.view_run import run_filtered_views
from tallyhouse.plans.workbook_export import export_workbooks
from tallyhouse.sinks.publication import Publication
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.views import View
from tests.support import (
    DEFAULT_ORDER,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    order_rows,
    write_table,
)
from tests.test_runs import read_csv_output, read_json_output

ORDERS = 1_000

# Synthetic orders covering null values, duplicate and missing IDs, and an ID in the price column.
EDGE_CASE_ORDERS = order_rows(
    {
        "carrier": "post",
        "ship_ts": "2024-01-09",
        "ship_promise_days": "2",
        "delivered_ts": "2024-01-12",
    },
    {
        "carrier": "post",
        "channel": "app",
        "ship_ts": "2024-01-06",
        "status": "已退款",
        "quantity": "-2",
    },
    {"carrier": "post", "channel": "app", "ship_ts": "2024-01-04", "product_id": "P2"},
    {
        "carrier": "van",
        "order_ts": None,
        "ship_ts": "2024-01-06",
        "delivered_ts": "2024-01-07",
        "user_id": "U2",
    },
    {"order_id": "O1", "status": "已取消"},
    {"order_id": None, "user_id": "U3", "order_ts": "2024-02-20 23:59"},
    {"order_id": None, "user_id": "U4"},
    {"user_id": None, "product_id": None, "channel": None, "order_ts": "2024-02-03"},
    {"user_id": "U5", "product_id": "P3", "unit_price": None},
    {
        "user_id": "U6",
        "channel": "mall",
        "unit_price": "20240101000000000041",
        "status": "已取消",
    },
    dict.fromkeys(DEFAULT_ORDER),
)
LISTINGS = [
    {"product_id": product_id, "brand": "Acme", "sale_status": "在售"}
    for product_id in ("P1", "P1", "P3", None)
]
TRAFFIC = [
    {"day": "2024-01-05", "channel": channel, "visitors": "10", "orders": "2"}
    for channel in ("app", "web", None)
]
VIEWS = [
    View("all"),
    View("app", choices=("app",)),
    View("mid_february", date(2024, 2, 10), date(2024, 2, 20)),
    View("only_traffic", choices=("web",)),
]


@pytest.fixture(params=[EDGE_CASE_ORDERS, []], ids=["odd", "empty"])
def odd_inputs(spark, tmp_path, request):
    for name, rows in {
        "order_sheet": request.param,
        "product_master": LISTINGS,
        "traffic_counts": TRAFFIC,
    }.items():
        write_table(tmp_path, name, rows)
    return DetailInputs.from_folder(spark, str(tmp_path))


@pytest.fixture
def passes(spark, tmp_path):
    """Return a function that counts a run's full scans: total input records divided by the sheet's row count."""

    def count_scans(run_pipeline):
        write_table(tmp_path, "order_sheet", order_rows(*[{}] * ORDERS))
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            run_pipeline(
                DetailInputs.from_folder(spark, str(tmp_path)), str(tmp_path / "out")
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        attempts = [
            status_store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        return sum(attempt.inputRecords() for attempt in attempts) // ORDERS

    return count_scans


def test_preaggregated_reports_match_standalone_reports(spark, odd_inputs, tmp_path):
    analysis = odd_inputs.cleaned_into(
        Publication(spark, str(tmp_path / "out"))
    ).with_subtotals()
    orders_df = analysis.orders
    expected = {
        "cleaning_log": quality.cleaning_log(analysis.sheet, orders_df),
        "refunds_by_channel": refunds.refunds_by_channel(orders_df),
        "carrier_scorecard": fulfilment.carrier_scorecard(orders_df),
        "brand_top10": products.top_brands(orders_df, analysis.catalog),
        "sell_through": products.sell_through(orders_df, analysis.catalog),
        "integrity_checks": checks.integrity_checks(
            analysis.profile, orders_df, analysis.traffic, analysis.catalog
        ),
    }
    for name, expected_df in expected.items():
        actual_df = analysis.table(name)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, collect_dicts(expected_df))
    expected_metrics = {
        **sales.headline_kpis(orders_df).drop("quantity").first().asDict(),
        "late_rate": fulfilment.ship_lag_summary(orders_df).first().late_rate,
        "overdue_rate": fulfilment.delivery_summary(orders_df).first().overdue_rate,
    }
    assert (
        expected_metrics.items()
        <= collect_by_key(analysis.summary(), "metric", "metric_value").items()
    )


def test_workbook_export_shares_scans(spark, passes):
    assert (
        0
        < passes(
            lambda inputs, output_dir: export_workbooks(
                inputs, HeaderAliases.built_in(spark), output_dir
            )
        )
        <= 12
    )


def test_detail_run_shares_scans(passes):
    assert 0 < passes(run_detail_analysis) <= 12


def test_each_view_adds_only_one_export_scan(passes):
    views = [View(f"view_{i}") for i in range(4)]
    assert (
        0
        < passes(
            lambda inputs, output_dir: run_filtered_views(inputs, views, output_dir)
        )
        <= 5 + len(views)
    )


def test_overlapping_and_empty_views_compute_metrics_independently(
    odd_inputs, tmp_path
):
    run = run_filtered_views(odd_inputs, [View("app"), *VIEWS], str(tmp_path / "out"))
    assert run.summary.count() == len(VIEWS)
    for view in VIEWS:
        orders_df = clean_orders(odd_inputs.sheet).filter(view.keeps("channel"))
        rows, traffic_rows = (
            orders_df.collect(),
            odd_inputs.traffic.filter(view.keeps("channel", time="day")).collect(),
        )
        funnel = orders_df.agg(*fulfilment.funnel_counts()).first()
        expected = {
            "row_count": len(rows),
            "undated_rows": sum(row.order_ts is None for row in rows),
            "attributable_orders": sum(
                row.order_ts is not None and row.channel != "未知" for row in rows
            ),
            "rows_with_ship_ts": sum(row.ship_ts is not None for row in rows),
            **funnel.asDict(),
            **sales.headline_kpis(orders_df).first().asDict(),
            "traffic_rows": len(traffic_rows),
            "visitors": 10 * len(traffic_rows),
            "traffic_orders": 2 * len(traffic_rows),
            "order_rate": 0.2 if traffic_rows else None,
        }
        published = read_json_output(run.folder, f"{view.name}/view.json")
        assert list(published["figures"].items()) == list(expected.items())
        assert [
            published["checks"][name] for name in ("price", "channel", "month")
        ] == ["passed"] * 3
        assert len(read_csv_output(run.folder, f"{view.name}/orders_csv")) == len(rows)
