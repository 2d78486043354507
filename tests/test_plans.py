"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.queries import customers, files, fulfilment, inputs, quality, sales
from tallyhouse.sinks.publication import Publication
from tallyhouse.sources.order_files import route_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import stored


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [inputs.clean_orders, inputs.order_level_clean, inputs.upload_clean_lines]
)
def test_cleaning_shuffles_once_with_map_side_deduplication(
    spark, small_dir, plan, query
):
    plan_text = plan(query(spark, small_dir))
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "WindowGroupLimit"),
    ) == (1, 2)
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (sales.channel_gmv, {"channel", "unit_price", "quantity", "status"}),
        (fulfilment.ship_lag_histogram, {"order_ts", "ship_ts"}),
    ],
)
def test_report_prunes_unused_columns(spark, small_dir, plan, query, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(query(spark, small_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {"row_no", "order_id", *columns}


@pytest.mark.parametrize(
    "query",
    [customers.rfm_customers, files.route_order_files, files.upload_file_acceptance],
)
def test_customer_scoring_and_file_validation_do_not_shuffle_or_sort(
    spark, small_dir, plan, query
):
    plan_text = plan(query(spark, small_dir))
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Sort"),
    ) == (0, 0)


@pytest.mark.parametrize(
    "query", [files.read_order_level_files, files.read_upload_files]
)
def test_files_are_decoded_once(spark, small_dir, plan, query):
    assert count_plan_nodes(plan(query(spark, small_dir)), "ArrowEvalPython") == 1


def test_cleaning_shuffles_once_on_large_dataset(spark, large_dir, plan):
    assert (
        count_plan_nodes(plan(inputs.clean_orders(spark, large_dir)), "Exchange") == 1
    )


def test_python_udf_runs_only_on_non_utf8_files(spark, small_dir, plan):
    plan_tree = plan(files.route_order_files(spark, small_dir)).split("\n\n")[0]
    assert "Union" in plan_tree and re.search(
        r"ArrowEvalPython[^\n]*\n([^\n]*Project[^\n]*\n)?[^\n]*Filter", plan_tree
    )


def test_checkpointed_routing_does_not_rescan_raw_files(spark, small_dir, plan):
    routed_df = route_files(
        read_table(spark, small_dir, "order_files"),
        inputs.header_aliases(spark, small_dir),
        stored,
    )
    assert "Python" not in plan(routed_df) and not any(
        "order_files" in path for path in routed_df.inputFiles()
    )


def test_filter_choices_plan_has_no_window_operator(spark, small_dir, plan):
    assert (
        count_plan_nodes(plan(quality.filter_choices(spark, small_dir)), "Window") == 0
    )


def test_additive_reports_do_not_rescan_orders(spark, small_dir, tmp_path):
    analysis = DetailInputs.from_folder(spark, small_dir).cleaned_into(
        Publication(spark, str(tmp_path))
    )
    for name in (
        "channel_gmv",
        "monthly_gmv",
        "category_gmv",
        "traffic_channel_quality",
    ):
        assert analysis.table(name).inputFiles() == []
