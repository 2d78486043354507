"""Test the outputs published by pipeline runs and the CLI exit codes."""

import csv
import json
import logging
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.detail.rfm import HIGH_VALUE
from tallyhouse.plans import detail_run, document, entry_points
from tallyhouse.plans.exports import export_segment, export_upload_view
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.upload_run import run_upload_analysis
from tallyhouse.plans.view_run import run_filtered_views
from tallyhouse.queries import inputs
from tallyhouse.schema import DETAIL_FIELDS, DETAIL_OPTIONAL, MissingColumnsError
from tallyhouse.sinks.publication import Publication, as_records, latest_output_folder
from tallyhouse.views import View
from tests.demo_shop import DemoShop
from tests.support import collect_by_key, make_dataframe, order_rows, write_table

# Synthetic test orders.
MINIMAL_SHEET = """订单号,日期,渠道,商品ID,商品名称,单价,数量,金额,用户ID,收货省份,订单状态
01,2024-01-05,shop,P1,Kettle,¥150,2,300,U1,North,已完成
02,2024/2/6,shop,P2,Pan,40,1,40,U1,South,已发货
03,20240207,app,P2,Pan,40,-1,-40,U2,South,已退款
"""


def read_json_output(folder, name):
    return json.loads(
        (Path(folder.removeprefix("file:")) / name).read_text(encoding="utf-8")
    )


def read_csv_output(folder, name):
    records = []
    for part_path in sorted(
        (Path(folder.removeprefix("file:")) / name).glob("part-*.csv")
    ):
        with part_path.open(encoding="utf-8-sig", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_demo_shop_passes_all_checks(spark, tmp_path):
    shop_dir = str(tmp_path / "shop")
    output_dir = str(tmp_path / "out")
    DemoShop(orders=2000).write(spark, shop_dir)
    assert (
        cli.main(["analyse", "--input", shop_dir, "--output", output_dir]) == cli.DONE
    )
    folder = latest_output_folder(spark, output_dir)
    validation = read_json_output(folder, "validation.json")
    assert (validation["status"], len(validation["checks"])) == ("passed", 14)
    log = read_json_output(folder, "cleaning_log.json")
    assert (log["clean_rows"], log["duplicates_removed"]) == (
        2000,
        read_json_output(shop_dir, "manifest.json")["repeats"],
    )
    assert all(log["raw_quality_profile"].values())
    assert len(read_csv_output(folder, "clean_orders_csv")) == 2000
    assert not any(
        "No " in line or "has no" in line
        for line in read_json_output(folder, "notes.json")["limitations"]
    )
    assert not any(
        spark.read.parquet(f"{folder}/{name}").isEmpty()
        for name in detail_run.PUBLISHED_TABLES
    )


def test_minimal_sheet_reports_core_metrics_and_explains_unavailable_ones(
    spark, tmp_path, caplog
):
    (tmp_path / "orders.csv").write_text(MINIMAL_SHEET, encoding="utf-8")
    (tmp_path / "traffic_counts.csv").write_text(
        "日期,渠道\n2024-01-05,shop\n", encoding="utf-8"
    )
    with caplog.at_level(logging.WARNING):
        run = entry_points.analyse(
            spark, str(tmp_path / "orders.csv"), str(tmp_path / "out")
        )
    assert (
        "Skipping traffic_counts: The traffic table lacks required columns: exposure, visitors"
        in caplog.text
    )
    assert "Skipping product_master" in caplog.text

    summary = collect_by_key(run.summary, "metric")
    metrics = {name: row.metric_value for name, row in summary.items() if row.available}
    assert metrics == {
        "gmv": 340,
        "orders": 2,
        "aov": 170,
        "customers": 1,
        "items_per_order": 1.5,
        "repeat_rate": 1,
    }
    assert all(bool(row.reason) != row.available for row in summary.values())
    assert read_json_output(run.folder, "cleaning_log.json")[
        "optional_columns_absent"
    ] == list(DETAIL_OPTIONAL)
    limitations = " ".join(read_json_output(run.folder, "notes.json")["limitations"])
    assert all(
        message in limitations
        for message in ("no category column", "No product list", "No traffic table")
    )
    assert {
        record["category"] for record in read_csv_output(run.folder, "clean_orders_csv")
    } == {""}
    check_names = {
        check["check_name"]
        for check in read_json_output(run.folder, "validation.json")["checks"]
    }
    assert run.passed and not check_names & {
        "category",
        "traffic_funnel",
        "shipped_within_ordered",
        "sell_through",
    }


def test_loads_companion_files_from_input_directory(spark, tmp_path):
    files = {
        "orders.csv": MINIMAL_SHEET,
        "traffic_counts.csv": "日期,渠道,曝光数,访客数,加购数,下单数\n2024-01-05,shop,500,60,9,3\nlater,shop,1,1,1,1\n",
        "product_master.csv": "商品ID,商品名称,品类,品牌,单价,在售状态\nP1,Kettle,,Hob,150,在售\nP9,Lid,,Hob,5,在售\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8-sig")
    run = entry_points.analyse(
        spark, str(tmp_path / "orders.csv"), str(tmp_path / "out")
    )
    metrics = collect_by_key(run.summary, "metric", "metric_value")
    assert (metrics["order_rate"], metrics["sell_through_rate"], run.passed) == (
        0.05,
        0.5,
        True,
    )


def test_skips_unreadable_companion_table(spark, tmp_path, caplog):
    write_table(tmp_path, "order_sheet", order_rows({}))
    (tmp_path / "traffic_counts.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    assert DetailInputs.from_folder(spark, str(tmp_path)).traffic.isEmpty()
    assert "Skipping traffic_counts" in caplog.text


def test_failed_check_returns_failure_exit_code_after_publishing_outputs(
    spark, tmp_path
):
    rows = [
        {
            "order_id": "A",
            "order_amount": "9",
            "paid_amount": "9",
            "order_ts": "2024-01-05",
        },
        {"order_amount": "1"},
    ]
    write_table(tmp_path, "platform_orders", rows)
    assert (
        cli.main(
            ["order-level", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == cli.CHECK_FAILED
    )
    folder = latest_output_folder(spark, str(tmp_path / "out"))
    results = {
        check["check_name"]: check["passed"]
        for check in read_json_output(folder, "validation.json")["checks"]
    }
    assert (
        results["unique_ids"],
        results["daily_orders"],
        results["region_orders"],
    ) == (False, True, None)
    notes = read_json_output(folder, "notes.json")["availability"]
    assert [note["topic"] for note in notes if note["available"]] == ["day_trend"]
    assert all(bool(note["reason"]) != note["available"] for note in notes)
    assert len(read_csv_output(folder, "clean_orders_csv")) == 2


def test_order_level_view_keeps_undated_orders_in_selected_regions(spark, tmp_path):
    values = [
        ("North", "2024-01-05"),
        ("North", "2024-02-05"),
        ("North", None),
        ("South", "2024-01-05"),
        (None, None),
    ]
    rows = [
        {"order_id": str(n), "province": province, "order_ts": day}
        for n, (province, day) in enumerate(values)
    ]
    write_table(tmp_path, "platform_orders", rows)
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    assert (
        cli.main(["order-level", *path_args, "--to", "2024-01-31", "--region", "North"])
        == cli.DONE
    )
    folder = latest_output_folder(spark, str(tmp_path / "out"))
    assert sorted(
        record["order_id"] for record in read_csv_output(folder, "clean_orders_csv")
    ) == ["0", "2"]
    assert read_json_output(folder, "cleaning_log.json")["clean_rows"] == 5


def test_cli_publishes_query_by_name(spark, tmp_path):
    write_table(tmp_path, "order_sheet", order_rows({}, {}))
    assert (
        cli.main(
            [
                "query",
                "channel_gmv",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == cli.DONE
    )
    published_df = spark.read.parquet(
        f"{latest_output_folder(spark, str(tmp_path / 'out'))}/channel_gmv"
    )
    assert collect_by_key(published_df, "channel", "gmv") == {"shop": 200}


def test_rerun_is_deterministic_and_does_not_modify_input(spark, tmp_path):
    input_path = tmp_path / "export.csv"
    output_dir = str(tmp_path / "out")
    text = "订单号,订单金额,实付金额,下单时间\nA1,100,90,2020/02/01\n"
    input_path.write_text(text, encoding="utf-8")
    first_run, second_run = (
        entry_points.analyse(spark, str(input_path), output_dir) for _ in range(2)
    )
    assert first_run.summary.collect() == second_run.summary.collect()
    assert latest_output_folder(spark, output_dir).endswith(second_run.folder)
    assert read_json_output(first_run.folder, "validation.json") == read_json_output(
        second_run.folder, "validation.json"
    )
    assert input_path.read_text(encoding="utf-8") == text


def test_rejected_input_writes_no_output(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("订单号,备注\n1,x\n", encoding="utf-8")
    exit_code = cli.main(
        [
            "analyse",
            "--input",
            str(tmp_path / "orders.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert exit_code == cli.REJECTED
    assert not (tmp_path / "out").exists()


def test_new_run_replaces_latest_output_only_on_success(spark, tmp_path):
    for run_number in (1, 2):
        with Publication(spark, str(tmp_path)) as publication:
            publication.json("run.json", {"number": run_number})
    with pytest.raises(ZeroDivisionError), Publication(
        spark, str(tmp_path)
    ) as publication:
        publication.json("run.json", {"number": 3})
        publication.json("more.json", {"number": 1 / 0})
    assert read_json_output(latest_output_folder(spark, str(tmp_path)), "run.json") == {
        "number": 2
    }


@pytest.mark.parametrize("rows", [0, 5_000, 5_001])
def test_document_table_format_is_independent_of_row_count(spark, tmp_path, rows):
    publication = Publication(spark, str(tmp_path))
    assert as_records(spark.range(rows)) == [{"id": i} for i in range(rows)]
    table_ref = publication.attach("growing", spark.range(rows))
    assert (
        spark.read.parquet(publication.path(table_ref["stored_in"])).count()
        == table_ref["rows"]
        == rows
    )


def test_view_drops_undated_orders_unless_it_covers_full_date_range(spark, tmp_path):
    rows = order_rows(
        {"order_ts": "2024-01-05"},
        {"order_ts": "2024-02-05 23:59", "channel": "app"},
        {"order_ts": None},
    )
    write_table(tmp_path, "order_sheet", rows)
    write_table(
        tmp_path,
        "traffic_counts",
        [{"day": "2024-02-05", "channel": "app", "visitors": "10", "orders": "1"}],
    )
    views = [
        View("full", date(2024, 1, 5), date(2024, 2, 5), choices=()),
        View("february", date(2024, 2, 1), date(2024, 2, 5)),
        View("shop", choices=("shop",)),
    ]
    run = run_filtered_views(
        DetailInputs.from_folder(spark, str(tmp_path)), views, str(tmp_path / "out")
    )
    assert collect_by_key(run.summary, "view_name", "row_count") == {
        "full": 3,
        "february": 1,
        "shop": 2,
    }
    assert [
        record["order_id"]
        for record in read_csv_output(run.folder, "february/orders_csv")
    ] == ["O2"]
    filters = read_json_output(run.folder, "shop/view.json")["filters"]
    assert filters == {
        "name": "shop",
        "first_day": "2024-01-05",
        "last_day": "2024-02-05",
        "choices": ["shop"],
    }
    checks = {
        view.name: read_json_output(run.folder, f"{view.name}/view.json")["checks"]
        for view in views
    }
    assert [check["traffic"] for check in checks.values()] == [
        "failed",
        "passed",
        "not applicable",
    ]
    assert list(checks["shop"]) == [
        "price",
        "channel",
        "month",
        "traffic",
        "fulfilment",
    ]
    assert list(checks["shop"].values()) == ["passed"] * 3 + ["not applicable"] * 2


def test_view_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="after its end"):
        View("backwards", date(2024, 2, 1), date(2024, 1, 1))


def test_segment_export_is_sorted_by_spend_descending(spark, small_dir, tmp_path):
    run = export_segment(
        inputs.clean_orders(spark, small_dir), HIGH_VALUE, str(tmp_path)
    )
    records = read_csv_output(run.folder, "customers_csv")
    assert [int(record["spend_rank"]) for record in records] == list(
        range(1, run.summary.count() + 1)
    )
    assert {record["segment"] for record in records} == {HIGH_VALUE}


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    reason = 'a, "b"\r\nc\rd\ne \\" 🎁'
    upload_df = make_dataframe(
        spark, "upload_lines", order_rows({"order_id": "007", "refund_reason": reason})
    )
    run = export_upload_view(upload_df, View("all"), str(tmp_path))
    (record,) = read_csv_output(run.folder, "lines_csv")
    assert list(record) == ["row_no", *DETAIL_FIELDS]
    assert (
        record["order_id"],
        record["refund_reason"],
        run.summary.first().refund_reason,
    ) == ("007", reason, reason)
    assert export_upload_view(
        upload_df, View("none", choices=()), str(tmp_path)
    ).summary.isEmpty()


def test_upload_requires_only_order_id_and_amount(spark, tmp_path):
    upload_df = make_dataframe(
        spark,
        "upload_lines",
        [{"order_id": "A", "amount": "$5"}, {"order_id": "A", "amount": "7"}],
    )
    run = run_upload_analysis(
        upload_df.select("row_no", "order_id", "amount"), str(tmp_path)
    )
    summary = read_json_output(run.folder, "summary.json")
    assert (
        summary["figures"]["orders"],
        summary["figures"]["gmv"],
        len(summary["rfm_segments"]),
    ) == (1, 12, 4)
    assert {"conversion", "sell_through", "trend", "customers"} <= summary[
        "unavailable"
    ].keys()
    with pytest.raises(MissingColumnsError, match="order_id, amount"):
        run_upload_analysis(upload_df.select("row_no", "unit_price"), str(tmp_path))


def test_upload_rates_are_null_without_status_and_ship_promise_columns(spark, tmp_path):
    shipped_df = make_dataframe(
        spark, "upload_lines", order_rows({"ship_ts": "2024-01-07"})
    )
    run = run_upload_analysis(
        shipped_df.drop("status", "ship_promise_days"), str(tmp_path)
    )
    summary = read_json_output(run.folder, "summary.json")
    assert [
        summary["figures"][name]
        for name in ("refund_rate", "late_rate", "mean_ship_lag")
    ] == [None, None, 2]
    assert (
        summary["channels"][0]["refund_rate"] is None
        and {"refunds", "late_rate"} <= summary["unavailable"].keys()
    )
