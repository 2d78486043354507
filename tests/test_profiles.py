"""Test the upload and order-level business rules on datasets small enough to verify by hand."""

from datetime import date

from tallyhouse.order_level.checks import order_level_checks
from tallyhouse.queries import inputs, order_level, quality, upload
from tests.support import collect_by_key, order_rows, write_table


def test_upload_joins_trimmed_product_master(spark, tmp_path):
    listings = [
        (" P1\u3000", "在售", " Hob"),
        ("P2", "在售 ", None),
        ("P3", "在售", "Lid"),
    ]
    listings += [("P4", "停售", "Lid"), (" ", "在售", "")]
    fields = ("product_id", "sale_status", "brand")
    write_table(
        tmp_path, "product_master", [dict(zip(fields, row)) for row in listings]
    )
    lines = order_rows(
        {},
        {"product_id": " P2", "quantity": "2"},
        {"product_id": "P3", "status": "refunded"},
    )
    write_table(tmp_path, "upload_lines", lines)
    metrics = upload.upload_sell_through(spark, str(tmp_path)).first()
    assert (
        metrics.on_sale_skus,
        metrics.sold_skus,
        metrics.unregistered_skus,
        metrics.sell_through_rate,
    ) == (3, 2, 0, 2 / 3)
    breakdowns_df = upload.upload_breakdowns(spark, str(tmp_path)).filter(
        "dimension IN ('brand', 'refund_reason')"
    )
    expected = [
        ("brand", "Hob", 100),
        ("brand", "未知", 200),
        ("refund_reason", "未知", 100),
    ]
    assert (
        sorted(breakdowns_df.select("dimension", "label", "amount").collect())
        == expected
    )


def test_channel_funnel_includes_gmv_of_valid_upload_lines(spark, tmp_path):
    write_table(
        tmp_path,
        "upload_lines",
        order_rows({}, {"status": "cancelled"}, {"channel": "app", "quantity": "3"}),
    )
    write_table(
        tmp_path,
        "traffic_counts",
        [{"day": "2024-01-05", "channel": "shop", "visitors": "20", "orders": "1"}],
    )
    (shop_row,) = upload.upload_traffic_channels(spark, str(tmp_path)).collect()
    assert (
        shop_row.channel,
        shop_row.order_rate,
        shop_row.gmv,
        shop_row.gmv_share,
    ) == ("shop", 0.05, 100, 0.25)


def test_order_level_checks_handle_large_totals(spark, tmp_path):
    amounts = [("A", "3e19", "60"), ("B", "1e19", "40")]
    fields = ("order_id", "order_amount", "paid_amount")
    rows = [{**dict(zip(fields, row)), "order_ts": "2024-01-05"} for row in amounts]
    write_table(tmp_path, "platform_orders", rows)
    checks = collect_by_key(
        order_level_checks(inputs.order_level_clean(spark, str(tmp_path))), "check_name"
    )
    assert (checks["daily_order_amount"][1:], checks["daily_paid_amount"][1:]) == (
        (4e19, 4e19, True),
        (100, 100, True),
    )
    assert (checks["unique_ids"][1:], checks["daily_orders"][1:]) == (
        (2, 2, True),
        (2, 2, True),
    )
    available_df = order_level.order_level_availability(spark, str(tmp_path)).filter(
        "available"
    )
    assert [row.topic for row in available_df.collect()] == ["day_trend"]


def test_filter_choices_use_date_bounds_of_entire_source(spark, tmp_path):
    write_table(tmp_path, "order_sheet", [])
    write_table(tmp_path, "upload_lines", [])
    rows = [
        {"order_id": "A", "province": "North"},
        {"order_id": "B", "order_ts": "2024-03-01"},
    ]
    write_table(tmp_path, "platform_orders", rows)
    day = date(2024, 3, 1)
    assert quality.filter_choices(spark, str(tmp_path)).collect() == [
        ("order_level", "North", 1, 1, day, day)
    ]
