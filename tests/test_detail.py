"""Test the detail analysis rules on order sheets small enough to verify by hand."""

import pytest

from tallyhouse.detail import (
    checks,
    customers,
    findings,
    fulfilment,
    products,
    refunds,
    rfm,
    sales,
)
from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.detail.traffic import load_traffic
from tallyhouse.queries import inputs, quality
from tallyhouse.schema import DETAIL_OPTIONAL, MissingColumnsError
from tallyhouse.storage import checkpoint_to_shared_folder
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    make_dataframe,
    order_rows,
    sheet,
    write_table,
)


def reconciliation(clean_df):
    return checks.gmv_reconciliation(
        checkpoint_to_shared_folder(checks.preaggregate_orders(clean_df)), clean_df
    )


@pytest.fixture
def orders(spark):
    return lambda *overrides: clean_orders(sheet(spark, *overrides))


def test_deduplication_keeps_lowest_row_number_and_recomputes_amount(orders):
    (order,) = orders(
        {"order_id": "A", "row_no": 9, "status": "已退款"},
        {
            "order_id": "A",
            "row_no": 2,
            "unit_price": "¥100",
            "quantity": "3",
            "amount": "250",
            "status": None,
        },
    ).collect()
    assert (order.row_no, order.amount, order.amount_raw, order.is_valid) == (
        2,
        300,
        250,
        True,
    )


def test_missing_optional_column_is_null_and_blank_one_is_unknown(spark):
    sheet_df = sheet(spark, {})
    assert clean_orders(sheet_df).first().category == "未知"
    required_only_row = clean_orders(sheet_df.drop(*DETAIL_OPTIONAL)).first()
    assert [required_only_row[name] for name in DETAIL_OPTIONAL] == [None] * len(
        DETAIL_OPTIONAL
    )


@pytest.mark.parametrize(
    ("load", "table", "dropped"),
    [
        (clean_orders, "order_sheet", ("channel", "status")),
        (load_traffic, "traffic_counts", ("day", "carts")),
        (products.load_catalog, "product_master", ("brand", "sale_status")),
    ],
)
def test_error_lists_all_missing_columns(spark, load, table, dropped):
    with pytest.raises(MissingColumnsError, match=", ".join(dropped)):
        load(make_dataframe(spark, table, []).drop(*dropped))


def test_null_order_id_is_included_in_sums_but_not_in_order_count(orders):
    kpis_df = sales.headline_kpis(
        orders(
            {},
            {"order_id": None, "user_id": None},
            {"status": "已取消"},
            {"unit_price": "面议"},
        )
    )
    assert tuple(kpis_df.first()) == (200, 1, 200, 2, 1, 2)


def test_all_unknown_dimension_is_excluded_from_reports_and_checks(orders):
    clean_df = orders({"province": None}, {"province": "未知"})
    assert sales.category_gmv(clean_df).isEmpty()
    assert sales.region_gmv(clean_df).isEmpty()
    results = collect_by_key(reconciliation(clean_df), "check_name", "passed")
    assert results == dict.fromkeys(
        ["price_times_quantity", "channel", "month", "refund_cancel_split"], True
    )


def test_shares_are_null_when_total_is_zero(orders):
    clean_df = orders(
        {"channel": "a"}, {"channel": "b", "quantity": "-1", "product_name": "Pan"}
    )
    assert collect_by_key(sales.channel_gmv(clean_df), "channel", "gmv_share") == {
        "a": None,
        "b": None,
    }
    summary = findings.pareto_summary(products.product_pareto(clean_df)).first()
    assert tuple(summary) == (2, 2, "Kettle", None, None, None, False)


def test_top_products_match_head_of_full_ranking(spark, awkward_dir):
    clean_df = inputs.clean_orders(spark, awkward_dir)
    assert_same_rows(
        products.top_products(clean_df),
        collect_dicts(products.product_pareto(clean_df).filter("gmv_rank <= 15")),
    )


def test_negative_valid_amount_fails_refund_cancel_split_check(orders):
    results = collect_by_key(
        reconciliation(orders({}, {"quantity": "-1"})), "check_name", "passed"
    )
    assert [name for name, passed in results.items() if not passed] == [
        "refund_cancel_split"
    ]


def test_reconciliation_is_unaffected_by_floating_point_error(orders):
    clean_df = orders(
        {"unit_price": "1e16"},
        *[{"unit_price": "0.07", "channel": f"c{n % 2}"} for n in range(9)],
    )
    assert all(
        collect_by_key(reconciliation(clean_df), "check_name", "passed").values()
    )


def test_refund_rate_uses_all_orders_and_refund_amount_is_absolute(orders):
    clean_df = orders(
        {},
        {"status": "已取消"},
        {"status": "已退款", "quantity": "-2"},
        {"status": "已退款", "unit_price": None},
    )
    assert tuple(
        collect_by_key(refunds.refunds_by_channel(clean_df), "channel")["*"]
    ) == (True, "*", 4, 2, 0.5, 200)


@pytest.mark.parametrize(
    ("count", "tiers"),
    [(1, [1]), (2, [1, 1]), (3, [1, 2, 3]), (4, [1, 1, 2, 3]), (5, [1, 1, 2, 3, 3])],
)
def test_rfm_tertiles_break_ties_by_user_id(orders, count, tiers):
    rfm_df = rfm.rfm_customers(
        orders(*[{"user_id": f"U{n}"} for n in range(count)], {"user_id": None})
    )
    assert [
        (row.r_tier, row.f_tier, row.m_tier)
        for row in rfm_df.orderBy("user_id").collect()
    ] == [(t, t, t) for t in tiers]


def test_rejects_unknown_segment(orders):
    with pytest.raises(ValueError, match="Unknown segment"):
        rfm.rank_segment_customers(rfm.rfm_customers(orders({})), "whales")


@pytest.mark.parametrize(
    ("count", "top", "small"), [(4, 1, True), (25, 2, False), (35, 4, False)]
)
def test_top_decile_size_is_rounded_half_to_even(orders, count, top, small):
    buyers_df = customers.buyer_totals(
        orders(*[{"user_id": f"U{n}"} for n in range(count)])
    )
    assert tuple(customers.customer_concentration(buyers_df).first()) == (
        count,
        top,
        top * 100,
        top / count,
        small,
    )


def test_shipment_without_promised_days_is_counted_but_never_late(orders):
    shipments = [
        {"ship_ts": "2024-01-08", "ship_promise_days": days}
        for days in ("2", "3", None)
    ]
    summary = fulfilment.ship_lag_summary(orders(*shipments, {})).first()
    assert (
        summary.shipped_orders,
        summary.late_orders,
        summary.median_lag,
        summary.above_line,
    ) == (3, 1, 3, True)


@pytest.mark.parametrize(
    ("prices_by_month", "cause"),
    [
        ([["10"]], None),
        ([["10"], ["30"]], None),
        ([["10"], ["9", "9", "9"], ["10", "11"]], findings.ORDER_COUNT),
        ([["10", "10"], ["90"], ["30", "20"]], findings.ORDER_VALUE),
    ],
)
def test_gmv_driver_is_reported_only_if_order_count_and_value_both_vary(
    orders, prices_by_month, cause
):
    rows = [
        {"order_ts": f"2024-{month}-1", "unit_price": price}
        for month, prices in enumerate(prices_by_month, 1)
        for price in prices
    ]
    assert (
        findings.monthly_trend_drivers(sales.monthly_gmv(orders(*rows))).first().driver
        == cause
    )


def test_order_id_entered_as_price_reconciles_without_overflow(orders):
    clean_df = orders({"unit_price": "20240101000000000041"}, {"quantity": "-1"})
    results = collect_by_key(reconciliation(clean_df), "check_name")
    assert (
        results["channel"].actual
        == results["channel"].expected
        == sales.headline_kpis(clean_df).first().gmv
        > 2e19
    )
    assert [name for name, check in results.items() if not check.passed] == [
        "refund_cancel_split"
    ]


def test_availability_and_integrity_checks_require_only_order_sheet(spark, tmp_path):
    write_table(tmp_path, "order_sheet", order_rows({}))
    reasons = collect_by_key(
        quality.metric_availability(spark, str(tmp_path)), "topic", "reason"
    )
    assert (
        "No traffic table" in reasons["traffic"]
        and "No product list" in reasons["catalog"]
    )
    results = collect_by_key(
        quality.integrity_checks(spark, str(tmp_path)), "check_name", "passed"
    )
    assert results == {"raw_rows": True, "deduplication": True, "recalculation": True}


def test_cube_counts_distinct_customers_per_slice(orders):
    cube_df = sales.gmv_cube(
        orders(
            {}, {"channel": "app", "quantity": "2"}, {"channel": "app", "user_id": None}
        )
    )
    slices_df = cube_df.filter("grain IN ('0000', '0100')").select(
        "channel", "gmv", "orders", "customers"
    )
    assert sorted(slices_df.collect()) == [
        ("*", 400, 3, 1),
        ("app", 300, 2, 1),
        ("shop", 100, 1, 1),
    ]


def test_cohort_retention_spans_year_boundary(orders):
    purchases = [("A", "2024-11-30"), ("A", "2025-01-02"), ("A", "2025-01-03")]
    purchases += [("B", "2024-11-01"), ("C", "2025-01-09")]
    cohorts_df = customers.cohort_retention(
        orders(*[{"user_id": user, "order_ts": day} for user, day in purchases])
    )
    expected = [
        ("2024-11", 0, 2, 2, 1, 200),
        ("2024-11", 2, 1, 2, 0.5, 200),
        ("2025-01", 0, 1, 1, 1, 100),
    ]
    assert sorted(cohorts_df.collect()) == expected
