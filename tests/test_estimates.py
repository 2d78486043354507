"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from collections import defaultdict

import pytest

from tallyhouse.queries import customers, order_level, statements
from tests.support import collect_by_key, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, quantile, estimate):
    assert (
        sum(value < estimate - 1e-6 for value in values)
        <= (quantile + 0.005) * len(values) + 1
    )
    assert (
        sum(value <= estimate + 1e-6 for value in values)
        >= (quantile - 0.005) * len(values) - 1
    )


def test_distinct_customers_are_within_five_percent_at_every_grain(spark, data_dir):
    buyers_by_group = defaultdict(list)
    for order in run_sql(data_dir, statements.load_statement("valid_orders")):
        if order["order_ts"] and order["user_id"] != "未知":
            month = f"{order['order_ts']:%Y-%m}"
            channel = order["channel"]
            for group in [
                ("month_channel", month, channel),
                ("month", month, "*"),
                ("channel", "*", channel),
                ("total", "*", "*"),
            ]:
                buyers_by_group[group].append(order["user_id"])
    estimates = {
        row[:3]: row
        for row in customers.approx_distinct_customers(spark, data_dir).collect()
    }
    assert {group: row.order_rows for group, row in estimates.items()} == {
        group: len(ids) for group, ids in buyers_by_group.items()
    }
    for group, ids in buyers_by_group.items():
        assert estimates[group].customers == pytest.approx(
            len(set(ids)), rel=0.05, abs=2
        )


def test_payment_lag_quantiles_are_within_rank_error(spark, data_dir):
    lags_by_month = defaultdict(list)
    for order in run_sql(data_dir, statements.load_statement("order_level_clean")):
        order_ts = order["order_ts"]
        pay_ts = order["pay_ts"]
        if order_ts and pay_ts and pay_ts >= order_ts:
            for month in (f"{order_ts:%Y-%m}", "*"):
                lags_by_month[month].append((pay_ts - order_ts).total_seconds() / 3600)
    estimates = collect_by_key(
        order_level.approx_payment_lag_quantiles(spark, data_dir), "order_month"
    )
    assert {month: row.lag_count for month, row in estimates.items()} == {
        month: len(hours) for month, hours in lags_by_month.items()
    }
    for month, hours in lags_by_month.items():
        for percentile in (50, 90, 99):
            assert_near_quantile(
                hours, percentile / 100, estimates[month][f"p{percentile}_hours"]
            )


def test_rfm_cut_points_approximate_tertiles(spark, data_dir):
    rfm_rows = run_sql(data_dir, statements.load_statement("rfm_customers"))
    estimates = collect_by_key(
        customers.approx_rfm_cut_points(spark, data_dir), "metric"
    )
    assert len(estimates) == (3 if rfm_rows else 0)
    for metric, row in estimates.items():
        values = [customer[metric] for customer in rfm_rows]
        assert (row.customers, row.min_value, row.max_value) == pytest.approx(
            (len(values), min(values), max(values))
        )
        assert_near_quantile(values, 1 / 3, row.lower_cut)
        assert_near_quantile(values, 2 / 3, row.upper_cut)
