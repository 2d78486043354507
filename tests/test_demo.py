"""Test that the synthetic shop data is deterministic and consistent across tables."""

from itertools import product

from tallyhouse.detail.cleaning import clean_orders, is_attributable
from tallyhouse.detail.products import load_catalog, sku_exceptions
from tallyhouse.detail.traffic import load_traffic, traffic_cell_reconciliation
from tallyhouse.queries import inputs
from tests.demo_shop import DemoShop, generate_matching_traffic
from tests.support import collect_by_key


def test_order_sheet_is_deterministic_per_seed_regardless_of_parallelism(spark):
    single_task_session = spark.newSession()
    single_task_session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    shop = DemoShop(orders=300)
    rows = set(shop.order_sheet(spark).collect())
    assert len({row.row_no for row in rows}) == len(rows) > 300
    assert rows == set(shop.order_sheet(single_task_session).collect())
    assert not rows & set(DemoShop(orders=300, seed=2).order_sheet(spark).collect())


def test_last_ten_percent_of_products_are_unsold(spark):
    shop = DemoShop(orders=2_000, products=20)
    exceptions_df = sku_exceptions(
        clean_orders(shop.order_sheet(spark)), load_catalog(shop.product_master(spark))
    )
    assert collect_by_key(exceptions_df, "product_id", "finding") == {
        "P000019": "unsold",
        "P000020": "unsold",
    }


def test_generated_traffic_forms_valid_funnel_and_reconciles_per_day_and_channel(
    spark, small_dir
):
    orders_df = inputs.clean_orders(spark, small_dir)
    traffic_df = load_traffic(generate_matching_traffic(orders_df))
    traffic_rows = traffic_df.collect()
    attributable = orders_df.filter(is_attributable()).collect()
    days = {order.order_ts.date() for order in attributable}
    channels = {order.channel for order in attributable}
    assert sorted((row.day, row.channel) for row in traffic_rows) == sorted(
        product(days, channels)
    )
    assert all(
        row.exposure >= row.visitors >= row.carts >= row.orders for row in traffic_rows
    )
    assert (
        traffic_cell_reconciliation(traffic_df, orders_df)
        .filter("difference != 0")
        .isEmpty()
    )
