"""Repurchase, acquisition, retention and concentration metrics. A customer is a known buyer with a valid order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import filter_customer_purchases, valid_orders
from tallyhouse.functions.measures import ratio
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import day_of, month_of
from tallyhouse.operators.ranking import report_aggregate, with_global_rank
from tallyhouse.operators.reshape import unpivot_to_rows
from tallyhouse.operators.selection import build_bottom_k_filters
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.storage import checkpoint_to_shared_folder, stored

# Maps each purchase-frequency bucket to a SQL predicate on the customer's order count.
FREQUENCY_BUCKETS = {
    "1 单": "orders = 1",
    "2 单": "orders = 2",
    "3-4 单": "orders IN (3, 4)",
    "5 单及以上": "orders >= 5",
}

# Below this count, the top decile is less than one customer.
MIN_CUSTOMERS = 10


def buyer_totals(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate valid ``orders`` and ``spend`` per ``user_id``. All unknown buyers share one row."""
    by_buyer = valid_orders(orders).groupBy(*within, "user_id")
    return by_buyer.agg(
        F.count("order_id").alias("orders"), F.sum("amount").alias("spend")
    )


def repurchase_summary(buyers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of repeat purchases by the customers in :func:`buyer_totals`."""
    customer_count = F.count("*")
    repeat_count = F.count_if(F.col("orders") >= 2)
    return (
        buyers.filter(is_known("user_id"))
        .groupBy(*within)
        .agg(
            customer_count.alias("customers"),
            repeat_count.alias("repeat_customers"),
            ratio(repeat_count, customer_count).alias("repeat_rate"),
            F.avg("orders").alias("orders_per_customer"),
        )
    )


def purchase_frequency_buckets(buyers: DataFrame) -> DataFrame:
    """Count the customers in :func:`buyer_totals` per purchase-frequency bucket, including empty buckets."""
    bucket_sizes = F.array(
        *[F.count_if(F.expr(condition)) for condition in FREQUENCY_BUCKETS.values()]
    )
    counts = buyers.filter(is_known("user_id")).agg(
        bucket_sizes.alias("sizes"), F.count("*").alias("everyone")
    )
    buckets = {
        bucket: [F.col("sizes")[index]]
        for index, bucket in enumerate(FREQUENCY_BUCKETS)
    }
    unpivoted = counts.select(
        "everyone", unpivot_to_rows(("bucket", "customers"), buckets)
    )
    return unpivoted.select(
        "bucket", "customers", ratio("customers", "everyone").alias("share")
    )


def customer_concentration(buyers: DataFrame) -> DataFrame:
    """Return a one-row summary of the top customer decile's share of total spend in :func:`buyer_totals`."""
    buyers = checkpoint_to_shared_folder(buyers.select("user_id", "spend"))
    customers = buyers.filter(is_known("user_id"))
    is_top = F.lit(False)
    if customer_count := customers.count():
        decile_size = max(1, round(customer_count / 10))
        (top_spend_filter,) = build_bottom_k_filters(
            customers, customer_count, [(-F.col("spend"), decile_size)], "user_id"
        )
        is_top = is_known("user_id") & top_spend_filter
    top_gmv = F.sum(F.when(is_top, F.col("spend")))
    return buyers.agg(
        F.count_if(is_known("user_id")).alias("customers"),
        F.count_if(is_top).alias("top_customers"),
        top_gmv.alias("top_gmv"),
        ratio(top_gmv, F.sum("spend")).alias("top_gmv_share"),
        F.lit(customer_count < MIN_CUSTOMERS).alias("small_sample"),
    )


def top_gmv_share_by_sheet(buyers: DataFrame, sheet_id: str) -> DataFrame:
    """Compute ``top_gmv_share`` per sheet, as in :func:`customer_concentration`, from the materialized ``buyers``."""
    customer_count = F.count_if(is_known("user_id")).alias("peers")
    sheet_totals = stored(
        buyers.groupBy(sheet_id).agg(customer_count, F.sum("spend").alias("all_spend"))
    )
    ranked = with_global_rank(
        buyers.filter(is_known("user_id")),
        [F.desc("spend"), "user_id"],
        "place",
        within=[sheet_id],
    )
    with_totals = salted_lookup(
        ranked, sheet_totals, sheet_id, "peers", spread_by="user_id"
    )
    top_decile = with_totals.filter("place <= greatest(bround(peers / 10), 1)").groupBy(
        sheet_id
    )
    return top_decile.agg(
        ratio(F.sum("spend"), F.max("all_spend")).alias("top_gmv_share")
    )


def customer_acquisition(orders: DataFrame) -> DataFrame:
    """Count new customers by the month of their first valid order with a timestamp."""
    first_orders = (
        filter_customer_purchases(orders)
        .groupBy("user_id")
        .agg(F.min("order_ts").alias("first_order"))
    )
    return first_orders.groupBy(month_of("first_order").alias("first_month")).agg(
        F.count("*").alias("new_customers")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and GMV for each first-order-month cohort."""
    # Pre-aggregate so that even the largest buyer's window partition has only one row per month.
    activity = filter_customer_purchases(orders).groupBy(
        "user_id", F.trunc(day_of("order_ts"), "month").alias("month")
    )
    activity = activity.agg(F.sum("amount").alias("gmv"))
    activity = activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohort_months = activity.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("gmv").alias("gmv")
    )
    cohort_size = report_aggregate(F.max("active_customers"), within=["cohort"])
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return cohort_months.select(
        month_of("cohort").alias("cohort_month"),
        months_since.alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_customers"),
        ratio("active_customers", cohort_size).alias("retention"),
        "gmv",
    )
