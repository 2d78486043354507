"""Sales, refund, customer and fulfilment metrics for the clean lines of an upload.

Rankings break ties by the first line on which a label appears, which is the order the merchant sees.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail import rfm
from tallyhouse.detail.cleaning import filter_customer_purchases, is_refund
from tallyhouse.detail.customers import customer_concentration, repurchase_summary
from tallyhouse.detail.fulfilment import fulfilment_measures, with_lags
from tallyhouse.detail.products import TOP_BRANDS, TOP_PRODUCTS
from tallyhouse.detail.products import sell_through as listed_and_sold
from tallyhouse.detail.refunds import refund_amount
from tallyhouse.functions.measures import ratio, round_to_cents, total
from tallyhouse.functions.text import product_key, trimmed, trimmed_or_null
from tallyhouse.functions.times import month_of
from tallyhouse.operators.ranking import (
    grand_total,
    with_global_rank,
    report_rank,
    report_share,
    top,
)
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns, union_by_name
from tallyhouse.schema import UNKNOWN
from tallyhouse.storage import checkpoint_to_shared_folder

# Label of the slice that aggregates the long tail.
OTHERS = "其他"
MAX_SLICES = 6
LATEST_LINES_LIMIT = 500


def headline_figures(lines: DataFrame) -> DataFrame:
    """Return one row of sales, refund and fulfilment KPIs. An order can have both valid and refunded lines."""
    per_order = lines.groupBy("order_id").agg(
        F.max("is_valid").alias("valid"), F.max(is_refund()).alias("refunded")
    )
    order_counts = per_order.agg(
        F.count("*").alias("orders"),
        F.count_if("valid").alias("valid_orders"),
        F.count_if("refunded").alias("refund_orders"),
    )
    line_metrics = with_lags(lines).agg(
        _valid_total("amount").alias("gmv"),
        _valid_total("quantity").alias("quantity"),
        refund_amount(),
        *fulfilment_measures(),
    )
    return concat_columns(order_counts, line_metrics).select(
        "orders",
        "valid_orders",
        "gmv",
        "quantity",
        ratio("gmv", "valid_orders").alias("aov"),
        "refund_orders",
        "refund_amount",
        ratio("refund_orders", "orders").alias("refund_rate"),
        F.col("shipped_orders").alias("shipped_lines"),
        F.col("delivered_orders").alias("delivered_lines"),
        "mean_ship_lag",
        "mean_delivery_lag",
        "late_rate",
        "overdue_rate",
    )


def refunds_and_gmv(lines: DataFrame, by: str = "channel") -> DataFrame:
    """Return refund rate and GMV grouped by ``by``. An order counts as refunded if any of its lines is."""
    per_order = lines.groupBy(by, "order_id").agg(
        F.max(is_refund()).alias("refunded"),
        refund_amount(),
        _valid_total("amount").alias("gmv"),
    )
    return per_order.groupBy(by).agg(
        F.count("*").alias("orders"),
        F.count_if("refunded").alias("refund_orders"),
        ratio(F.count_if("refunded"), F.count("*")).alias("refund_rate"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("gmv").alias("gmv"),
    )


def breakdowns(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank channels, categories, months and the top ten brands by GMV, and refund reasons by refund amount.

    A product's brand comes from its first row in ``catalog``.
    """
    labels = {**_sales_labels(), "product": _if_valid(F.col("product_id"))}
    labels["refund_reason"] = F.when(
        is_refund(), F.coalesce("refund_reason", F.lit(UNKNOWN))
    )
    totals = checkpoint_to_shared_folder(_aggregate_by_label(lines, labels))
    dimension = F.col("dimension")
    sales_totals = totals.filter(dimension.isin(*_sales_labels()))
    brand_totals = _aggregate_by_brand(totals.filter(dimension == "product"), catalog)
    rankings = [
        sales_totals.withColumn(
            "amount_rank",
            report_rank(_descending_order("amount"), within=["dimension"]),
        ),
        top(brand_totals, TOP_BRANDS, _descending_order("amount"), "amount_rank"),
        with_global_rank(
            totals.filter(dimension == "refund_reason"),
            _descending_order("amount"),
            "amount_rank",
        ),
    ]
    return union_by_name(rankings).select(
        "dimension", "label", "amount_rank", "line_count", "amount"
    )


def top_shares_with_others(lines: DataFrame, max_slices: int = MAX_SLICES) -> DataFrame:
    """Split positive channel and category GMV into at most ``max_slices`` slices, with the long tail in the last."""
    totals = _aggregate_by_label(
        lines, {name: _if_valid(F.col(name)) for name in ("channel", "category")}
    )
    rank = report_rank(_descending_order("amount"), within=["dimension"])
    ranked = totals.filter(round_to_cents("amount") > 0).withColumn(
        "slice_no", F.least(rank, F.lit(max_slices)).cast("int")
    )
    slices = ranked.groupBy("dimension", "slice_no").agg(
        F.when(F.count("*") > 1, OTHERS).otherwise(F.min("label")).alias("label"),
        F.count("*").alias("members"),
        F.sum("amount").alias("gmv"),
    )
    return slices.withColumn("share", report_share("gmv", within=["dimension"]))


def top_products(lines: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by GMV, grouped by normalised name, with their cumulative share of total GMV."""
    by_product = lines.filter("is_valid").groupBy(
        product_key("product_name").alias("product_key")
    )
    products = checkpoint_to_shared_folder(
        by_product.agg(
            F.min_by("product_name", "row_no").alias("product_name"),
            F.min("row_no").alias("first_row_no"),
            total("amount").alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
            total("quantity").alias("quantity"),
        )
    )
    ranked = top(products, limit, _descending_order("gmv"), "gmv_rank", running=["gmv"])
    share = ratio("running_gmv", grand_total(products, "gmv")).alias("cumulative_share")
    return ranked.select(
        "product_key", "product_name", "gmv_rank", "gmv", "orders", "quantity", share
    )


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Return the customer count and GMV for all four RFM segments. Recency is rounded to the nearest day."""
    per_customer = filter_customer_purchases(lines).groupBy("user_id")
    per_customer = per_customer.agg(
        F.max("order_ts").alias("last_order"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    scored = rfm.score_rfm(
        checkpoint_to_shared_folder(per_customer),
        whole_days=lambda days: F.floor(days + 0.5),
    )
    all_segments = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(rfm.SEGMENTS))).alias("segment")
    )
    by_segment = union_by_name(
        [scored.select("segment", "user_id", "monetary"), all_segments]
    ).groupBy("segment")
    return by_segment.agg(
        F.count("user_id").alias("customers"), total("monetary").alias("gmv")
    )


def get_latest_lines(lines: DataFrame, limit: int = LATEST_LINES_LIMIT) -> DataFrame:
    """Return the most recent lines of any status, ranking null timestamps last."""
    columns = (
        "order_id",
        "order_ts",
        "channel",
        "product_name",
        "category",
        "quantity",
        "amount",
        "user_id",
        "status",
    )
    latest = top(
        lines.select("row_no", *columns),
        limit,
        [F.desc_nulls_last("order_ts"), "row_no"],
        "recency_rank",
    )
    return latest.select("row_no", "recency_rank", *columns)


def report_observations(lines: DataFrame) -> DataFrame:
    """Return one row with the top channel, category and month, plus repurchase and customer concentration metrics."""
    columns = (
        "row_no",
        "order_id",
        "order_ts",
        "channel",
        "category",
        "user_id",
        "amount",
        "status",
        "is_valid",
    )
    valid_df = checkpoint_to_shared_folder(lines.filter("is_valid").select(*columns))
    ranked = _aggregate_by_label(valid_df, _sales_labels()).withColumns(
        {
            "place": report_rank(_descending_order("amount"), within=["dimension"]),
            "share": report_share("amount", within=["dimension"]),
        }
    )

    def if_in_top_n(dimension: str, n: int, column: str) -> Column:
        return F.when(
            (F.col("dimension") == dimension) & (F.col("place") <= n), F.col(column)
        )

    top_metrics = ranked.agg(
        F.min(if_in_top_n("channel", 1, "label")).alias("top_channel"),
        F.sum(if_in_top_n("channel", 1, "share")).alias("top_channel_share"),
        F.min(if_in_top_n("category", 1, "label")).alias("top_category"),
        F.sum(if_in_top_n("category", 1, "share")).alias("top_category_share"),
        F.sum(if_in_top_n("category", 3, "share")).alias("top3_category_share"),
        F.min(if_in_top_n("month", 1, "label")).alias("peak_month"),
    )
    customers = valid_df.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("amount").alias("spend")
    )
    return concat_columns(
        top_metrics,
        repurchase_summary(customers).drop("repeat_customers"),
        customer_concentration(customers).selectExpr(
            "top_customers", "top_gmv_share AS top_customer_share"
        ),
    )


def sell_through(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with the share of on-sale products that sold. Catalog values are trimmed to match the upload."""
    trimmed_catalog = catalog.withColumns(
        {name: trimmed_or_null(name) for name in ("product_id", "sale_status")}
    )
    return listed_and_sold(lines, trimmed_catalog)


def _if_valid(value: Column) -> Column:
    return F.when(F.col("is_valid"), value)


def _valid_total(measure: str) -> Column:
    return total(_if_valid(F.col(measure)))


def _descending_order(measure: str) -> list[Column]:
    return [round_to_cents(measure).desc(), F.col("first_row_no")]


def _sales_labels() -> dict[str, Column]:
    return {
        "channel": _if_valid(F.col("channel")),
        "category": _if_valid(F.col("category")),
        "month": _if_valid(month_of("order_ts")),
    }


def _aggregate_by_label(lines: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Aggregate line count and amount per label for several dimensions in one pass, excluding null labels."""
    amount = (
        F.when(is_refund(), F.abs("amount")).otherwise(F.col("amount")).alias("amount")
    )
    unpivoted = lines.select(
        "row_no",
        amount,
        unpivot_to_rows(("dimension", "label"), {k: [v] for k, v in labels.items()}),
    )
    return (
        unpivoted.filter(F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("amount"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def _aggregate_by_brand(product_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    brand_lookup = catalog.groupBy(trimmed("product_id").alias("label"))
    brand_lookup = brand_lookup.agg(
        F.min_by(trimmed_or_null("brand"), "row_no").alias("brand")
    )
    return (
        product_totals.join(brand_lookup, "label", "left")
        .groupBy(
            F.lit("brand").alias("dimension"),
            F.coalesce("brand", F.lit(UNKNOWN)).alias("label"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("amount").alias("amount"),
            F.min("first_row_no").alias("first_row_no"),
        )
    )
