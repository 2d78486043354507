"""Key findings for the top of a report, derived from the computed result tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.fulfilment import LATE_RATE_THRESHOLD
from tallyhouse.detail.products import TOP_PRODUCTS
from tallyhouse.functions.measures import ratio, round_to_cents
from tallyhouse.functions.text import is_known
from tallyhouse.operators.reshape import unpivot_to_rows, union_by_name

# Labels for the driver of monthly GMV changes: order count or average order value (AOV).
ORDER_COUNT = "订单量"
ORDER_VALUE = "客单价"

PARETO_SHARE = 0.8

# Scores equal to this many decimal places are tied; smaller differences are floating-point summation error.
_TIE_DECIMALS = 9


def monthly_trend_drivers(monthly_gmv: DataFrame) -> DataFrame:
    """Find the peak and trough GMV months, and whether order count or AOV has the higher correlation with GMV."""
    month = F.struct("order_month", "gmv")
    trend = monthly_gmv.agg(
        F.min_by(month, F.struct(-round_to_cents("gmv"), "order_month")).alias("peak"),
        F.min_by(month, F.struct(round_to_cents("gmv"), "order_month")).alias("trough"),
        _correlation("gmv", "orders").alias("corr_orders"),
        _correlation("gmv", "aov").alias("corr_aov"),
    )
    is_volume_driven = F.round("corr_orders", _TIE_DECIMALS) >= F.round(
        "corr_aov", _TIE_DECIMALS
    )
    return trend.filter(F.isnotnull("peak")).select(
        F.col("peak.order_month").alias("peak_month"),
        F.col("peak.gmv").alias("peak_gmv"),
        F.col("trough.order_month").alias("trough_month"),
        F.col("trough.gmv").alias("trough_gmv"),
        ratio(F.col("peak.gmv") - F.col("trough.gmv"), "trough.gmv").alias(
            "swing_ratio"
        ),
        "corr_orders",
        "corr_aov",
        F.when(is_volume_driven, ORDER_COUNT)
        .when(~is_volume_driven, ORDER_VALUE)
        .alias("driver"),
    )


def pareto_summary(products: DataFrame) -> DataFrame:
    """Return the GMV shares of the top product and the top 15, and the number of products needed to reach 80%."""
    rank = F.col("gmv_rank")
    reaches_share = F.round("cumulative_share", 12) >= PARETO_SHARE
    cutoff_rank = F.min(F.when(reaches_share, rank))
    summary = products.agg(
        F.count("*").alias("products"),
        F.count_if(rank <= TOP_PRODUCTS).alias("top_n"),
        F.min_by("product_name", rank).alias("top_product"),
        F.min_by("gmv_share", rank).alias("top1_share"),
        F.max_by("cumulative_share", F.when(rank <= TOP_PRODUCTS, rank)).alias(
            "top_n_share"
        ),
        cutoff_rank.alias("products_for_80_percent"),
        F.coalesce(cutoff_rank <= TOP_PRODUCTS, F.lit(False)).alias("reached_in_top"),
    )
    return summary.filter("products > 0")


def fulfilment_trend_summary(monthly_rates: DataFrame) -> DataFrame:
    """Return the mean monthly late and overdue rates and the peak late month, excluding small-sample months."""
    summary = monthly_rates.filter("NOT small_sample").agg(
        F.count("*").alias("months"),
        F.avg("late_rate").alias("mean_late_rate"),
        F.avg("overdue_rate").alias("mean_overdue_rate"),
        F.min_by("order_month", F.struct(-F.col("late_rate"), "order_month")).alias(
            "peak_late_month"
        ),
        F.max("late_rate").alias("peak_late_rate"),
        F.count_if(F.col("late_rate") > LATE_RATE_THRESHOLD).alias("months_above_line"),
    )
    return summary.filter("months > 0")


def report_highlights(
    channels: DataFrame, categories: DataFrame, traffic: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the top and bottom performers from the channel, category, traffic quality and RFM segment tables."""
    top3_share = F.sum(F.when(F.col("gmv_rank") <= 3, F.col("gmv_share")))
    channel_conversion = traffic.filter(is_known("channel") & F.isnotnull("order_rate"))
    return union_by_name(
        [
            _build_findings(
                channels,
                top_channel=_argmax("channel", "gmv_share"),
                best_aov_channel=_argmax("channel", "aov"),
            ),
            _build_findings(
                categories,
                top_category=_argmax("category", "gmv_share"),
                lowest_category=_argmin("category", "gmv_share"),
                top3_categories=F.struct(
                    F.lit(None).cast("string").alias("subject"),
                    top3_share.alias("score"),
                ),
            ),
            _build_findings(
                channel_conversion,
                best_conversion=_argmax("channel", "order_rate"),
                worst_conversion=_argmin("channel", "order_rate"),
                widest_gap=_argmax("channel", "share_gap"),
            ),
            _build_findings(
                segments,
                top_segment=_argmax("segment", "gmv_share"),
                longest_recency=_argmax("segment", "mean_recency_days"),
                highest_frequency=_argmax("segment", "mean_frequency"),
                highest_monetary=_argmax("segment", "mean_monetary"),
            ),
        ]
    )


def _build_findings(report: DataFrame, **aggregates: Column) -> DataFrame:
    aggregated = report.agg(
        *[expr.alias(finding) for finding, expr in aggregates.items()]
    )
    unpivoted = aggregated.select(
        unpivot_to_rows(
            ("finding", "pick"), {finding: [finding] for finding in aggregates}
        )
    )
    return unpivoted.select("finding", "pick.*").filter(F.isnotnull("score"))


def _argmax(subject: str, score: str) -> Column:
    return _first_by(subject, score, -F.col(score))


def _argmin(subject: str, score: str) -> Column:
    return _first_by(subject, score, F.col(score))


def _first_by(subject: str, score: str, order_by: Column) -> Column:
    sort_key = F.when(
        F.isnotnull(score), F.struct(F.round(order_by, _TIE_DECIMALS), subject)
    )
    return F.min_by(
        F.struct(F.col(subject).alias("subject"), F.col(score).alias("score")), sort_key
    )


def _correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column contains nulls or is constant."""

    def is_valid_series(column: str) -> Column:
        has_variance = F.max(column) - F.min(column) > F.max(F.abs(column)) * 1e-12
        return has_variance & (F.count(column) == F.count("*"))

    correlation = ratio(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(is_valid_series(left) & is_valid_series(right), correlation)
