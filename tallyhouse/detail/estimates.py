"""Sketch-based approximations of the customer metrics, for when exact computation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import filter_customer_purchases
from tallyhouse.detail.rfm import aggregate_purchase_histories, with_recency
from tallyhouse.functions.times import month_of
from tallyhouse.operators.reshape import unpivot_to_rows
from tallyhouse.schema import ALL
from tallyhouse.storage import checkpoint_to_shared_folder

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Bounds the relative rank error of approximate quantiles at 1/10,000.
_QUANTILE_ACCURACY = 10_000

# Indexed by Spark's grouping_id over (month, channel).
_GRAINS = ["month_channel", "month", "channel", "total"]


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and channel, with subtotals.

    Each order is added to one sketch. Subtotals merge the sketches, which avoids shuffling buyer ids.
    """
    groups = filter_customer_purchases(orders).groupBy(
        month_of("order_ts").alias("order_month"), "channel"
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    groups = groups.agg(F.count("*").alias("order_rows"), sketch.alias("sketch"))
    subtotals = groups.cube("order_month", "channel").agg(
        F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
        F.sum("order_rows").alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    return subtotals.fillna(ALL).select(
        "grain", "order_month", "channel", "order_rows", "customers"
    )


def approx_rfm_cut_points(orders: DataFrame) -> DataFrame:
    """Estimate the tertile cut points for customer recency, frequency and monetary value."""
    customers, _ = with_recency(
        checkpoint_to_shared_folder(
            aggregate_purchase_histories(orders).drop("user_id")
        )
    )
    metrics = {
        name: [F.col(name).cast("double")]
        for name in ("recency_days", "frequency", "monetary")
    }
    cut_points = F.percentile_approx("value", [1 / 3, 2 / 3], _QUANTILE_ACCURACY)
    return (
        customers.select(unpivot_to_rows(("metric", "value"), metrics))
        .groupBy("metric")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("min_value"),
            cut_points[0].alias("lower_cut"),
            cut_points[1].alias("upper_cut"),
            F.max("value").alias("max_value"),
        )
    )
