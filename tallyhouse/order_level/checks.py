"""Reconcile order-level aggregates against the cleaned orders. Failures are returned as rows, not raised."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import exceeds_decimal_limit, outsize, total
from tallyhouse.operators.reconcile import AmountComponent, reconcile_totals
from tallyhouse.operators.reshape import unpivot_to_rows, concat_columns
from tallyhouse.order_level.metrics import daily, region_totals

# Less than 1, so counts must match exactly.
TOLERANCE = 0.011


def order_level_checks(orders: DataFrame) -> DataFrame:
    """Run six checks in decimal arithmetic. ``passed`` is null for the region check if there are no regions.

    ``orders`` is read several times and should be materialized.
    """
    has_overflow = not orders.filter(
        exceeds_decimal_limit(F.col("order_amount"))
        | exceeds_decimal_limit(F.col("paid_amount"))
    ).isEmpty()
    reconciled_df = reconcile_totals(
        partial(_build_comparisons, orders), has_overflow, ["check_name"]
    )
    passed = F.when(F.col("applies"), F.col("gap") < TOLERANCE)
    return reconciled_df.select(
        "check_name", "actual", "expected", passed.alias("passed")
    )


def _build_comparisons(orders: DataFrame, part: AmountComponent) -> DataFrame:
    orders = orders.withColumns(
        {amount: part(F.col(amount)) for amount in ("order_amount", "paid_amount")}
    )
    has_order_ts = F.isnotnull("order_ts")
    source_totals_df = orders.agg(
        F.count("order_id").alias("ids"),
        F.count("*").alias("row_count"),
        F.count_if(has_order_ts & F.isnotnull("order_id")).alias("orders"),
        F.count_if(has_order_ts & F.isnotnull("pay_ts")).alias("pay_time_orders"),
        total(F.when(has_order_ts, F.col("order_amount"))).alias("order_amount"),
        total(F.when(has_order_ts, F.col("paid_amount"))).alias("paid_amount"),
        F.count_if(F.isnotnull("province") & F.isnotnull("order_id")).alias(
            "located_orders"
        ),
    )
    daily_measures = ("orders", "pay_time_orders", "order_amount", "paid_amount")
    daily_totals_df = daily(orders).agg(
        *[total(measure).alias(f"daily_{measure}") for measure in daily_measures]
    )
    region_totals_df = region_totals(orders).agg(
        total("orders").alias("region_orders"), F.count("*").alias("regions")
    )

    always_applies = F.lit(True)
    comparisons = {
        "unique_ids": ("ids", "row_count", always_applies),
        **{
            f"daily_{measure}": (f"daily_{measure}", measure, always_applies)
            for measure in daily_measures
        },
        "region_orders": ("region_orders", "located_orders", F.col("regions") > 0),
    }
    totals_df = concat_columns(source_totals_df, daily_totals_df, region_totals_df)
    if part is outsize:
        comparisons = {
            name: comparison
            for name, comparison in comparisons.items()
            if name.endswith("amount")
        }
    return totals_df.select(
        unpivot_to_rows(("check_name", "actual", "expected", "applies"), comparisons)
    )
