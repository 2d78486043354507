"""Running totals over the order stream, with orders deduplicated by lowest row number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import (
    is_attributable,
    has_order_timestamp,
    is_refund,
    is_valid_sale,
)
from tallyhouse.detail.fulfilment import LATE_RATE_THRESHOLD, MIN_SHIPMENTS
from tallyhouse.detail.traffic import load_traffic
from tallyhouse.functions.measures import EXACT_TYPE, exact, outsize, ratio, total
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import day_of, days_between, month_of
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sinks.batch_tables import UpsertTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.ledger import OrderLedger


class ChannelDailyGmv(StreamJob):
    """Maintains order counts, refund counts and GMV per day and channel.

    Amounts are summed as decimals so that retractions leave no rounding error. Orders whose amount would
    overflow the decimal type are counted in separate rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = OrderLedger(
            spark,
            f"{folder}/ledger",
            ("order_ts", "channel", "status", "is_valid", "amount"),
        )
        counts_ddl = "placed_orders bigint, valid_orders bigint, refunds bigint"
        schema = f"order_day date, channel string, outsize double, {counts_ddl}, gmv {EXACT_TYPE}"
        self._days = UpsertTable(
            spark, f"{folder}/channel_days", schema, ["order_day", "channel", "outsize"]
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return self._ledger.rows_of(raw_orders)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self._ledger.record(batch_df, batch_id).filter(has_order_timestamp())
        overflow_amount = F.zeroifnull(outsize(F.col("amount"))).alias("outsize")
        increments = entries.groupBy(
            day_of("order_ts").alias("order_day"), "channel", overflow_amount
        ).agg(
            F.sum("sign").alias("placed_orders"),
            _net_count(is_valid_sale()).alias("valid_orders"),
            _net_count(is_refund()).alias("refunds"),
            total(
                F.when(is_valid_sale(), exact(F.col("sign") * F.col("amount")))
            ).alias("gmv"),
        )
        self._days.add(batch_id, increments)

    def result(self) -> DataFrame:
        counts = [
            F.sum(name).alias(name)
            for name in ("placed_orders", "valid_orders", "refunds")
        ]
        gmv = F.sum("gmv").cast("double") + F.sum(
            F.expr("if(valid_orders > 0, valid_orders * outsize, 0)")
        )
        by_day_channel = (
            self._days.read()
            .filter("placed_orders > 0")
            .groupBy("order_day", "channel")
        )
        return by_day_channel.agg(*counts, gmv.alias("gmv"))


class LateShipmentAlerts(StreamJob):
    """Maintains alerts for each carrier and order week whose late-shipment rate exceeds the threshold."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = OrderLedger(
            spark,
            f"{folder}/ledger",
            ("order_ts", "ship_ts", "ship_promise_days", "carrier"),
        )
        keys = ["carrier", "week_start"]
        weekly_ddl = (
            "carrier string, week_start date, shipped_orders bigint, late_orders bigint"
        )
        self._weeks = UpsertTable(spark, f"{folder}/carrier_weeks", weekly_ddl, keys)
        self._alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            f"{weekly_ddl}, late_rate double, active boolean",
            keys,
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return self._ledger.rows_of(raw_orders)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ship_lag = days_between("order_ts", "ship_ts")
        order_day = day_of("order_ts")
        shipments = self._ledger.record(batch_df, batch_id).filter(
            is_known("carrier") & ship_lag.isNotNull()
        )
        increments = shipments.groupBy(
            "carrier", F.date_sub(order_day, F.weekday(order_day)).alias("week_start")
        ).agg(
            F.sum("sign").alias("shipped_orders"),
            _net_count(ship_lag > F.col("ship_promise_days")).alias("late_orders"),
        )
        self._weeks.add(batch_id, increments)

        changed_weeks = self._weeks.changed_rows(batch_id).withColumn(
            "late_rate", ratio("late_orders", "shipped_orders")
        )
        should_alert = (F.col("shipped_orders") >= MIN_SHIPMENTS) & (
            F.col("late_rate") > LATE_RATE_THRESHOLD
        )
        changed_weeks = changed_weeks.withColumn("active", should_alert)
        resolved_alerts = changed_weeks.filter("NOT active").join(
            self.result(), self._alerts.keys, "left_semi"
        )
        self._alerts.upsert(
            batch_id, changed_weeks.filter("active").unionByName(resolved_alerts)
        )

    def result(self) -> DataFrame:
        return self._alerts.read().filter("active").drop("active")


class TrafficConservation(StreamJob):
    """Reconciles channel-reported order counts against the order sheet, per month and channel."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = OrderLedger(spark, f"{folder}/ledger", ("order_ts", "channel"))
        schema = "report_month string, channel string, traffic_orders bigint, attributable_orders bigint"
        self._months = UpsertTable(
            spark, f"{folder}/channel_months", schema, ["report_month", "channel"]
        )

    def transform(self, traffic_counts: DataFrame, raw_orders: DataFrame) -> DataFrame:
        """Union both streams so that they share one checkpoint. Only traffic rows have a non-null ``day``."""
        return union_by_name(
            [
                load_traffic(traffic_counts).select("day", "channel", "orders"),
                self._ledger.rows_of(raw_orders),
            ]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reported = batch_df.filter(F.isnotnull("day")).select(
            month_of("day").alias("report_month"), "channel", "orders"
        )
        entries = self._ledger.record(
            batch_df.filter(F.isnull("day")), batch_id
        ).filter(is_attributable())
        attributable = entries.select(
            month_of("order_ts").alias("report_month"), "channel", "sign"
        )
        grouped = union_by_name([reported, attributable]).groupBy(
            "report_month", "channel"
        )
        # traffic_orders stays null until traffic is reported, to distinguish a missing report from a reported 0.
        increments = grouped.agg(
            F.sum("orders").alias("traffic_orders"),
            total("sign").alias("attributable_orders"),
        )
        self._months.add(batch_id, increments)

    def result(self) -> DataFrame:
        difference = F.col("traffic_orders") - F.col("attributable_orders")
        monthly = self._months.read().filter(
            "traffic_orders IS NOT NULL OR attributable_orders > 0"
        )
        return monthly.fillna({"traffic_orders": 0}).withColumns(
            {"difference": difference, "passed": difference == 0}
        )


def _net_count(condition: Column) -> Column:
    return total(F.when(condition, F.col("sign")))
