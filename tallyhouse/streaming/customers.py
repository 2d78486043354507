"""Running totals per customer over the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import valid_orders
from tallyhouse.functions.text import is_known
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sinks.batch_tables import BatchTable, UpsertTable
from tallyhouse.storage import stored
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.ledger import OrderLedger, cancel_out


class CustomerTotals(StreamJob):
    """Maintains each customer's order count, spend, and first and last order timestamps.

    New orders are merged into the stored totals. Min and max timestamps cannot be retracted incrementally, so the
    few customers with a retracted order are recomputed from the purchases table, which is sorted by customer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = OrderLedger(
            spark, f"{folder}/ledger", ("user_id", "order_ts", "is_valid", "amount")
        )
        schema = "user_id string, orders bigint, monetary double, first_order timestamp_ntz, last_order timestamp_ntz"
        self._customers = UpsertTable(
            spark, f"{folder}/customers", schema, ["user_id"], sorted_by="user_id"
        )
        self._purchases = BatchTable(
            spark,
            f"{folder}/purchases",
            self._ledger.schema,
            cancel_out,
            sorted_by="user_id",
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return self._ledger.rows_of(raw_orders)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = valid_orders(self._ledger.record(batch_df, batch_id)).filter(
            is_known("user_id")
        )
        self._purchases.apply(batch_id, entries)
        increments = _to_partial_totals(entries.filter("sign > 0"))
        partials = increments.unionByName(
            self._customers.read(matching=increments.select("user_id").distinct())
        )
        stale_ids = entries.filter("sign < 0").select("user_id").distinct()
        if not stale_ids.isEmpty():
            stale_ids = stored(stale_ids)
            recomputed = _to_partial_totals(self._purchases.read(matching=stale_ids))
            # Union the ids so that a customer with no remaining orders gets a null row, which acts as a tombstone.
            partials = union_by_name(
                [
                    _merge_totals(partials).join(stale_ids, "user_id", "left_anti"),
                    recomputed,
                    stale_ids,
                ]
            )
        self._customers.upsert(batch_id, _merge_totals(partials))

    def result(self) -> DataFrame:
        return (
            self._customers.read()
            .filter(F.isnotnull("orders"))
            .withColumn("is_repeat", F.col("orders") >= 2)
        )


def _to_partial_totals(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "user_id",
        "bigint(order_id IS NOT NULL) AS orders",
        "amount AS monetary",
        "order_ts AS first_order",
        "order_ts AS last_order",
    )


def _merge_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("monetary").alias("monetary"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
