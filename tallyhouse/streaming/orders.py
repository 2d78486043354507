"""Streaming jobs that clean the order sheet and monitor its data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import CLEAN_COLUMNS, parse_rows
from tallyhouse.detail.quality import flag_defects
from tallyhouse.functions.times import day_of
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.reshape import empty_table
from tallyhouse.sinks.batch_tables import BatchTable, UpsertTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.job import StreamJob

MONITORED_DEFECTS = (
    "missing_ids",
    "missing_dates",
    "unreadable_dates",
    "bad_prices",
    "missing_quantities",
    "amount_mismatches",
)


class CleanOrders(StreamJob):
    """Maintains the clean order table, deduplicating orders by lowest row number regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = self.transform(empty_table(spark, SCHEMAS["order_sheet"])).schema
        self._orders = BatchTable(
            spark,
            f"{folder}/clean_orders",
            schema,
            lambda df: keep_first(df, ["order_id"]),
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return parse_rows(raw_orders).select(*CLEAN_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._orders.apply(batch_id, self._orders.merge(batch_df))

    def result(self) -> DataFrame:
        return self._orders.read()


class QualityMonitor(StreamJob):
    """Maintains defect counts of the raw rows, including duplicates, per day received."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("row_count", *MONITORED_DEFECTS)
        )
        self._days = UpsertTable(
            spark,
            f"{folder}/daily_defects",
            f"received_day date, {counts_ddl}",
            ["received_day"],
        )

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        flags = flag_defects(
            raw_orders, MONITORED_DEFECTS, day_of("received_at").alias("received_day")
        )
        defect_counts = [F.count_if(name).alias(name) for name in MONITORED_DEFECTS]
        return flags.groupBy("received_day").agg(
            F.count("*").alias("row_count"), *defect_counts
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._days.upsert(batch_id, batch_df):
            # Spark commits the aggregation state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._days.read()
