"""Streaming ingestion of order files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.operators.reshape import empty_table, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.batch_tables import BatchTable
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.order_files import (
    detail_records,
    file_log,
    order_level_records,
    route_files,
)
from tallyhouse.sources.spellings import DETAIL, ORDER_LEVEL
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import scratch_tables
from tallyhouse.streaming.job import StreamJob

FILE_LOG = "file_log"

_TABLE_BUILDERS = {
    DETAIL: detail_records,
    ORDER_LEVEL: order_level_records,
    FILE_LOG: file_log,
}


class FileIntake(StreamJob):
    """Routes each file, appends its records to the raw table of its profile, and logs its outcome."""

    def __init__(self, spark: SparkSession, folder: str, aliases: HeaderAliases):
        super().__init__(spark, folder)
        self._aliases = aliases
        empty_routed = route_files(empty_table(spark, SCHEMAS["order_files"]), aliases)
        self._tables = {
            name: BatchTable(
                spark, f"{folder}/{name}", build_table(empty_routed).schema
            )
            for name, build_table in _TABLE_BUILDERS.items()
        }

    def transform(self, files: DataFrame) -> DataFrame:
        return files.select("file_id", "file_name", "content")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark, "file-intake") as materialize:
            routed = route_files(batch_df, self._aliases, materialize)
            jobs = {
                name: partial(table.apply, batch_id, _TABLE_BUILDERS[name](routed))
                for name, table in self._tables.items()
            }
            run_concurrently(self.spark, jobs)

    def table(self, name: str) -> DataFrame:
        """Read the raw table of the ``detail`` or ``order_level`` profile, or the ``file_log``."""
        return self._tables[name].read()

    def result(self) -> DataFrame:
        """Return the file count, total bytes and stored record count per outcome."""
        records = [
            self.table(profile).withColumn("outcome", F.lit(profile))
            for profile in (DETAIL, ORDER_LEVEL)
        ]
        by_outcome = union_by_name(
            [self.table(FILE_LOG).select("outcome", "bytes"), *records]
        ).groupBy("outcome")
        return by_outcome.agg(
            F.count("bytes").alias("files"),
            total("bytes").alias("total_bytes"),
            F.count("record_no").alias("records"),
        )
