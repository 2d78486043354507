"""Incrementally merge deliveries into stored tables. Loads are idempotent and can be retried after any interruption."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import CLEAN_COLUMNS, parse_rows
from tallyhouse.detail.products import load_catalog
from tallyhouse.functions.times import day_of
from tallyhouse.operators.reshape import empty_table
from tallyhouse.schema import CATALOG_FIELDS
from tallyhouse.sinks.batch_tables import BatchTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import stored


class ChangedDeliveryError(ValueError):
    """Raised when the previously loaded rows of a resubmitted delivery have changed."""


class DeliveryFingerprint(NamedTuple):
    """Row count, highest row number and checksum of a delivery at load time."""

    rows: int
    last_row_no: int
    checksum: int


class IncrementalTable:
    """A stored table loaded incrementally from named deliveries of a raw table.

    ``entries`` transforms raw rows into table rows, and ``merge`` aggregates them to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: str,
        entries: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._entries = entries
        self.table = BatchTable(
            spark,
            folder,
            merge(entries(empty_table(spark, SCHEMAS[source]))).schema,
            merge,
        )

    def load(self, name: str, delivery: DataFrame) -> None:
        """Merge one delivery into the table. A resubmitted delivery may append rows with higher row numbers.

        Only the appended rows are then merged. Any other change raises :class:`ChangedDeliveryError`.
        """
        self._load(
            name,
            delivery,
            DeliveryFingerprint(
                *delivery.agg(*_fingerprint_aggregates(delivery)).first()
            ),
        )

    def load_by_quarter(self, raw_df: DataFrame) -> DataFrame:
        """Load ``raw_df`` as one delivery per quarter of ``received_at``, oldest first, and return the table.

        ``raw_df`` is scanned twice regardless of quarter count: to find pending quarters, and to partition their rows.
        """
        day = day_of("received_at")
        quarter = F.when(
            day.isNotNull(), F.format_string("%04dQ%d", F.year(day), F.quarter(day))
        )
        fingerprints = {
            name: DeliveryFingerprint(*values)
            for name, *values in raw_df.groupBy(quarter)
            .agg(*_fingerprint_aggregates(raw_df))
            .collect()
        }
        if None in fingerprints:
            raise ValueError("Rows without received_at belong to no quarter.")
        if pending := sorted(
            name
            for name, fingerprint in fingerprints.items()
            if fingerprint not in self._loaded(name)
        ):
            start_ts = F.make_timestamp_ntz(
                *map(
                    F.lit,
                    (int(pending[0][:4]), 3 * int(pending[0][-1]) - 2, 1, 0, 0, 0),
                )
            )
            recent_df = raw_df.filter(F.col("received_at") >= start_ts).withColumn(
                "quarter", quarter
            )
            partitioned_df = stored(
                recent_df.filter(F.col("quarter").isin(pending)),
                partition_by=["quarter"],
            )
            for name in pending:
                self._load(
                    name,
                    partitioned_df.filter(F.col("quarter") == name).drop("quarter"),
                    fingerprints[name],
                )
        return self.table.read()

    def _load(
        self, name: str, delivery: DataFrame, fingerprint: DeliveryFingerprint
    ) -> None:
        load_history = self._loaded(name)
        if fingerprint in load_history:
            return
        if load_history and load_history[-1].rows:
            is_loaded = F.col("row_no") <= load_history[-1].last_row_no
            if (
                tuple(
                    delivery.filter(is_loaded)
                    .agg(*_fingerprint_aggregates(delivery))
                    .first()
                )
                != load_history[-1]
            ):
                raise ChangedDeliveryError(
                    f"Rows of the delivery {name} have changed since it was loaded."
                )
            delivery = delivery.filter(~is_loaded)
        self.table.apply(
            "_".join([name, *map(str, fingerprint)]),
            self.table.merge(self._entries(delivery)),
        )

    def _loaded(self, name: str) -> list[DeliveryFingerprint]:
        """Return a delivery's previously loaded fingerprints, oldest first, parsed from its batch names."""
        batch_name_parts = (
            batch_name.rsplit("_", len(DeliveryFingerprint._fields))
            for batch_name in self.table.applied_batches()
        )
        return [
            DeliveryFingerprint(*map(int, values))
            for delivery_name, *values in batch_name_parts
            if delivery_name == name
        ]


def order_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of clean orders across all deliveries, with ``times_seen`` and ``first_received_at``."""
    return IncrementalTable(
        spark, folder, "order_sheet", _prepare_orders, _merge_orders
    )


def product_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of each product's latest listing across all deliveries, with a ``listings`` count."""
    return IncrementalTable(
        spark, folder, "product_master", _prepare_products, _merge_products
    )


def _prepare_orders(sheet: DataFrame) -> DataFrame:
    return parse_rows(sheet).withColumns(
        {"times_seen": F.lit(1), "first_received_at": F.col("received_at")}
    )


def _merge_orders(entries: DataFrame) -> DataFrame:
    first_row_aggs = [
        F.expr(f"min_by({name}, row_no) AS {name}")
        for name in CLEAN_COLUMNS
        if name != "order_id"
    ]
    history_aggs = [
        F.sum("times_seen").alias("times_seen"),
        F.min("first_received_at").alias("first_received_at"),
    ]
    return entries.groupBy("order_id").agg(*first_row_aggs, *history_aggs)


def _prepare_products(listings: DataFrame) -> DataFrame:
    return (
        load_catalog(listings)
        .filter(F.isnotnull("product_id"))
        .withColumn("listings", F.lit(1))
    )


def _merge_products(entries: DataFrame) -> DataFrame:
    last_row_aggs = [
        F.max_by(name, "row_no").alias(name)
        for name in ("row_no", *CATALOG_FIELDS)
        if name != "product_id"
    ]
    return entries.groupBy("product_id").agg(
        *last_row_aggs, F.sum("listings").alias("listings")
    )


def _fingerprint_aggregates(delivery: DataFrame) -> list[Column]:
    checksum = F.bit_xor(F.xxhash64(*sorted(delivery.columns)))
    return [F.count("*"), F.zeroifnull(F.max("row_no")), F.zeroifnull(checksum)]
