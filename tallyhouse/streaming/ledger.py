"""Convert incoming order rows into a changelog of the clean order table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import parse_rows
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.reshape import empty_table
from tallyhouse.sinks.batch_tables import BatchTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import stored


class OrderLedger:
    """Deduplicates orders across batches in a changelog that stores only the ``fields`` a job needs.

    An entry's ``sign`` is +1 for an insertion and -1 for a retraction. A row is retracted when a row of the
    same order arrives with a lower row number. Summing signed entries keeps any total exact.

    Entries are sorted by order id. When ids are sequential or date-prefixed, a batch therefore reads
    only the id ranges that contain its duplicates and late-arriving rows.
    """

    def __init__(self, spark: SparkSession, folder: str, fields: Sequence[str]):
        self.columns = ("row_no", "order_id", *fields)
        empty_entries = self.rows_of(
            empty_table(spark, SCHEMAS["order_sheet"])
        ).withColumn("sign", F.lit(1))
        self.schema = empty_entries.schema
        self._table = BatchTable(
            spark, folder, self.schema, cancel_out, sorted_by="order_id"
        )

    def rows_of(self, raw_orders: DataFrame) -> DataFrame:
        """Parse a raw order sheet or stream into the typed rows that :meth:`record` expects."""
        return parse_rows(raw_orders).select(*self.columns)

    def record(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Record a batch and return its signed entries. Idempotent: a replayed batch returns the same entries."""
        applied = self._table.applied_batches()
        if str(batch) not in applied:
            incoming = keep_first(
                batch_df.select(*self.columns), ["order_id"]
            ).withColumn("sign", F.lit(1))
            self._table.apply(batch, self._changes(incoming) if applied else incoming)
        return self._table.batch_rows(batch)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        # Materialize the batch so Spark knows its size and can broadcast a small one, avoiding a ledger shuffle.
        incoming = stored(incoming)
        existing = self._table.read(incoming.select("order_id")).withColumn(
            "sign", F.lit(-1)
        )
        new, old = (
            df.select(F.struct("*").alias(name))
            for name, df in (("new", incoming), ("old", existing))
        )
        joined = new.join(old, F.expr("new.order_id <=> old.order_id"), "left")
        changed = joined.filter("old IS NULL OR new.row_no < old.row_no")
        return changed.select(F.inline(F.array_compact(F.array("new", "old"))))


def cancel_out(entries: DataFrame) -> DataFrame:
    """Sum the signs of otherwise identical entries and drop those that net to zero."""
    grouped = entries.groupBy(*[name for name in entries.columns if name != "sign"])
    return grouped.agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0")
