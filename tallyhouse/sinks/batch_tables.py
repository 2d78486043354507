"""Parquet tables with exactly-once batch updates."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.key_ranges import build_key_range_filter
from tallyhouse.operators.reshape import empty_table
from tallyhouse.sinks.folders import (
    list_committed_folders,
    get_folder_label,
    next_number,
    numbered_folder,
)

FOLDERS_PER_COMPACTION = 8

_BATCH, _COMPACTED = "batch-", "last-"
# Keep Parquet pages small so readers can skip more data using page-level min/max key statistics.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.page.row.count.limit": 2_000,
}


class BatchTable:
    """A merge-on-read table stored as one folder per batch. Supports a single writer at a time.

    ``merge`` reduces the rows for each key to one row. Its result must not depend on how the rows are grouped,
    so that the cost of a write depends only on the batch size. Whenever ``fan_in`` folders hold the same number
    of batches, they are compacted into one. This tiered compaction keeps both the rewrites per row and the
    folders per read logarithmic in the batch count. After compaction, only the commit markers of the superseded
    folders are needed, to record which batches were applied. Without ``merge``, batches are simply appended.

    If ``sorted_by`` names a string column, files are sorted by it and lookups on it skip unrelated key ranges.
    Each instance caches the folder listing; create a new instance to see later commits from another writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        sorted_by: str | None = None,
        fan_in: int = FOLDERS_PER_COMPACTION,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.sorted_by = sorted_by
        self.fan_in = fan_in

    def applied_batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(self._log.batches)

    def apply(self, batch_id: int | str, df: DataFrame) -> bool:
        """Write a batch of pre-merged rows. Skip it and return False if ``batch_id`` is already committed."""
        if str(batch_id) in self._log.batches:
            return False
        self._write(f"{_BATCH}{batch_id}", df)
        while self.merge and (to_compact := self._log.equal_tail(self.fan_in)):
            self._write(
                f"{_COMPACTED}{sum(to_compact.values())}",
                self.merge(self._scan(list(to_compact))),
            )
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a null-safe semi join with ``matching``.

        ``matching`` should be materialised and distinct. The join runs before the merge, so match only on
        columns that are immutable for a given key.
        """
        folders = list(self._log.live)
        df = self._scan(folders)
        if folders and matching is not None:
            if self.sorted_by in matching.columns:
                df = df.filter(build_key_range_filter(matching, self.sorted_by))
            join_conditions = [
                F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
                for name in matching.columns
            ]
            df = df.alias("stored").join(
                matching.alias("wanted"), join_conditions, "left_semi"
            )
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def batch_rows(self, batch_id: int | str) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._scan([self._log.batches[str(batch_id)]])

    @cached_property
    def _log(self) -> "_Log":
        return _Log(
            list_committed_folders(self.spark, self.folder),
            next_number(self.spark, self.folder),
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, label: str, df: DataFrame) -> None:
        df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.sorted_by:
            df = df.orderBy(self.sorted_by)
        log = self._log
        folder = numbered_folder(self.folder, log.next_number, label)
        # A failed write may still have committed, so invalidate the cached log to force a new listing on failure.
        del self._log
        df.write.options(**_WRITE_OPTIONS).parquet(folder)
        log.enter(folder)
        log.next_number += 1
        self._log = log


class _Log:
    """In-memory commit log that tracks each batch's folder and the batch count of each ``live`` folder."""

    def __init__(self, folders: Sequence[str], next_number: int):
        self.batches: dict[str, str] = {}
        self.live: dict[str, int] = {}
        self.next_number = next_number
        for folder in folders:
            self.enter(folder)

    def enter(self, folder: str) -> None:
        label = get_folder_label(folder)
        if label.startswith(_BATCH):
            self.batches[label.removeprefix(_BATCH)] = folder
            self.live[folder] = 1
            return
        batch_count = int(label.removeprefix(_COMPACTED))
        while sum(self.live.values()) + batch_count > len(self.batches):
            self.live.popitem()
        self.live[folder] = batch_count

    def equal_tail(self, min_folders: int) -> dict[str, int]:
        """Return the folders to compact and their batch counts, or ``{}`` if fewer than ``min_folders`` qualify.

        Candidates are the most recent consecutive live folders that each hold no more batches than the latest one.
        """
        latest_batch_count = next(reversed(self.live.values()))
        candidates = dict(
            takewhile(
                lambda entry: entry[1] <= latest_batch_count,
                reversed(self.live.items()),
            )
        )
        return candidates if len(candidates) >= min_folders else {}


class UpsertTable:
    """A table in which the row from the latest batch replaces earlier rows with the same ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ):
        data_schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.values = [name for name in data_schema.names if name not in keys]
        stored_schema = StructType([*data_schema, StructField("batch", LongType())])
        self._batches = BatchTable(
            spark, folder, stored_schema, self._latest, sorted_by
        )

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert ``df``. Skip the write and return False if ``batch_id`` is already committed."""
        return self._batches.apply(batch_id, df.withColumn("batch", F.lit(batch_id)))

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add the deltas, which may be negative, to the stored values and upsert the affected rows."""
        sum_exprs = [F.sum(name).alias(name) for name in self.values]
        df = deltas_df.withColumn("changed", F.lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        self.upsert(
            batch_id,
            df.groupBy(*self.keys)
            .agg(*sum_exprs, F.max("changed").alias("changed"))
            .filter("changed"),
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in the materialised DataFrame ``matching``."""
        return self._batches.read(matching).drop("batch")

    def changed_rows(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return self._batches.batch_rows(batch_id).drop("batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys, F.desc("batch"))
