"""Shared helpers for corpus operators: document selection, id filters and scratch tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.storage import Materialiser, scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    return documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).filter(F.isnotnull("doc_id"))


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``doc_id`` is in ``ids``, a materialised single-column table."""
    included_ids = broadcast_if_small(ids.toDF("wanted_id"))
    return df.join(included_ids, df["doc_id"] == included_ids["wanted_id"], "left_semi")


def exclude_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``doc_id`` is non-null and not in ``ids``, a materialised single-column table.

    Filters usually drop far fewer rows than they keep, so the excluded ids can often be broadcast. This avoids
    shuffling the texts in cases where :func:`filter_by_ids` would have to.
    """
    excluded_ids = broadcast_if_small(ids.toDF("unwanted_id"))
    return df.filter(F.isnotnull("doc_id")).join(
        excluded_ids, df["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a materialiser that writes scratch tables to shared storage and cleans up shuffle files after each write.

    A multi-step job then only needs enough local disk for its largest step, and losing an executor
    requires recomputing at most the current step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark, purpose) as materialise:
            yield materialise
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
