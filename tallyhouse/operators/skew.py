"""Repartitioning, broadcast and salting helpers for mitigating data skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
HOT_ROWS = 100_000
MAX_HOT_KEYS = 10_000
# Salt buckets are hash-partitioned, so many small buckets are needed to balance the load across tasks.
_SALT_BUCKETS_PER_HOT_ROWS = 8
_MAX_SALT_BUCKETS = 1_000_000


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks per stage that the session is configured for."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` before a step that is compute-heavy relative to its input size.

    The explicit partition count prevents adaptive query execution from coalescing small partitions.
    """
    return rows.repartition(task_count(rows.sparkSession), *columns)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the other side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, frequency_col: str, spread_by: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df`` on ``key``, salting hot keys. The join is null-safe.

    ``lookup_df`` has one row per key, with that key's row count in ``rows`` in ``frequency_col``. It is
    read twice and should be materialized. Rows with a hot key are salted by the hash of ``spread_by``,
    and the lookup row is replicated for each salt bucket. Only the most frequent keys are broadcast
    for salting; any key beyond that cap is joined unsalted and accounts for at most 0.01% of the rows.
    """
    hot_keys_df = (
        lookup_df.filter(F.col(frequency_col) > HOT_ROWS)
        .orderBy(F.desc(frequency_col), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_count = F.ceil(F.col(frequency_col) / HOT_ROWS * _SALT_BUCKETS_PER_HOT_ROWS)
    salt_counts_df = hot_keys_df.select(
        F.col(key).alias("_hot_key"),
        F.least(salt_count, F.lit(_MAX_SALT_BUCKETS)).alias("_salts"),
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(salt_counts_df),
            F.col(key).eqNullSafe(F.col("_hot_key")),
            "left",
        )
        return joined_df.drop("_hot_key").fillna({"_salts": 1})

    salted_df = (
        with_salt_count(rows)
        .withColumn("_salt", F.pmod(F.xxhash64(spread_by), "_salts"))
        .drop("_salts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    replicated_df = replicated_df.withColumnRenamed(key, "_key").drop("_salts")
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_salt") == F.col("_share")
    )
    return salted_df.join(replicated_df, join_condition).drop("_key", "_salt", "_share")
