"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "row_no"
) -> DataFrame:
    """Return the first row for each key according to ``order_by``. Null keys are treated as equal.

    Spark applies the window group limit before and after the shuffle, so even a hot key shuffles only
    one row per input task. The hash is the leading sort key because ids tend to share a long prefix,
    which makes them slow to compare.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(order_by)
    return (
        df.withColumn("_position", F.row_number().over(window))
        .filter("_position = 1")
        .drop("_position")
    )
