"""Build a compact range filter from any number of keys, for Parquet data skipping on sorted data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 200

_MAX_PREFIX_LENGTH = 32


def build_key_range_filter(
    keys_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate matching every string ``key`` in the materialised ``keys_df``, with few false positives.

    Keys are grouped into ranges by the longest prefix that yields at most about ``max_ranges`` groups. Sequential or
    date-prefixed ids therefore get one range per series or day, skipping the gaps. Null keys are matched if present.
    """
    lengths = F.explode(F.sequence(F.lit(1), F.lit(_MAX_PREFIX_LENGTH))).alias("length")
    prefix_counts = (
        keys_df.select(key, lengths)
        .groupBy("length")
        .agg(F.approx_count_distinct(F.left(key, "length")))
    )
    prefix_length = max(
        (length for length, count in prefix_counts.collect() if count <= max_ranges),
        default=0,
    )
    ranges = (
        keys_df.groupBy(F.left(key, F.lit(prefix_length)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return _any_of(
        [
            F.isnull(key) if low is None else F.col(key).between(low, high)
            for _, low, high in ranges
        ]
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree; a long chain would overflow the optimizer's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
