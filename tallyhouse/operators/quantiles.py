"""Exact quantiles of a histogram with any number of distinct values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import ROWS_PER_SLICE, grand_total, with_global_rank


def exact_quantiles(
    histogram: DataFrame,
    value_col: str,
    frequency_col: str,
    quantiles: Mapping[str, float],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row with the named quantiles, each interpolated at position q(n-1) of the sorted values.

    Spark's built-in exact ``percentile`` collects every distinct value in one task. This uses distributed
    cumulative counts instead to find the values on either side of each position.
    """
    cumulative = with_global_rank(
        histogram, [value_col], "_rank", [frequency_col], rows_per_slice
    )
    cumulative = cumulative.withColumn(
        "_last", grand_total(histogram, frequency_col) - 1
    )

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col(f"running_{frequency_col}") > position, F.col(value_col))
        )

    def interpolate_quantile(fraction: float) -> Column:
        position = F.col("_last") * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.agg(
        *[
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ]
    )
