"""Ranks, shares and running totals.

Choose a helper based on the table's cardinality. A *report* has one row per channel, category, region,
carrier or calendar period, so it does not grow with order volume and a plain window is sufficient. For
high-cardinality data (products, customers, free text), use :func:`top` or :func:`with_global_rank`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import alias_columns, ratio
from tallyhouse.storage import checkpoint_to_shared_folder

ROWS_PER_SLICE = 250_000
MAX_SLICES = 50_000

SortOrder = Sequence[Column | str]


def report_aggregate(aggregate: Column, within: Sequence[str] = ()) -> Column:
    """Apply ``aggregate`` as a window function over a report, optionally partitioned by ``within``."""
    return aggregate.over(Window.partitionBy(*within))


def report_share(measure: str, within: Sequence[str] = ()) -> Column:
    """Return each report row's share of the ``measure`` total."""
    return ratio(measure, report_aggregate(F.sum(measure), within))


def report_rank(order_by: SortOrder, within: Sequence[str] = ()) -> Column:
    """Return each report row's 1-based row number when sorted by ``order_by``."""
    return (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)).cast("long")
    )


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` as a scalar subquery. Suitable for tables of any size."""
    return df.agg(F.sum(measure)).scalar()


def top(
    df: DataFrame,
    n: int,
    order_by: SortOrder,
    rank_col: str,
    running: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, ranked as in :func:`with_global_rank`. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumns(_running_sums(_running_sum_inputs(rank_col, running), order_by))
    )


def with_global_rank(
    df: DataFrame,
    order_by: SortOrder,
    rank_col: str,
    running: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank to a table of any size, optionally per ``within`` group. ``order_by`` must have no ties.

    For each measure ``m`` in ``running``, ``running_m`` is its cumulative sum including the current row.
    A table too large for one task is range-partitioned, which may split a group. Each partition is ranked
    independently and then offset by the totals of the preceding partitions.
    """
    df = checkpoint_to_shared_folder(df)
    sum_inputs = _running_sum_inputs(rank_col, running)
    num_partitions = min(math.ceil(df.count() / rows_per_slice), MAX_SLICES)
    if num_partitions <= 1:
        return df.withColumns(_running_sums(sum_inputs, order_by, within))

    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned_df = checkpoint_to_shared_folder(
        df.repartitionByRange(num_partitions, *within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *alias_columns(
            {
                name: F.sum(F.sum(value)).over(preceding_window)
                for name, value in sum_inputs.items()
            }
        )
    )
    join_key = F.struct("_slice", *within)
    group_offsets_df = partitioned_df.groupBy("_slice", *within).agg(
        offsets.alias("_shift")
    )
    # Only a partition's first group can start in an earlier one, so this keeps at most one row per partition.
    partition_offsets_df = group_offsets_df.filter(
        F.col("_shift")[rank_col] > 0
    ).select(join_key.alias("_piece"), "_shift")
    local_sums = _running_sums(sum_inputs, order_by, within=["_slice", *within])
    return (
        partitioned_df.join(
            F.broadcast(partition_offsets_df), join_key == F.col("_piece"), "left"
        )
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {
                name: F.coalesce(F.col("_shift")[name], F.lit(0)) + value
                for name, value in local_sums.items()
            }
        )
        .drop("_slice", "_piece", "_shift")
    )


def _running_sum_inputs(rank_col: str, running: Sequence[str]) -> dict[str, Column]:
    """Map each output column to the expression it accumulates. The rank is a running sum of ones."""
    return {
        rank_col: F.lit(1),
        **{f"running_{measure}": F.col(measure) for measure in running},
    }


def _running_sums(
    sum_inputs: dict[str, Column], order_by: SortOrder, within: Sequence[str] = ()
) -> dict[str, Column]:
    cumulative_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {
        name: F.sum(value).over(cumulative_window) for name, value in sum_inputs.items()
    }
