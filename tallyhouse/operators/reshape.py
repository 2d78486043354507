"""Helpers for combining and reshaping small DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune operations that depend on it."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*dfs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must be distinct.

    With ``within``, return one row for each group present in any of the inputs.
    """
    union_df = union_by_name(dfs)
    agg_exprs = [
        F.expr(f"first(`{name}`, true) AS `{name}`")
        for name in union_df.columns
        if name not in within
    ]
    return union_df.groupBy(*within).agg(*agg_exprs)


def unpivot_to_rows(
    columns: Sequence[str], values_by_label: Mapping[str, Sequence[Column | str]]
) -> Column:
    """Build a generator expression that unpivots each input row into one row per label.

    The first of ``columns`` holds the label from ``values_by_label``, and the rest hold its values.
    """

    def build_struct(label: str, values: Sequence[Column | str]) -> Column:
        fields = [
            F.lit(label),
            *[F.col(value) if isinstance(value, str) else value for value in values],
        ]
        return F.struct(
            *[field.alias(name) for name, field in zip(columns, fields, strict=True)]
        )

    return F.inline(
        F.array(
            *[build_struct(label, values) for label, values in values_by_label.items()]
        )
    )
