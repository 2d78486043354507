"""Aggregates, ratios and monetary comparisons shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38, 8)"

_EXACT_LIMIT = 1e18


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_preaggregated(df: DataFrame, aggregates: dict[str, Column]) -> bool:
    """Check whether ``df`` is pre-aggregated, meaning it has a column for every key in ``aggregates``."""
    return set(aggregates) <= set(df.columns)


def resolve_aggregates(
    df: DataFrame, aggregates: dict[str, Column]
) -> dict[str, Column]:
    """Return sums of the subtotal columns if ``df`` is pre-aggregated, otherwise ``aggregates`` unchanged."""
    return (
        {name: total(name) for name in aggregates}
        if is_preaggregated(df, aggregates)
        else aggregates
    )


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or null if the divisor is 0, since the rate is then undefined rather than zero."""
    return F.try_divide(dividend, divisor)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents for ranking, so that floating-point summation order cannot break ties."""
    return F.round(amount, 2)


def exceeds_cent_tolerance(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by more than 0.01, allowing for floating-point error."""
    return F.abs(left - right) > 0.01 + 1e-9


def exceeds_decimal_limit(amount: Column) -> Column:
    """Check whether an amount is too large for decimal sums, e.g. when an order id was entered as a price."""
    return F.coalesce(F.abs(amount) > _EXACT_LIMIT, F.lit(False))


def exact(amount: Column) -> Column:
    """Cast an amount to decimal, for sums that must be accurate to the cent over any number of rows.

    Amounts exceeding the decimal limit become 0. Add the sum of :func:`outsize` to get the full total.
    """
    return F.when(exceeds_decimal_limit(amount), 0).otherwise(amount).cast(EXACT_TYPE)


def outsize(amount: Column) -> Column:
    """Return the amount if it is too large for :func:`exact`, otherwise 0. Nulls are preserved."""
    return F.when(exceeds_decimal_limit(amount), amount).when(amount.isNotNull(), 0.0)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
