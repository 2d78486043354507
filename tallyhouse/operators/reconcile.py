"""Exact reconciliation of totals, regardless of the number or magnitude of the amounts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import exact, outsize

AmountComponent = Callable[[Column], Column]

# Relative tolerance for amounts above the decimal limit, which are summed as floating-point values.
_ROUNDING_TOLERANCE = 1e-12


def reconcile_totals(
    build_comparisons: Callable[[AmountComponent], DataFrame],
    has_overflow: bool,
    keys: Sequence[str],
) -> DataFrame:
    """Return the full ``actual`` and ``expected`` totals of each comparison, and the ``gap`` between them.

    ``build_comparisons`` returns one row per ``keys`` with both sums for one amount component. The decimal and
    overflow components are compared separately so that a very large amount cannot mask a one-cent difference.
    """
    actual = F.col("actual")
    expected = F.col("expected")
    metrics = {"actual": actual, "expected": expected, "gap": F.abs(actual - expected)}
    exact_df = build_comparisons(exact).withColumns(
        {name: value.cast("double") for name, value in metrics.items()}
    )
    if not has_overflow:
        return exact_df
    within_tolerance = (actual == expected) | (
        metrics["gap"] < _ROUNDING_TOLERANCE * F.abs(expected)
    )
    overflow_metrics = F.struct(
        actual,
        expected,
        F.when(within_tolerance, 0.0).otherwise(metrics["gap"]).alias("gap"),
    )
    joined_df = exact_df.join(
        build_comparisons(outsize).select(*keys, overflow_metrics.alias("rest")),
        list(keys),
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(name) + F.zeroifnull(F.col("rest")[name]) for name in metrics}
    ).drop("rest")
