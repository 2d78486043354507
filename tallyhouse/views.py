"""Filter clean tables by date range and by selected channels or regions."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_literal, day_of
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.storage import checkpoint_to_shared_folder


@dataclass(frozen=True)
class View:
    """A named filter. The date range includes both end days in full; ``None`` disables a bound or ``choices``."""

    name: str
    first_day: date | None = None
    last_day: date | None = None
    choices: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError(
                f"The window starts on {self.first_day}, after its end on {self.last_day}."
            )

    def keeps(
        self, dimension: str, time: str = "order_ts", undated: bool = False
    ) -> Column:
        """Return the view's filter predicate. If ``undated`` is true, null timestamps pass the date filter."""
        in_range = F.lit(True)
        if self.first_day:
            in_range &= day_of(time) >= date_literal(self.first_day)
        if self.last_day:
            in_range &= day_of(time) <= date_literal(self.last_day)
        if undated:
            in_range |= F.isnull(time)
        return (
            in_range
            if self.choices is None
            else in_range & F.col(dimension).isin(list(self.choices))
        )

    def closed(self, first_day: date | None, last_day: date | None) -> "View":
        """Return the view with the given date range, or unchanged if it already has a date bound."""
        return (
            self
            if self.first_day or self.last_day
            else replace(self, first_day=first_day, last_day=last_day)
        )

    def without_defaults(self, first_day: date | None, last_day: date | None) -> "View":
        """Return the view without filters left at their defaults: empty ``choices``, or exactly this date range."""
        view = replace(self, choices=self.choices or None)
        is_full_range = (self.first_day or first_day, self.last_day or last_day) == (
            first_day,
            last_day,
        )
        return replace(view, first_day=None, last_day=None) if is_full_range else view


UNFILTERED_VIEW = View("everything")


def filter_choices(**sources: tuple[DataFrame, str]) -> DataFrame:
    """Return the available filter values and the date range for each named (clean table, dimension) source."""
    combined = union_by_name(
        df.select(
            F.lit(source).alias("source"),
            F.col(dimension).alias("choice"),
            day_of("order_ts").alias("day"),
        )
        for source, (df, dimension) in sources.items()
    )
    choices = combined.groupBy("source", "choice").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("day")).alias("undated_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    choices = checkpoint_to_shared_folder(choices)
    bounds = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    source_date_ranges = F.broadcast(choices.groupBy("source").agg(*bounds))
    return (
        choices.filter(F.isnotnull("choice"))
        .drop("first_day", "last_day")
        .join(source_date_ranges, "source")
    )
