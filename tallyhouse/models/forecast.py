"""Daily order forecasts per channel."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import is_attributable
from tallyhouse.functions.measures import total
from tallyhouse.functions.times import date_literal, day_of
from tallyhouse.operators.ranking import report_share
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.storage import checkpoint_to_shared_folder

BASELINE_DAYS = 28

_HALF_LIFE_WEEKS = 4
# A week is a sales peak if it exceeds the centred rolling median by this factor.
_PEAK_FACTOR = 1.25
_NEIGHBOURING_WEEKS = 8
# Pseudo-count added to each weekday's orders, which keeps the weekly seasonality flat when data is sparse.
_WEEKDAY_PRIOR = 10


def daily_orders_forecast(
    orders: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return each channel's actual, flat baseline and forecast orders for ``horizon_days`` days from ``start``.

    The forecast is the channel's recent weekly level times the shop-wide day-of-week share. Both are estimated
    from non-peak weeks before ``start``, since promotions are poor predictors of the following month.
    """
    offset = F.datediff(day_of("order_ts"), date_literal(start)).alias("offset")
    counts = checkpoint_to_shared_folder(
        orders.filter(is_attributable())
        .groupBy("channel", offset)
        .agg(F.count("*").alias("orders"))
    )
    calendar = {
        "weeks_ago": F.expr("(-offset - 1) div 7"),
        "weekday": F.expr("pmod(offset, 7)"),
    }
    history = counts.filter("offset < 0").withColumns(calendar)
    history = history.join(_compute_week_weights(history), "weeks_ago", "left")

    levels = history.groupBy("channel").agg(
        total(F.col("orders") * F.col("weight")).alias("weekly_level"),
        (
            total(F.when(F.col("offset") >= -BASELINE_DAYS, F.col("orders")))
            / BASELINE_DAYS
        ).alias("baseline_orders"),
    )
    by_weekday = [
        total(F.when(F.col("weekday") == weekday, F.col("orders"))) + _WEEKDAY_PRIOR
        for weekday in range(7)
    ]
    seasonality = history.filter(F.isnotnull("weight")).agg(
        F.array(*[count / sum(by_weekday) for count in by_weekday])
    )

    forecast_days = levels.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    return forecast_days.join(counts, ["channel", "offset"], "left").select(
        "channel",
        F.date_add(date_literal(start), "offset").alias("forecast_day"),
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        "baseline_orders",
        F.round(
            F.col("weekly_level") * F.get(seasonality.scalar(), calendar["weekday"]), 6
        ).alias("forecast_orders"),
    )


def _compute_week_weights(history: DataFrame) -> DataFrame:
    """Return decay weights that sum to 1 for the non-peak weeks since the first order, including empty weeks."""
    all_weeks = history.agg(
        F.explode(F.sequence(F.lit(0), F.max("weeks_ago"))).alias("weeks_ago")
    )
    weekly_orders = (
        union_by_name([history, all_weeks])
        .groupBy("weeks_ago")
        .agg(total("orders").alias("orders"))
    )
    window = Window.orderBy("weeks_ago").rowsBetween(
        -_NEIGHBOURING_WEEKS, _NEIGHBOURING_WEEKS
    )
    rolling_median = F.percentile("orders", 0.5).over(window)
    # The square-root term allows for random noise, which alone can push a small count past the peak factor.
    peak_threshold = rolling_median * _PEAK_FACTOR + 2 * F.sqrt(rolling_median + 1)
    non_peak_weeks = weekly_orders.withColumn("ceiling", peak_threshold).filter(
        "orders <= ceiling"
    )
    decayed = non_peak_weeks.withColumn(
        "freshness", F.pow(0.5, F.col("weeks_ago") / _HALF_LIFE_WEEKS)
    )
    return decayed.select("weeks_ago", report_share("freshness").alias("weight"))
