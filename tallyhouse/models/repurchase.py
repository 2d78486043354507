"""Customer repurchase propensity model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import filter_customer_purchases
from tallyhouse.functions.times import date_literal, day_of
from tallyhouse.models.training import with_probability
from tallyhouse.storage import checkpoint_to_shared_folder

_FEATURES = ("orders", "recent_orders", "days_idle", "days_known")


def repurchase_propensity(
    orders: DataFrame, start: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each customer seen before ``start`` orders in the next ``horizon_days``.

    The model is trained on features as of one horizon earlier, labelled by the orders between then and ``start``.
    Later data does not leak into training. ``ordered_again`` holds the actual outcome.
    """
    day = F.col("day")
    purchases = filter_customer_purchases(orders).withColumn(
        "day", F.datediff(day_of("order_ts"), date_literal(start))
    )
    customers = purchases.groupBy("user_id").agg(
        F.count_if(day < 0).alias("past_orders"),
        F.bool_or(day.between(0, horizon_days - 1)).alias("ordered_again"),
        F.bool_or(day < -horizon_days).alias("known_then"),
        F.bool_or(day.between(-horizon_days, -1)).alias("returned"),
        _history_features(before=-horizon_days, recent_days=horizon_days).alias(
            "earlier"
        ),
        _history_features(before=0, recent_days=horizon_days).alias("present"),
    )
    customers = checkpoint_to_shared_folder(customers.filter("past_orders > 0"))
    train_df = customers.filter("known_then").select("earlier.*", "returned")
    scoring_df = customers.select(
        "user_id", "past_orders", "ordered_again", "present.*"
    )
    return with_probability(
        train_df, scoring_df, _FEATURES, "returned", "repurchase_probability"
    ).drop(*_FEATURES)


def _history_features(before: int, recent_days: int) -> Column:
    """Build a struct of rounded, log-scaled features from the orders prior to day ``before``."""
    days_ago = F.when(F.col("day") < before, before - F.col("day"))
    measures = (
        F.count(days_ago),
        F.count_if(days_ago <= recent_days),
        F.min(days_ago),
        F.max(days_ago),
    )
    return F.struct(
        *[
            F.round(F.log1p(measure), 1).alias(name)
            for name, measure in zip(_FEATURES, measures)
        ]
    )
